"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyscan import jobs
from skyscan.functions.timefmt import utc_date


def _valid(spark, folder):
    from skyscan.sources.tables import load
    (p,) = load(spark, folder, "packets")
    return p.where("ts_sec IS NOT NULL AND sourcemac IS NOT NULL").distinct()


def test_distinct_transmitters(spark, sf001):
    exact = _valid(spark, sf001).groupBy("capture_id", utc_date("ts_sec").alias("day")).agg(
        F.count_distinct("sourcemac").alias("x"))
    got = jobs.distinct_transmitters_approx(spark, sf001).join(exact, ["capture_id", "day"], "full")
    for r in got.collect():
        assert r.transmitters is not None and r.x is not None
        assert abs(r.transmitters - r.x) <= 0.05 * r.x
        if r.x < 20:
            assert r.transmitters == r.x


def test_signal_quantiles(spark, sf001):
    v = _valid(spark, sf001).where("signal IS NOT NULL")
    lists = {(r.capture_id, r.sourcemac): sorted(r.s) for r in
             v.groupBy("capture_id", "sourcemac").agg(F.collect_list("signal").alias("s")).collect()}
    for r in jobs.signal_quantiles_approx(spark, sf001).collect():
        s = lists[(r.capture_id, r.sourcemac)]
        assert r.n == len(s)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            tol = max(1, 0.01 * len(s))
            assert any(abs(i - q * len(s)) <= tol for i, x in enumerate(s) if x == value), (q, value)


def test_heavy_transmitters(spark, sf001):
    v = _valid(spark, sf001)
    per = v.groupBy("capture_id", "sourcemac").count()
    tot = v.groupBy("capture_id").count().withColumnRenamed("count", "t")
    exact = {(r.capture_id, r.sourcemac): r["count"] / r.t for r in per.join(tot, "capture_id").collect()}
    got = {(r.capture_id, r.sourcemac): r.share for r in jobs.heavy_transmitters_approx(spark, sf001).collect()}
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[k] >= 0.005 and abs(s - exact[k]) <= 0.1 * exact[k] for k, s in got.items())
