"""The signal survey on a worked example, and its export as CSV."""

from __future__ import annotations

import csv
import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from skyscan.operators.names import device_names
from skyscan.operators.packets import require_packets
from skyscan.operators.signals import label_catalog, peak_signal, signal_matrix, survey_partials
from skyscan.sources.sinks import read_text_lines, write_survey_csv
from tests import builders

AA, BB, CC = "AA:AA:AA:AA:AA:AA", "BB:BB:BB:BB:BB:BB", "CC:CC:CC:CC:CC:CC"

DEVICES = [
    (1, AA, '{"kismet.device.base.name": "old"}'),
    (2, AA, '{"kismet.device.base.name": "Cafe"}'),
    (3, BB, '{"kismet.device.base.name": "Home"}'),
    (4, BB, '{"kismet.device.base.name": "Home'),  # truncated on purpose
]
PACKETS = [
    (1, 1704067199, BB, 5180000.0, -70, None, None, None, None),
    (2, 1704067200, AA, 2412000.0, -60, 0.5, -1.25, 10.0, 90.0),
    (3, 1704067200, AA, 2412000.0, -50, 0.625, None, None, 91.0),
    (4, 1704067200, None, 2412000.0, -10, 0.75, 0.75, 99.0, 99.0),
    (5, 1704067203, CC, 2484000.0, -80, None, None, 12.0, None),
    (6, None, AA, 2412000.0, -20, 0.75, 0.75, 99.0, 99.0),
]
LB = f"NaN [{BB}]  @ CH36 (5180.0MHz)"
LA = f"Cafe [{AA}]  @ CH1 (2412.0MHz)"
LC = f"NaN [{CC}]  @ CHNaN (2484.0MHz)"


@pytest.fixture()
def example(spark):
    return builders.packets(spark, PACKETS), builders.devices(spark, DEVICES)


def test_catalog_order_and_names(example):
    p, d = example
    names = {r.devmac: r.name for r in device_names(d).collect()}
    assert names == {AA: "Cafe", BB: "NaN"}
    cat = label_catalog(p, device_names(d)).orderBy("rank").collect()
    assert [(r.label, r.rank, r.first_ts, r.channel) for r in cat] == [
        (LB, 1, 1704067199, 36), (LA, 2, 1704067200, 1), (LC, 3, 1704067203, None)]


def test_matrix_unpivots_to_peaks(spark, sf001):
    from skyscan.sources.tables import load
    p, d = load(spark, sf001, "packets", "devices")
    peaks = peak_signal(p, device_names(d))
    matrix = signal_matrix(peaks)
    flat = matrix.selectExpr("capture_id", "ts_sec", "explode(signals) AS (label, signal)")
    assert flat.exceptAll(peaks).isEmpty() and peaks.exceptAll(flat).isEmpty()


def test_no_valid_packet_fails(spark):
    p = builders.packets(spark, [(1, None, AA, 2412000.0, -1, None, None, None, None)])
    with pytest.raises(ValueError):
        require_packets(p)


def _json(s):
    import json
    return json.dumps(s)


def test_exports_write_or_fail_cleanly(spark, example, scratch):
    from skyscan import jobs
    from skyscan.session import checkpoint_root
    p, d = example
    work = os.path.join(checkpoint_root(spark), "skyscan")
    for folder, packets in ((f"{scratch}/good", p), (f"{scratch}/bad", p.where("sourcemac IS NULL"))):
        packets.write.parquet(f"{folder}/packets.parquet")
        d.write.parquet(f"{folder}/devices.parquet")
    before = set(os.listdir(work)) if os.path.exists(work) else set()
    assert jobs.signal_survey(spark, f"{scratch}/good").count() == 3
    assert jobs.survey_csv_export(spark, f"{scratch}/good").count() == 4
    written = set(os.listdir(work))
    (texts,) = [name for name in written - before if name.startswith("survey_csv-")]
    assert read_text_lines(spark, os.path.join(work, texts), "\n").count() == 4
    for job in (jobs.signal_survey, jobs.survey_csv_export):
        with pytest.raises(ValueError):
            job(spark, f"{scratch}/bad")
    assert set(os.listdir(work)) == written


def text_files(folder):
    found = glob.glob(f"{folder}/capture_id=*/*.txt")
    return {path: open(path, newline="").read() for path in found}


def test_export_stopped_midway_leaves_the_old_files(spark, scratch):
    """One capture's records break while the others are already written; no file may change."""
    old = spark.createDataFrame([(c, n, f"old {n}") for c in "abcdef" for n in (1, 2)], "capture_id string, line_no long, line string")
    write_survey_csv(old, f"{scratch}/csv")
    before = text_files(f"{scratch}/csv")
    assert len(before) == 6
    new = old.withColumn("line", F.when((F.col("capture_id") == "f") & (F.col("line_no") == 2), F.raise_error(
        F.lit("stopped"))).otherwise(F.lit("new")))
    with pytest.raises(Exception, match="stopped"):
        write_survey_csv(new, f"{scratch}/csv")
    assert text_files(f"{scratch}/csv") == before
    write_survey_csv(new.where("capture_id = 'a'"), f"{scratch}/csv")
    after = text_files(f"{scratch}/csv")
    assert sorted(after.values()) == ["new\nnew\n"] + ["old 1\nold 2\n"] * 5


def test_wide_matrix_of_one_capture(spark, example):
    from skyscan.operators.signals import signal_matrix_wide
    p, d = example
    names = device_names(d)
    wide = signal_matrix_wide(peak_signal(p, names), label_catalog(p, names), "cap")
    assert wide.columns == ["ts_sec", LB, LA, LC]
    rows = {r[0]: tuple(r[1:]) for r in wide.collect()}
    assert rows == {1704067199: (-70, None, None), 1704067200: (None, -50, None), 1704067203: (None, None, -80)}


def test_capture_with_very_many_labels_comes_out_whole(spark):
    from skyscan.operators.signals import signal_matrix_wide, signal_tiles
    n = 20_000
    heard = spark.range(n).select(F.lit("cap").alias("capture_id"), (F.col("id") % 7).alias("ts_sec"),
                                  F.concat(F.lit("label "), "id").alias("label"), (-F.col("id")).cast("int").alias("signal"))
    catalog = heard.select("capture_id", "label", (1 - F.col("signal")).alias("rank"))
    tiles = signal_tiles(heard, catalog)
    values = F.array(*[f"s{i}" for i in range(1000)])
    found = tiles.select("tile", "ts_sec", F.posexplode(values).alias("place", "signal")).where("signal IS NOT NULL")
    right = (F.col("signal") == -(F.col("tile") * 1000 + F.col("place"))) & (F.col("ts_sec") == -F.col("signal") % 7)
    assert found.where(right).count() == found.count() == n
    last = signal_matrix_wide(heard, catalog, "cap", tile=19)
    assert last.columns == ["ts_sec", *[f"label {i}" for i in range(19_000, n)]]
    assert {r["label 19999"] for r in last.collect()} == {None, -19_999}
