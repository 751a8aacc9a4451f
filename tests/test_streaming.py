"""Streams equal their batch jobs over several micro-batches, with a stop and restart between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyscan.operators.names import device_names
from skyscan.operators.signals import peak_signal
from skyscan.operators.track import track
from skyscan.plans.nmea import telemetry_to_nmea
from skyscan.plans.quality import heartbeat_gaps
from skyscan.sources.tables import load, read_table
from skyscan.streaming import telemetry as ts
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small(spark):
    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.001")


def _land_files(df, folder, parts, order_col=None, start=0):
    """Write ``df`` as ``parts`` files, optionally cut by ranges of ``order_col``.

    Each file is written aside and then moved into the watched folder, so the
    stream only ever sees complete files.
    """
    os.makedirs(f"{folder}/in", exist_ok=True)
    if order_col:
        bounds = df.agg(F.min(order_col), F.max(order_col)).first()
        lo, hi = bounds[0], bounds[1] + 1
        step = (hi - lo) // parts + 1
        pieces = [df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
                  for i in range(parts)]
    else:
        bucket = F.pmod(F.xxhash64("packet_id", "ts_sec"), F.lit(parts))
        pieces = [df.where(bucket == i) for i in range(parts)]
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/stage-{start + i:03d}")
        for name in os.listdir(f"{folder}/stage-{start + i:03d}"):
            if name.endswith(".parquet"):
                os.replace(f"{folder}/stage-{start + i:03d}/{name}", f"{folder}/in/part-{start + i:03d}.parquet")


def _stream(spark, folder, table):
    os.makedirs(f"{folder}/in", exist_ok=True)
    return read_table(spark, f"{folder}/in", table, streaming=True, max_files_per_trigger=1)


def test_nmea_stream_equals_batch_across_restart(spark, small, scratch):
    (t,) = load(spark, small, "telemetry")
    ordered = t.orderBy("seq")
    first, rest = ordered.where(F.col("seq") < 1000), ordered.where(F.col("seq") >= 1000)
    _land_files(first, scratch, 3, "seq")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    ts.start_nmea_stream(_stream(spark, scratch, "telemetry"), out, ck).awaitTermination()
    _land_files(rest, scratch, 3, "seq", start=10)
    ts.start_nmea_stream(_stream(spark, scratch, "telemetry"), out, ck).awaitTermination()
    got = ts.read_nmea_stream_output(spark, out)
    want = telemetry_to_nmea(t)
    assert_same_rows(got, want.columns, want.collect())
    # Replaying a file that was already processed emits nothing new.
    _land_files(first.where(F.col("seq") < 200), scratch, 1, "seq", start=20)
    ts.start_nmea_stream(_stream(spark, scratch, "telemetry"), out, ck).awaitTermination()
    assert ts.read_nmea_stream_output(spark, out).count() == want.count()


def test_link_loss_stream_equals_batch(spark, small, scratch):
    (t,) = load(spark, small, "telemetry")
    _land_files(t, scratch, 4, "seq")
    out, ck = f"{scratch}/alerts", f"{scratch}/ck"
    ts.start_parquet_append(ts.link_loss_alerts(_stream(spark, scratch, "telemetry")), out, ck).awaitTermination()
    got = spark.read.parquet(out).select(F.col("capture_id").cast("string"), "seq", "prev_seq", "gap_ms")
    want = heartbeat_gaps(t)
    assert_same_rows(got, want.columns, want.collect())


def test_paced_replay_keeps_every_row(spark, small, scratch):
    (t,) = load(spark, small, "telemetry")
    _land_files(t, scratch, 4, "seq")
    out, ck = f"{scratch}/rows", f"{scratch}/ck"
    q = ts.start_paced_replay(_stream(spark, scratch, "telemetry"), out, ck, interval="200 milliseconds")
    q.processAllAvailable()
    q.stop()
    got = spark.read.schema(t.schema).parquet(out)
    want = t.where(F.col("msg_type") == "GLOBAL_POSITION_INT")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_geotag_stream_equals_batch(spark, small, scratch):
    """Every packet once, also without a time, from an older flight that arrives last, and at the very end."""
    from skyscan.plans.flight import geotag_packets
    from skyscan.streaming.geotag import read_geotags, run_geotag_stream
    p, t = load(spark, small, "packets", "telemetry")
    newest = p.agg(F.max("capture_id")).first()[0]
    os.makedirs(f"{scratch}/t/in")
    _land_files(t, f"{scratch}/t", 2, "seq")
    for turn, part in enumerate((p.where(F.col("capture_id") == newest), p.where(F.col("capture_id") != newest))):
        part.union(part.limit(3)).coalesce(1).write.mode("append").parquet(f"{scratch}/packets.parquet")
        run_geotag_stream(read_table(spark, f"{scratch}/packets.parquet", "packets", streaming=True, max_files_per_trigger=1),
                          _stream(spark, f"{scratch}/t", "telemetry"), f"{scratch}/out")
    got = read_geotags(spark, f"{scratch}/out")
    want = geotag_packets(p, t)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_geotag_stream_knows_repeats_without_state_in_memory(spark, scratch):
    from skyscan.streaming.geotag import read_geotags, run_geotag_stream
    from tests import builders
    builders.telemetry(spark, []).write.parquet(f"{scratch}/telemetry")
    packet = lambda number: (number, 100, "AA", 1.0, -50, None, None, None, None)
    for numbers in ([1, 2, 2], [2, 3, 3], [1, 3, 4]):
        builders.packets(spark, [packet(n) for n in numbers]).coalesce(1).write.mode("append").parquet(f"{scratch}/packets")
        run_geotag_stream(*(read_table(spark, f"{scratch}/{t}", t, streaming=True) for t in ("packets", "telemetry")), f"{scratch}/out")
    assert sorted(r.packet_id for r in read_geotags(spark, f"{scratch}/out").collect()) == [1, 2, 3, 4]
    assert not os.path.exists(f"{scratch}/out/_packets/state")


def test_late_position_after_another_message_emits_nothing(spark, scratch):
    # Made-up messages: the position with seq 9 arrives after seq 10 of another type was processed.
    from tests import builders
    gpi = (100_000_000, 200_000_000, 5000, 9000, 100, 0)
    for rows in ([(1, 1000, "HEARTBEAT", *[None] * 6), (10, 3000, "ATTITUDE", *[None] * 6)],
                 [(9, 2000, "GLOBAL_POSITION_INT", *gpi), (11, 4000, "GLOBAL_POSITION_INT", *gpi)]):
        builders.telemetry(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_table(spark, f"{scratch}/in", "telemetry", streaming=True)
        ts.start_nmea_stream(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        seqs = {r.seq for r in ts.read_nmea_stream_output(spark, f"{scratch}/out").collect()}
    assert seqs == {11}
