"""Telemetry decoding, the heartbeat gate, the smoothed speed and the NMEA text."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from skyscan.operators.telemetry import (
    after_first_heartbeat, decode_positions, gated_fixes, position_rejects, smooth_speed, smoothed_speed,
)
from skyscan.plans.nmea import telemetry_to_nmea
from skyscan.sources.sinks import read_text_lines, write_sentences
from tests import builders
from tests.scans import table_scans

GPI = "GLOBAL_POSITION_INT"
WORKED = [
    (1, 1704067198000, GPI, 1, 1, 0, 0, 900, 0),
    (2, 1704067198500, "HEARTBEAT", None, None, None, None, None, None),
    (3, 1704067199000, GPI, 377749000, -1224194000, 12250, 9025, 300, 400),
    (4, 1704067199500, GPI, None, 0, 0, 0, 900, 0),
    (5, 1704067200000, GPI, -50000000, 0, -40, 65535, -300, 400),
]
EXPECTED = [
    "$GPGGA,235959,37.77490,N,122.41940,W,1,08,0.9,12.2,M,0.0,M,,*51",
    "$GPRMC,235959,A,37.77490,N,122.41940,W,2.4,90.2,311223,,,A*5E",
    "$GPGGA,000000,5.00000,S,0.00000,E,1,08,0.9,-0.0,M,0.0,M,,*76",
    "$GPRMC,000000,A,5.00000,S,0.00000,E,4.3,0.0,010124,,,A*59",
]


def test_worked_sentences(spark):
    t = builders.telemetry(spark, WORKED)
    got = [r.sentence for r in telemetry_to_nmea(t).orderBy("seq", "pos").collect()]
    assert got == EXPECTED
    ema = {r.seq: r.speed_ema for r in smoothed_speed(t).collect()}
    assert ema == {3: 1.25, 5: 2.1875}
    (rej,) = position_rejects(t).collect()
    assert rej.seq == 4 and "lat" in rej.reason


def test_sentences_written_as_crlf(spark, scratch):
    t = builders.telemetry(spark, WORKED)
    write_sentences(telemetry_to_nmea(t), scratch)
    import glob
    (path,) = [p for p in glob.glob(f"{scratch}/capture_id=cap/*.txt")] or glob.glob(f"{scratch}/capture_id=cap/part-*")
    data = open(path, "rb").read()
    assert data == ("\r\n".join(EXPECTED) + "\r\n").encode("ascii")
    assert read_text_lines(spark, scratch, "\r\n").count() == 4


def test_gate_and_repeats(spark):
    rows = [(1, 0, GPI, 1, 1, 1, 1, 1, 1), (2, 1, "HEARTBEAT", None, None, None, None, None, None),
            (3, 2, GPI, 1, 1, 1, 1, 1, 1), (3, 2, GPI, 1, 1, 1, 1, 1, 1),
            (4, 3, "HEARTBEAT", None, None, None, None, None, None)]
    t = builders.telemetry(spark, rows).unionByName(
        builders.telemetry(spark, [(9, 5, GPI, 1, 1, 1, 1, 1, 1)], capture="no_heartbeat"))
    from skyscan.operators.telemetry import distinct_messages
    gated = after_first_heartbeat(distinct_messages(t))
    assert sorted(r.seq for r in gated.collect()) == [3, 4]
    assert decode_positions(t).count() == 3


def test_speed_does_not_overflow(spark):
    t = builders.telemetry(spark, [(1, 0, "HEARTBEAT", None, None, None, None, None, None),
                                   (2, 1, GPI, 0, 0, 0, 0, -32768, -32768)])
    (row,) = smoothed_speed(t).collect()
    assert abs(row.speed_ms - (2 * 32768 ** 2) ** 0.5 / 100) < 1e-12


def plain_recurrence(rows):
    state, out = {}, {}
    for cap, seq, _, speed in rows:
        out[cap, seq] = state[cap] = 0.25 * speed + 0.75 * state.get(cap, 0.0)
    return out


def blocked_average(spark, monkeypatch, rows, block):
    import skyscan.operators.telemetry as tm
    monkeypatch.setattr(tm, "SEQ_PER_BLOCK", block)
    df = spark.createDataFrame(rows, "capture_id string, seq long, ts_ms long, speed_ms double").repartition(5)
    return {(r.capture_id, r.seq): r.speed_ema for r in smooth_speed(df).collect()}


def test_blocked_average_equals_recurrence(spark, monkeypatch):
    """Once a block holds a few hundred fixes, the scan gives the same doubles as the plain recurrence."""
    rnd = random.Random(3)
    rows = [("a" if i % 3 else "b", i, i * 100, rnd.uniform(0, 30)) for i in range(1, 3000)]
    assert blocked_average(spark, monkeypatch, rows, 1024) == plain_recurrence(rows)


def test_average_carries_over_short_blocks_and_hovers(spark, monkeypatch):
    """Blocks of a few fixes, blocks without any, and a hover that outlasts many blocks."""
    rnd = random.Random(4)
    rows = [("a", i, i * 100, 0.0 if 300 < i < 1500 else rnd.uniform(0, 30)) for i in range(1, 2000) if i % 200 > 40]
    got, expected = blocked_average(spark, monkeypatch, rows, 16), plain_recurrence(rows)
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12) for k in expected)
    assert 0 < got["a", 1499] < 1e-90


def test_speed_reads_the_telemetry_once_beside_the_gate(spark, sf001):
    from skyscan.sources.tables import load
    assert len(table_scans(smoothed_speed(load(spark, sf001, "telemetry")[0]))) == 2


def test_every_checksum_verifies(spark, sf001):
    from skyscan.sources.tables import load
    (t,) = load(spark, sf001, "telemetry")
    s = telemetry_to_nmea(t)
    body = F.regexp_extract("sentence", r"^\$(.*)\*[0-9A-F]{2}$", 1)
    from skyscan.functions.nmea import nmea_checksum
    bad = s.where(F.concat(F.lit("$"), body, F.lit("*"), nmea_checksum(body)) != F.col("sentence"))
    assert bad.isEmpty()
    assert s.count() == 2 * gated_fixes(t).count()
