"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyscan.functions.devices import blob_problem, device_name
from skyscan.functions.nmea import coordinate_text, decimal_text, nmea_checksum
from skyscan.functions.radio import channel_text, mhz_text, wifi_band, wifi_channel

NAME = "kismet.device.base.name"


def python_name(blob: bytes | None) -> str:
    """The naming rule, stated with the standard library's strict JSON parser."""
    if blob is None:
        return "NaN"
    try:
        text = blob.decode("utf-8")
    except UnicodeDecodeError:
        return "NaN"

    def no_constants(token):
        raise ValueError(token)
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: p, parse_constant=no_constants)
    except ValueError:
        return "NaN"
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
        return "NaN"
    values = [v for k, v in pairs if k == NAME]
    if not values:
        return "NaN"
    v = values[-1]
    return v if isinstance(v, str) and v != "" else "NaN"


# Made-up device blobs covering the odd cases of real captures.
BLOBS = [
    None, b"", b"   ", b"{}", b"[]", b"12", b'"x"', b"null",
    b'{"kismet.device.base.name": "Cafe"}',
    b'{"kismet.device.base.name": ""}',
    b'{"kismet.device.base.name": null}',
    b'{"kismet.device.base.name": 12}',
    b'{"kismet.device.base.name": false}',
    b'{"kismet.device.base.name": {"a": 1}}',
    b'{"kismet.device.base.name": "a", "kismet.device.base.name": "b"}',
    b'{"kismet.device.base.name": "a", "kismet.device.base.name": ""}',
    b"{'kismet.device.base.name': 'single'}",
    b'{"kismet.device.base.name": "trail"} junk',
    b'{"kismet.device.base.name": "two"}{"a": 1}',
    b'{"kismet.device.base.name": "ws"}  \n\t',
    b'  {"kismet.device.base.name": "lead"}',
    b'{"kismet.device.base.name": "cut',
    b'{"kismet.device.base.name": "tab\\tand\\nline"}',
    b'{"kismet.device.base.name": "raw\ttab"}',
    b'{"kismet.device.base.name": "NaN"}',
    b'{"kismet.device.base.name": " padded "}',
    '{"kismet.device.base.name": "Café 日本"}'.encode("utf-8"),
    b'{"kismet.device.base.name": "bad \xff utf"}',
    b'{"a": NaN, "kismet.device.base.name": "z"}',
    b'{"kismet.device.base.name": "q", "probe": [' + b",".join(b'"p%d"' % i for i in range(2000)) + b"]}",
    b'{"other": {"kismet.device.base.name": "nested"}}',
]


def test_device_names_follow_the_strict_rule(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BLOBS)], "i int, b binary")
    got = {r.i: r.n for r in df.select("i", device_name("b").alias("n")).collect()}
    for i, b in enumerate(BLOBS):
        assert got[i] == python_name(b), (b, got[i])


def test_blob_problems_only_for_unreadable_blobs(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BLOBS)], "i int, b binary")
    got = {r.i: r.p for r in df.select("i", blob_problem("b").alias("p")).collect()}
    for i, b in enumerate(BLOBS):
        readable = b is not None
        if readable:
            try:
                v = json.loads(b.decode("utf-8"), parse_constant=lambda t: (_ for _ in ()).throw(ValueError(t)))
                readable = isinstance(v, dict)
            except ValueError:
                readable = False
        assert (got[i] is None) == readable, (b, got[i])


def python_channel(f):
    if f is None:
        return None
    for lo, hi, base in ((2412000, 2472000, 2407000), (5180000, 5825000, 5000000), (5955000, 7115000, 5950000)):
        if lo <= f <= hi:
            return int((f - base) / 5000)
    return None


@pytest.mark.parametrize("khz,channel", [
    (2411999, None), (2412000, 1), (2416999, 1), (2472000, 13), (2484000, None),
    (5179999, None), (5180000, 36), (5825000, 165), (5825001, None), (0, None),
    (5935000, None), (5955000, 1), (7115000, 233), (7115001, None), (None, None), (2467500, 12)])
def test_channel_boundaries(spark, khz, channel):
    df = spark.createDataFrame([(None if khz is None else float(khz),)], "f double")
    (row,) = df.select(wifi_channel("f").alias("c"), channel_text(wifi_channel("f")).alias("t"),
                       wifi_band("f").alias("b")).collect()
    assert row.c == channel == python_channel(khz)
    assert row.t == ("NaN" if channel is None else str(channel))
    assert (row.b == "unmapped") == (channel is None)


def test_mhz_text_is_python_float_text(spark):
    values = [2412000.0, 2467500.0, 5935000.0, 0.0, 2412001.0, 7115000.0, 1.0, 123456789.0, 5.0, None]
    df = spark.createDataFrame([(v,) for v in values], "f double")
    got = [r.t for r in df.select(mhz_text("f").alias("t")).collect()]
    want = ["nan" if v is None else str(v / 1000) for v in values]
    assert all(g == w if w == "nan" else float(g) == float(w) and "e" not in g.lower() for g, w in zip(got, want))
    assert got[:5] == ["2412.0", "2467.5", "5935.0", "0.0", "2412.001"]


def test_decimal_text_rounds_like_python(spark):
    rnd = random.Random(7)
    raw = list(range(-200, 200)) + [rnd.randint(-1_800_000_000, 1_800_000_000) for _ in range(3000)]
    raw += [n * 50 for n in range(-300, 300)] + [n * 100 + 50 for n in range(-500, 500)]
    df = spark.createDataFrame([(n, n / 1e7, n / 1e3, n / 1e2) for n in raw],
                               "n long, deg double, m double, h double")
    out = df.select("n", "deg", "m", "h", coordinate_text("deg").alias("c"), decimal_text("m", 1).alias("m1"),
                    decimal_text("h", 1).alias("h1")).collect()
    for r in out:
        assert r.c == f"{abs(r.deg):.5f}", (r.n, r.c)
        assert r.m1 == f"{r.m:.1f}", (r.n, r.m1)
        assert r.h1 == f"{r.h:.1f}", (r.n, r.h1)


def test_knots_text_rounds_like_python(spark):
    rnd = random.Random(11)
    vals = [rnd.uniform(0, 60) * 1.94384 for _ in range(5000)] + [0.25, 0.35, 12.25, 0.05, 0.15]
    df = spark.createDataFrame([(v,) for v in vals], "k double")
    for r in df.select("k", decimal_text("k", 1).alias("t")).collect():
        assert r.t == f"{r.k:.1f}"


def python_checksum(body: str) -> str:
    x = 0
    for c in body:
        x ^= ord(c)
    return f"{x:02X}"


def test_checksum(spark):
    bodies = ["GPGGA,235959,37.77490,N,122.41940,W,1,08,0.9,12.2,M,0.0,M,,", "A", "", "GPRMC,000000,A,x"]
    df = spark.createDataFrame([(b,) for b in bodies], T.StructType([T.StructField("b", T.StringType())]))
    got = [r.c for r in df.select(nmea_checksum(F.col("b")).alias("c")).collect()]
    assert got == [python_checksum(b) for b in bodies]
