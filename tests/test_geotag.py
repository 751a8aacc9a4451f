"""As-of geotagging: the latest fix as of the end of each packet's second."""

from __future__ import annotations

from skyscan.operators.asof import geotag
from skyscan.plans.flight import flight_survey, geotag_packets
from tests import builders

GPI = "GLOBAL_POSITION_INT"


def _fixes(spark, rows):
    return spark.createDataFrame(
        [("cap", *r) for r in rows],
        "capture_id string, seq long, ts_ms long, lat_deg double, lon_deg double, alt_m double, heading_deg double")


def test_boundaries_ties_and_tolerance(spark):
    fixes = _fixes(spark, [(1, 10_000, 1.0, 1.0, 1.0, 1.0), (2, 10_999, 2.0, 2.0, 2.0, 2.0),
                           (3, 10_999, 3.0, 3.0, 3.0, 3.0), (4, 11_000, 4.0, 4.0, 4.0, 4.0)])
    packets = spark.createDataFrame([("cap", 1, 9), ("cap", 2, 10), ("cap", 3, 11), ("cap", 4, 20), ("cap", 5, None),
                                     ("other", 6, 10)], "capture_id string, packet_id long, ts_sec long")
    got = {r.packet_id: r.fix_seq for r in geotag(packets, fixes).collect()}
    assert got == {1: None, 2: 3, 3: 4, 4: 4, 5: None, 6: None}
    tol = {r.packet_id: r.fix_seq for r in geotag(packets, fixes, tolerance_s=5).collect()}
    assert tol == {1: None, 2: 3, 3: 4, 4: None, 5: None, 6: None}


def test_flight_survey_uses_telemetry_positions(spark):
    t = builders.telemetry(spark, [
        (1, 999_000, "HEARTBEAT", None, None, None, None, None, None),
        (2, 1_000_500, GPI, 100_000_000, -200_000_000, 5000, 9000, 0, 0),
        (3, 1_002_000, GPI, 110_000_000, -210_000_000, 6000, 65535, 0, 0)])
    p = builders.packets(spark, [
        (1, 999, "AA", 2412000.0, -50, 0.1, 0.1, 1.0, 1.0),
        (2, 1000, "AA", 2412000.0, -40, 0.1, 0.1, 1.0, 1.0),
        (3, 1001, "AA", 2412000.0, -30, None, None, None, None),
        (4, 1002, "BB", 5180000.0, -20, None, None, None, None)])
    d = builders.devices(spark, [])
    rows = {(r.ts_sec): r for r in flight_survey(p, d, t).collect()}
    assert rows[999].Latitude is None
    assert (rows[1000].Latitude, rows[1000].Longitude, rows[1000].Altitude, rows[1000].Heading) == (10.0, -20.0, 5.0, 90.0)
    assert rows[1001].Latitude == 10.0
    assert (rows[1002].Latitude, rows[1002].Heading) == (11.0, 0.0)
    tagged = {r.packet_id: r.fix_seq for r in geotag_packets(p, t).collect()}
    assert tagged == {1: None, 2: 2, 3: 2, 4: 3}


def test_stream_reads_only_the_hours_it_needs(spark, scratch):
    """Fixes every ten minutes for 20 hours, but none in hours 5 to 7; the first heartbeat comes in hour 2."""
    from skyscan.streaming.geotag import fixes_for, keep_fixes
    rows = [(i, i * 600_000, GPI, i, 1, 1, 1, 1, 1) for i in range(120) if not 30 <= i < 48]
    rows.append((13, 7_800_000, "HEARTBEAT", *[None] * 6))
    for epoch in range(2):
        keep_fixes(builders.telemetry(spark, [r for r in rows if r[0] % 2 == epoch]), scratch, epoch)

    def hours(*packet_hours):
        packets = spark.createDataFrame([("cap", 1, 3600 * h + 30) for h in packet_hours] + [("cap", 2, None), ("other", 3, 3600)],
                                        "capture_id string, packet_id long, ts_sec long")
        return sorted({r.ts_ms // 3_600_000 for r in fixes_for(packets, scratch).collect()})

    assert hours(0, 1) == [] and hours(2) == [2] and hours(3) == [2, 3]
    assert hours(6) == [4] and hours(8) == [4, 8] and hours(100) == [19]
