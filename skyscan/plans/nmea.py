"""Telemetry to the bridge's NMEA sentences: two per accepted position fix, GGA then RMC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.functions.nmea import gga_body, rmc_body, with_checksum
from skyscan.operators.telemetry import SPEED_ALPHA, smoothed_speed


def nmea_sentences(fixes: DataFrame) -> DataFrame:
    """``capture_id, seq, pos, sentence`` for fixes carrying ``knots``; pos 0 is GGA, 1 is RMC."""
    gga = with_checksum(gga_body("ts_ms", "lat_deg", "lon_deg", "alt_m"))
    rmc = with_checksum(rmc_body("ts_ms", "lat_deg", "lon_deg", "knots", "heading_deg"))
    return fixes.select("capture_id", "seq", F.posexplode(F.array(gga, rmc)).alias("pos", "sentence")) \
        .withColumn("pos", F.col("pos").cast("int"))


def telemetry_to_nmea(telemetry: DataFrame, alpha: float = SPEED_ALPHA) -> DataFrame:
    """Landed telemetry to GGA and RMC sentences (heartbeat gate, fixes, smoothed speed)."""
    return nmea_sentences(smoothed_speed(telemetry, alpha))
