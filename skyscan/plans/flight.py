"""The whole system: packets positioned from raw telemetry, then the survey in true degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.operators.asof import fix_per_second, geotag
from skyscan.operators.names import device_names
from skyscan.operators.packets import distinct_packets, valid_packets
from skyscan.operators.signals import labelled_signals, peak_signal
from skyscan.operators.telemetry import decode_positions, gated_fixes
from skyscan.operators.track import track_from_positions
from skyscan.plans.survey import join_track_signals
from skyscan.schemas import SURVEY_COLUMNS


def geotag_packets(packets: DataFrame, telemetry: DataFrame, tolerance_s: float | None = None) -> DataFrame:
    """Each distinct packet with the capture's latest gated fix as of the end of its second."""
    tagged = geotag(distinct_packets(packets, ["ts_sec"]),
                    gated_fixes(telemetry), tolerance_s)
    return tagged.select("capture_id", "packet_id", "ts_sec", "fix_seq", "fix_ts_ms",
                         "lat_deg", "lon_deg", "alt_m", "heading_deg")


def telemetry_track(packets: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per-second track of valid packet seconds, positioned by the as-of fix (true degrees).

    All packets of one second share their fix, so the fix is looked up once per
    second rather than joined to every packet.
    """
    seconds = valid_packets(packets).select("capture_id", "ts_sec").distinct()
    lookup = fix_per_second(seconds, gated_fixes(telemetry))
    per_second = lookup.select("capture_id", "ts_sec",
                               F.col("fix.lat_deg").alias("lat"), F.col("fix.lon_deg").alias("lon"),
                               F.col("fix.alt_m").alias("alt"), F.col("fix.heading_deg").alias("heading"))
    return track_from_positions(per_second)


def flight_survey_signals(packets: DataFrame, devices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """``flight_survey`` rows plus the label's ``sourcemac`` (for per-transmitter analyses)."""
    names = device_names(devices)
    tr = telemetry_track(packets, telemetry)
    sig = labelled_signals(packets, names)
    return tr.join(sig, ["capture_id", "ts_sec"], "inner")


def flight_survey(packets: DataFrame, devices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Signal survey with positions from telemetry fixes (scale 1, full precision)."""
    names = device_names(devices)
    return join_track_signals(telemetry_track(packets, telemetry), peak_signal(packets, names)).select(
        *SURVEY_COLUMNS)


def packet_position_drift(packets: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per capture, how far the rescaled stored packet coordinates lie from the as-of fixes."""
    pk = distinct_packets(
        packets.where(F.col("ts_sec").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()),
        ["ts_sec", "lat", "lon"])
    seconds = pk.select("capture_id", "ts_sec").distinct()
    lookup = fix_per_second(seconds, gated_fixes(telemetry)).where(F.col("fix").isNotNull())
    joined = pk.join(lookup, ["capture_id", "ts_sec"], "inner")
    lat_err = F.abs(F.col("lat") * F.lit(60) - F.col("fix.lat_deg"))
    lon_err = F.abs(F.col("lon") * F.lit(60) - F.col("fix.lon_deg"))
    return joined.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("compared"),
        F.max(lat_err).alias("max_lat_err"), F.max(lon_err).alias("max_lon_err"),
        F.avg(lat_err).alias("mean_lat_err"), F.avg(lon_err).alias("mean_lon_err"))


def repaired_positions(packets: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every distinct packet's true position, undoing the sniffer's reading of degrees as ``ddmm.mmmm``.

    A stored longitude size below 1 stands for under 60 degrees, one from 5/3 up for
    140 degrees and more.  In between it may stand for either of two longitudes 40
    degrees apart; the flight's first telemetry position tells which one is near.
    """
    at_origin = (F.col("lat_deg") == 0) & (F.col("lon_deg") == 0)
    reference = decode_positions(telemetry).where(~at_origin).groupBy("capture_id").agg(
        F.min_by("lon_deg", "seq").alias("_reference"))
    size = F.abs("lon")
    sign = F.when(F.col("lon") < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    small, large = sign * (size * 60), sign * (size * 60 + 40)
    nearer = F.when(F.abs(small - F.col("_reference")) <= F.abs(large - F.col("_reference")), small).when(
        F.col("_reference").isNotNull(), large)
    reading = F.when(F.col("lon").isNull(), None).when(size < 1, "plain").when(size >= 5 / 3, "shifted").when(
        F.col("_reference").isNull(), "ambiguous").otherwise("resolved")
    return distinct_packets(packets, ["lat", "lon"]).join(reference, "capture_id", "left").select(
        "capture_id", "packet_id", (F.col("lat") * 60).alias("lat_deg"),
        F.when(size < 1, small).when(size >= 5 / 3, large).otherwise(nearer).alias("lon_deg"), reading.alias("reading"))


def capture_time_bounds(packets: DataFrame, telemetry: DataFrame) -> DataFrame:
    """First and last times of each capture's radio log and telemetry, and the bridge's lead."""
    pk = packets.groupBy("capture_id").agg(F.min("ts_sec").alias("first_packet_ts"),
                                           F.max("ts_sec").alias("last_packet_ts"))
    tm = telemetry.groupBy("capture_id").agg(F.min("ts_ms").alias("first_telemetry_ms"),
                                             F.max("ts_ms").alias("last_telemetry_ms"))
    out = pk.join(tm, "capture_id", "full")
    return out.select("capture_id", "first_packet_ts", "last_packet_ts", "first_telemetry_ms",
                      "last_telemetry_ms",
                      (F.col("first_packet_ts") * 1000 - F.col("first_telemetry_ms")).alias("lead_ms"))


def airborne_signal_comparison(packets: DataFrame, devices: DataFrame, telemetry: DataFrame,
                               threshold_m: float = 2.0) -> DataFrame:
    """Per capture and transmitter: strongest signal and seconds heard in the air and on the ground."""
    rows = flight_survey_signals(packets, devices, telemetry).where(
        F.col("Altitude").isNotNull() & F.col("signal").isNotNull())
    air = F.col("Altitude") > F.lit(threshold_m)
    return rows.groupBy("capture_id", "sourcemac").agg(
        F.max(F.when(air, F.col("signal"))).alias("air_max"),
        F.max(F.when(~air, F.col("signal"))).alias("ground_max"),
        F.count_distinct(F.when(air, F.col("ts_sec"))).alias("air_seconds"),
        F.count_distinct(F.when(~air, F.col("ts_sec"))).alias("ground_seconds"))


def coverage_grid_all_flights(packets: DataFrame, devices: DataFrame, telemetry: DataFrame,
                              cell_deg: float = 0.0005) -> DataFrame:
    """Archive-wide strongest signal per transmitter and grid cell, in true degrees."""
    rows = flight_survey_signals(packets, devices, telemetry).where(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull() & F.col("signal").isNotNull())
    cells = rows.select(
        F.floor(F.col("Latitude") / F.lit(cell_deg)).alias("cell_lat"),
        F.floor(F.col("Longitude") / F.lit(cell_deg)).alias("cell_lon"),
        "sourcemac", "signal", "capture_id", "ts_sec")
    return cells.groupBy("cell_lat", "cell_lon", "sourcemac").agg(
        F.max("signal").alias("max_signal"),
        F.count_distinct("capture_id").alias("captures"),
        F.count_distinct("capture_id", "ts_sec").alias("seconds"))


def transmitter_weighted_centroid(packets: DataFrame, devices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Signal-power-weighted mean of the drone positions where each transmitter was heard."""
    rows = flight_survey_signals(packets, devices, telemetry).where(
        F.col("signal").isNotNull() & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    per_second = rows.groupBy("capture_id", "sourcemac", "ts_sec").agg(
        F.max("signal").alias("s"), F.first("Latitude").alias("lat"), F.first("Longitude").alias("lon"))
    w = F.pow(F.lit(10.0), F.col("s") / F.lit(10.0))
    return per_second.groupBy("capture_id", "sourcemac").agg(
        (F.sum(w * F.col("lat")) / F.sum(w)).alias("lat_est"),
        (F.sum(w * F.col("lon")) / F.sum(w)).alias("lon_est"),
        F.count(F.lit(1)).alias("seconds_used"),
        F.max("s").alias("max_signal"))
