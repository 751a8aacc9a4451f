"""Fault counts and link-health checks of packet logs and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.functions.geo import haversine_m
from skyscan.functions.radio import wifi_channel
from skyscan.operators.ordered import previous_row, running_aggregate
from skyscan.operators.packets import distinct_packets, valid_packets
from skyscan.operators.telemetry import (
    HEARTBEAT, POSITION_MESSAGE, UNKNOWN_HEADING, decode_positions, distinct_messages, first_heartbeats,
    gated_fixes, seq_block, smoothed_speed, well_formed,
)

PACKETS_PER_BLOCK = 1 << 16  # packet logs are scanned in blocks of 65,536 packet ids


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def packet_quality(packets: DataFrame) -> DataFrame:
    """Per capture, counts of repeated rows, missing fields, off-plan frequencies and late frames."""
    raw = packets.groupBy("capture_id").agg(F.count(F.lit(1)).alias("rows"))
    blocks = packets.withColumn("_piece", F.floor(F.col("packet_id") / F.lit(PACKETS_PER_BLOCK)))
    d = distinct_packets(blocks, ["_piece", "ts_sec", "sourcemac", "frequency", "signal", "lat", "lon"],
                         dealt_by=["capture_id", "_piece"])
    late = running_aggregate(d, ["capture_id"], ["packet_id"], F.col("_piece"),
                             "ts_sec", "_max_before", how="max", inclusive=False)
    counts = late.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        _count_if(F.col("ts_sec").isNull()).alias("no_time"),
        _count_if(F.col("sourcemac").isNull()).alias("no_source"),
        _count_if(F.col("frequency").isNull()).alias("no_frequency"),
        _count_if(F.col("signal").isNull()).alias("no_signal"),
        _count_if(F.col("frequency").isNotNull() & wifi_channel("frequency").isNull()).alias("off_plan"),
        _count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_position"),
        _count_if(F.col("ts_sec") < F.col("_max_before")).alias("late"))
    return raw.join(counts, "capture_id").select(
        "capture_id", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated"),
        "no_time", "no_source", "no_frequency", "no_signal", "off_plan", "no_position", "late")


def telemetry_quality(telemetry: DataFrame) -> DataFrame:
    """Per capture, counts of repeats, pre-heartbeat rows, malformed positions and clock steps."""
    raw = telemetry.groupBy("capture_id").agg(F.count(F.lit(1)).alias("rows"))
    d = distinct_messages(telemetry)
    gate = first_heartbeats(d)
    stepped = previous_row(d.join(gate, "capture_id", "left"), ["capture_id"], ["seq"], seq_block(), ["ts_ms"])
    pos = F.col("msg_type") == POSITION_MESSAGE
    counts = stepped.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        _count_if(F.col("_first_heartbeat").isNull() | (F.col("seq") <= F.col("_first_heartbeat"))).alias(
            "before_heartbeat"),
        _count_if(pos & ~well_formed()).alias("malformed"),
        _count_if(pos & (F.col("hdg") == UNKNOWN_HEADING)).alias("unknown_heading"),
        _count_if(pos & (F.col("lat") == 0) & (F.col("lon") == 0)).alias("zero_position"),
        _count_if(F.col("msg_type") == "BAD_DATA").alias("bad_data"),
        _count_if(F.col("ts_ms") < F.col("prev_ts_ms")).alias("clock_steps"))
    return raw.join(counts, "capture_id").select(
        "capture_id", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated"), "before_heartbeat",
        "malformed", "unknown_heading", "zero_position", "bad_data", "clock_steps")


def gps_lock_delay(packets: DataFrame) -> DataFrame:
    """Seconds each capture logged packets before the first stored position."""
    v = valid_packets(packets)
    fix = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return v.groupBy("capture_id").agg(
        F.min("ts_sec").alias("first_ts"), F.min(F.when(fix, F.col("ts_sec"))).alias("first_fix_ts")).withColumn(
        "delay_s", F.col("first_fix_ts") - F.col("first_ts"))


def telemetry_gaps(telemetry: DataFrame, min_gap_ms: int = 2000) -> DataFrame:
    """Consecutive messages (by seq) more than ``min_gap_ms`` apart in receive time."""
    d = distinct_messages(telemetry).select("capture_id", "seq", "ts_ms")
    p = previous_row(d, ["capture_id"], ["seq"], seq_block(), ["seq", "ts_ms"])
    gap = F.col("ts_ms") - F.col("prev_ts_ms")
    return p.where(gap > min_gap_ms).select("capture_id", "seq", "prev_seq", gap.alias("gap_ms"))


def heartbeat_gaps(telemetry: DataFrame, max_silence_ms: int = 3000) -> DataFrame:
    """Heartbeats arriving more than ``max_silence_ms`` after the previous one."""
    hb = distinct_messages(telemetry.where(F.col("msg_type") == HEARTBEAT)).select("capture_id", "seq", "ts_ms")
    p = previous_row(hb, ["capture_id"], ["seq"], seq_block(), ["seq", "ts_ms"])
    gap = F.col("ts_ms") - F.col("prev_ts_ms")
    return p.where(gap > max_silence_ms).select("capture_id", "seq", "prev_seq", gap.alias("gap_ms"))


def telemetry_message_mix(telemetry: DataFrame) -> DataFrame:
    """Messages of each type per capture and the time range they span."""
    return telemetry.groupBy("capture_id", "msg_type").agg(
        F.count_distinct("seq").alias("messages"), F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"))


def position_rate_check(telemetry: DataFrame, limit_per_second: int = 10) -> DataFrame:
    """Seconds with fixes, the busiest second, and seconds above the bridge's pace."""
    per_second = gated_fixes(telemetry).groupBy("capture_id", F.floor(F.col("ts_ms") / 1000).alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"))
    return per_second.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("seconds"), F.max("_n").alias("max_per_second"),
        _count_if(F.col("_n") > limit_per_second).alias("seconds_over"))


def _flight_fixes(telemetry: DataFrame) -> DataFrame:
    return decode_positions(telemetry).where(~((F.col("lat_deg") == 0) & (F.col("lon_deg") == 0)))


def flight_summary(telemetry: DataFrame) -> DataFrame:
    """Per flight: fixes, time range, highest altitude, top speed and haversine path length."""
    fixes = _flight_fixes(telemetry)
    p = previous_row(fixes, ["capture_id"], ["seq"], seq_block(), ["lat_deg", "lon_deg"])
    step = F.when(F.col("prev_lat_deg").isNotNull(),
                  haversine_m(F.col("prev_lat_deg"), F.col("prev_lon_deg"), F.col("lat_deg"), F.col("lon_deg")))
    return p.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("fixes"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.max("alt_m").alias("max_alt_m"), F.max("speed_ms").alias("max_speed_ms"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("path_m"))


def flight_segments(telemetry: DataFrame, threshold_m: float = 2.0) -> DataFrame:
    """Airborne segments: maximal runs of consecutive fixes above ``threshold_m``."""
    fixes = _flight_fixes(telemetry).withColumn("_air", F.col("alt_m") > F.lit(threshold_m))
    p = previous_row(fixes, ["capture_id"], ["seq"], seq_block(), ["_air"])
    starts = p.withColumn("_start", F.when(F.col("_air") & ~F.coalesce(F.col("prev__air"), F.lit(False)),
                                           F.lit(1)).otherwise(F.lit(0)))
    numbered = running_aggregate(starts, ["capture_id"], ["seq"], seq_block(), "_start", "segment")
    return numbered.where(F.col("_air")).groupBy("capture_id", "segment").agg(
        F.min_by("ts_ms", "seq").alias("start_ts_ms"), F.max_by("ts_ms", "seq").alias("end_ts_ms"),
        F.count(F.lit(1)).alias("fixes"), F.max("alt_m").alias("max_alt_m")).withColumn(
        "segment", F.col("segment").cast("int"))


def speed_per_second(telemetry: DataFrame) -> DataFrame:
    """Per flight and second: fixes, the last smoothed speed and knots, and the top raw speed."""
    fixes = smoothed_speed(telemetry)
    return fixes.groupBy("capture_id", F.floor(F.col("ts_ms") / 1000).cast("long").alias("ts")).agg(
        F.count(F.lit(1)).alias("fixes"), F.max_by("speed_ema", "seq").alias("speed_ema"),
        F.max_by("knots", "seq").alias("knots"), F.max("speed_ms").alias("max_speed_ms"))


def capture_inventory(capture_files: DataFrame, packets: DataFrame, devices: DataFrame,
                      telemetry: DataFrame) -> DataFrame:
    """Per discovered capture file: its host and size, and what the landed tables hold for it.

    Lists every non-empty ``.kismet`` file with its valid packets, device
    records, telemetry messages and the first and last valid packet second, so
    files whose data never landed (or landed without telemetry) stand out.
    """
    from skyscan.sources.captures import list_captures
    files = list_captures(capture_files)
    pk = valid_packets(packets).groupBy("capture_id").agg(
        F.count_distinct("packet_id").alias("valid_packets"), F.min("ts_sec").alias("first_ts"),
        F.max("ts_sec").alias("last_ts"))
    dv = devices.groupBy("capture_id").agg(F.count_distinct("device_id").alias("device_records"))
    tm = telemetry.groupBy("capture_id").agg(F.count_distinct("seq").alias("telemetry_messages"))
    out = files.join(pk, "capture_id", "left").join(dv, "capture_id", "left").join(tm, "capture_id", "left")
    return out.select(
        "capture_id", "path", "host", "length",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["valid_packets", "device_records",
                                                                  "telemetry_messages"]],
        "first_ts", "last_ts")
