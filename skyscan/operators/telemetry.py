"""Flight-controller telemetry: heartbeat gate, position decoding and the smoothed speed."""

from __future__ import annotations

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["capture_id", "seq"]
HEARTBEAT = "HEARTBEAT"
POSITION_MESSAGE = "GLOBAL_POSITION_INT"
POSITION_FIELDS = ["lat", "lon", "relative_alt", "hdg", "vx", "vy"]
UNKNOWN_HEADING = 65535  # hdg value meaning "heading unknown"
SPEED_ALPHA = 0.25  # weight of the newest speed in the bridge's moving average
SEQ_PER_BLOCK = 1 << 16  # telemetry of one capture is scanned in blocks of 65,536 messages
FIX_COLUMNS = ["capture_id", "seq", "ts_ms", "lat_deg", "lon_deg", "alt_m", "heading_deg", "speed_ms"]


def seq_block(col: str = "seq"):
    return F.floor(F.col(col) / F.lit(SEQ_PER_BLOCK))


def distinct_messages(telemetry: DataFrame) -> DataFrame:
    """One row per ``(capture_id, seq)``; rows sharing that key are whole copies of one message."""
    return telemetry.distinct()


def first_heartbeats(telemetry: DataFrame) -> DataFrame:
    """Smallest ``seq`` of a heartbeat per capture (captures without one are absent)."""
    return (telemetry.where(F.col("msg_type") == HEARTBEAT)
            .groupBy("capture_id").agg(F.min("seq").alias("_first_heartbeat")))


def after_first_heartbeat(telemetry: DataFrame) -> DataFrame:
    """Messages with ``seq`` above their capture's first heartbeat; the gate never closes.

    The gate is one row per capture, joined back, so no capture is gathered into
    one task.
    """
    gate = first_heartbeats(telemetry)
    return (telemetry.join(gate, "capture_id", "inner")
            .where(F.col("seq") > F.col("_first_heartbeat"))
            .drop("_first_heartbeat"))


def position_messages(telemetry: DataFrame) -> DataFrame:
    return telemetry.where(F.col("msg_type") == POSITION_MESSAGE)


def well_formed():
    cond = None
    for c in POSITION_FIELDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def split_malformed(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed position messages, rejects with a ``reason``) — two complementary filters."""
    good = positions.where(well_formed())
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in POSITION_FIELDS])
    rejects = positions.where(~well_formed()).select(
        "capture_id", "seq", "ts_ms", F.concat(F.lit("null field: "), missing).alias("reason"))
    return good, rejects


def heading_degrees(hdg):
    """Centidegrees to degrees; the unknown marker 65535 becomes 0.0."""
    h = F.col(hdg) if isinstance(hdg, str) else hdg
    return F.when(h == UNKNOWN_HEADING, F.lit(0.0)).otherwise(h / F.lit(100.0))


def ground_speed(vx="vx", vy="vy"):
    """Horizontal speed in m/s from cm/s components; the squares are summed as exact integers."""
    x = F.col(vx).cast("long")
    y = F.col(vy).cast("long")
    return F.sqrt((x * x + y * y).cast("double")) / F.lit(100.0)


def decode(positions: DataFrame) -> DataFrame:
    """Degrees, metres, heading and ground speed of well-formed position messages."""
    return positions.select(
        "capture_id", "seq", "ts_ms",
        (F.col("lat") / F.lit(1e7)).alias("lat_deg"),
        (F.col("lon") / F.lit(1e7)).alias("lon_deg"),
        (F.col("relative_alt") / F.lit(1000.0)).alias("alt_m"),
        heading_degrees("hdg").alias("heading_deg"),
        (F.col("hdg") != UNKNOWN_HEADING).alias("heading_known"),
        ground_speed().alias("speed_ms"),
    )


def decode_positions(telemetry: DataFrame) -> DataFrame:
    """All well-formed position messages, once each, decoded; no heartbeat gate."""
    good = position_messages(telemetry).where(well_formed())
    return decode(distinct_messages(good))


def gated_fixes(telemetry: DataFrame) -> DataFrame:
    """Decoded fixes after the heartbeat gate (without the smoothed speed)."""
    good = position_messages(after_first_heartbeat(telemetry)).where(well_formed())
    return decode(distinct_messages(good)).select(*FIX_COLUMNS)


def position_rejects(telemetry: DataFrame) -> DataFrame:
    """Gated position messages that cannot be converted, once each, with the reason."""
    gated = after_first_heartbeat(telemetry)
    _, rejects = split_malformed(position_messages(distinct_messages(gated)))
    return rejects


def ema_step(alpha: float):
    """The bridge's update of the smoothed speed, exactly as it evaluates it."""
    keep = 1 - alpha

    def step(previous: float, speed: float) -> float:
        return alpha * speed + keep * previous
    return step


def _starting_speeds(alpha: float):
    def run(blocks: pd.DataFrame) -> pd.DataFrame:
        starts, value = [], 0.0
        blocks = blocks.sort_values("_blk")
        for fixes, end in zip(blocks["fixes"], blocks["end"]):
            starts.append(value)
            value = end + (1 - alpha) ** fixes * value
        return blocks.assign(start=starts)[["capture_id", "_blk", "start"]]
    return run


def block_starts(fixes: DataFrame, alpha: float) -> DataFrame:
    """The smoothed speed before each block's first fix: ``capture_id, _blk, start``.

    Each update is a linear step ``x -> a * x + b``, and so is a run of them: a block of
    ``n`` fixes takes ``x`` to ``(1 - alpha) ** n * x + end``, where ``end`` is its result from 0.
    Blocks are reduced to that pair on their own; only the pairs, one for each
    ``SEQ_PER_BLOCK`` messages, are then composed along the capture.
    """
    step = ema_step(alpha)
    speeds = F.sort_array(F.collect_list(F.struct("seq", "speed_ms")))
    blocks = fixes.groupBy("capture_id", "_blk").agg(speeds.alias("speeds")).select(
        "capture_id", "_blk", F.size("speeds").alias("fixes"),
        F.aggregate("speeds", F.lit(0.0), lambda x, s: step(x, s["speed_ms"])).alias("end"))
    return blocks.groupBy("capture_id").applyInPandas(_starting_speeds(alpha), "capture_id string, _blk long, start double")


def smooth_speed(fixes: DataFrame, alpha: float = SPEED_ALPHA) -> DataFrame:
    """Add ``speed_ema = alpha * speed_ms + (1 - alpha) * previous``, from 0, per capture in seq order.

    A prefix scan: the averages at the edges of all blocks are found first (see
    ``block_starts``), then every block runs the plain recurrence from its own start.  A
    capture of any length is therefore smoothed by many tasks, each holding one block.
    """
    step = ema_step(alpha)

    def run(block: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("seq", kind="stable")
        ema, out = float(start["start"].iloc[0]), []
        for speed in block["speed_ms"].tolist():
            ema = step(ema, speed)
            out.append(ema)
        return block.drop(columns="_blk").assign(speed_ema=out)

    out_schema = T.StructType([*fixes.schema.fields, T.StructField("speed_ema", T.DoubleType())])
    blocks = fixes.withColumn("_blk", seq_block())
    # An explicit partition count keeps the blocks spread over tasks: the
    # Python loop and the text formatting after it are CPU-bound, and adaptive
    # execution would otherwise merge small shuffle outputs into one task.
    parts = int(fixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, starts = (part.repartition(parts, "capture_id", "_blk") for part in (blocks, block_starts(blocks, alpha)))
    keys = ["capture_id", "_blk"]
    return rows.groupBy(*keys).cogroup(starts.groupBy(*keys)).applyInPandas(run, out_schema)


def smoothed_speed(telemetry: DataFrame, alpha: float = SPEED_ALPHA) -> DataFrame:
    """Gated fixes with the smoothed speed and its value in knots."""
    from skyscan.functions.nmea import to_knots
    fixes = smooth_speed(gated_fixes(telemetry), alpha)
    return fixes.withColumn("knots", to_knots("speed_ema")).select(
        *FIX_COLUMNS[:-1], "speed_ms", "speed_ema", "knots")
