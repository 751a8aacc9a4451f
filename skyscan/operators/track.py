"""Per-second position track of each capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.functions.timefmt import utc_date, utc_hms
from skyscan.operators.ordered import carry_forward, previous_row
from skyscan.operators.packets import STORED_COORDINATE_SCALE, rescale_coordinates, valid_packets

POSITION = ["lat", "lon", "alt", "heading"]
RENAMED = {"lat": "Latitude", "lon": "Longitude", "alt": "Altitude", "heading": "Heading"}
TRACK_POSITION = list(RENAMED.values())
SECONDS_PER_BLOCK = 3600  # track rows of one capture are scanned in blocks of an hour


def second_block(ts_col="ts_sec"):
    return F.floor(F.col(ts_col) / F.lit(SECONDS_PER_BLOCK))


def position_per_second(packets: DataFrame, scale: float = STORED_COORDINATE_SCALE) -> DataFrame:
    """Last non-null value of each position column per capture and second, by ``packet_id``.

    Each column is taken on its own, so one row may mix packets; 0.0 is a value.
    Map-side partial aggregation keeps the shuffle at one row per second and task.
    """
    per_second = (valid_packets(packets)
                  .groupBy("capture_id", "ts_sec")
                  .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("packet_id"))).alias(c)
                         for c in POSITION]))
    return rescale_coordinates(per_second, scale)


def forward_fill_track(per_second: DataFrame, columns=TRACK_POSITION) -> DataFrame:
    """Fill nulls of each column from earlier seconds of the same capture; adds no rows."""
    return carry_forward(per_second, ["capture_id"], ["ts_sec"], second_block(), list(columns))


def with_date_time(df: DataFrame, ts_col: str = "ts_sec") -> DataFrame:
    return df.withColumns({"Date": utc_date(F.col(ts_col)), "Time": utc_hms(F.col(ts_col))})


def track(packets: DataFrame, scale: float = STORED_COORDINATE_SCALE) -> DataFrame:
    """Per-second track: ``capture_id, ts_sec, Date, Time, Latitude, Longitude, Altitude, Heading``."""
    return track_from_positions(position_per_second(packets, scale))


def track_from_positions(per_second: DataFrame) -> DataFrame:
    """Rename, fill forward and add UTC date and time to a per-second position table."""
    renamed = per_second.select("capture_id", "ts_sec", *[F.col(k).alias(v) for k, v in RENAMED.items()])
    filled = forward_fill_track(renamed)
    return with_date_time(filled).select(
        "capture_id", "ts_sec", "Date", "Time", *TRACK_POSITION)


def track_seconds(packets: DataFrame) -> DataFrame:
    """Distinct ``(capture_id, ts_sec)`` having a valid packet."""
    return valid_packets(packets).select("capture_id", "ts_sec").distinct()


def track_gaps(packets: DataFrame) -> DataFrame:
    """Runs of missing seconds strictly between consecutive track seconds of a capture."""
    secs = track_seconds(packets)
    with_prev = previous_row(secs, ["capture_id"], ["ts_sec"], second_block(), ["ts_sec"])
    return (with_prev.where(F.col("ts_sec") - F.col("prev_ts_sec") > 1)
            .select("capture_id",
                    (F.col("prev_ts_sec") + 1).alias("gap_start"),
                    (F.col("ts_sec") - 1).alias("gap_end"),
                    (F.col("ts_sec") - F.col("prev_ts_sec") - 1).alias("seconds")))


def dense_track(packets: DataFrame, scale: float = STORED_COORDINATE_SCALE) -> DataFrame:
    """One row per second from a capture's first to its last track second, gaps carried forward.

    The seconds are generated per hour block (the capture's span is first split
    into blocks, then each block into seconds), so a long capture spreads over
    many tasks.
    """
    tr = track(packets, scale)
    bounds = tr.groupBy("capture_id").agg(F.min("ts_sec").alias("lo"), F.max("ts_sec").alias("hi"))
    blocks = bounds.select(
        "capture_id", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / SECONDS_PER_BLOCK),
                             F.floor(F.col("hi") / SECONDS_PER_BLOCK))).alias("blk"))
    seconds = blocks.select(
        "capture_id",
        F.explode(F.sequence(F.greatest(F.col("lo"), F.col("blk") * SECONDS_PER_BLOCK),
                             F.least(F.col("hi"), F.col("blk") * SECONDS_PER_BLOCK + SECONDS_PER_BLOCK - 1))
                  ).alias("ts_sec"))
    marked = tr.select("capture_id", "ts_sec", F.lit(True).alias("has_packets"),
                       *[F.struct(*TRACK_POSITION).alias("_pos")])
    grid = seconds.join(marked, ["capture_id", "ts_sec"], "left")
    filled = carry_forward(grid, ["capture_id"], ["ts_sec"], second_block(), ["_pos"])
    return filled.select("capture_id", "ts_sec",
                         F.coalesce(F.col("has_packets"), F.lit(False)).alias("has_packets"),
                         *[F.col(f"_pos.{c}").alias(c) for c in TRACK_POSITION])
