"""Flights whose heartbeats have stopped, with the drone's last known position.

A link that never recovers sends nothing that could raise its own alert.  So one small
row per flight is kept as streaming state and written after every micro-batch, and all of them
are held against the latest time that any flight has reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyscan.operators.telemetry import HEARTBEAT, POSITION_MESSAGE, decode, well_formed
from skyscan.sources.tables import read_written

_SIGNS = ("capture_id string, heartbeat struct<seq:long,ts_ms:long>, position struct<seq:long,lat:int,lon:int,relative_alt:int,"
          "hdg:int,vx:int,vy:int,ts_ms:long>, latest long, epoch long")


def last_signs(telemetry: DataFrame) -> DataFrame:
    """Per capture, its last heartbeat, its last position that is not 0, 0, and the latest time of any message."""
    heartbeat = F.when(F.col("msg_type") == HEARTBEAT, F.struct("seq", "ts_ms"))
    located = (F.col("msg_type") == POSITION_MESSAGE) & well_formed() & ((F.col("lat") != 0) | (F.col("lon") != 0))
    position = F.when(located, F.struct("seq", "lat", "lon", "relative_alt", "hdg", "vx", "vy", "ts_ms"))
    return telemetry.groupBy("capture_id").agg(
        F.max(heartbeat).alias("heartbeat"), F.max(position).alias("position"), F.max("ts_ms").alias("latest"))


def lost_links(signs: DataFrame, max_silence_ms: int = 3000) -> DataFrame:
    """Captures of ``last_signs`` whose last heartbeat is older than ``max_silence_ms`` by the latest time of all."""
    now = signs.agg(F.max("latest").alias("now"))
    silent = signs.join(now, F.col("now") - F.col("heartbeat.ts_ms") > max_silence_ms)
    position = decode(silent.where("position is not null").select("capture_id", "position.*")).select(
        "capture_id", "lat_deg", "lon_deg", "alt_m")
    return silent.select("capture_id", F.col("heartbeat.seq").alias("last_seq"), F.col("heartbeat.ts_ms").alias("last_ts_ms")).join(
        position, "capture_id", "left")


def start_last_signs(telemetry_stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of every flight's last signs current.

    Rows may arrive in any order and repeatedly.  Two folders take turns, so a reader always
    finds a whole table, and a batch that runs again replaces its own.
    """
    def write(signs: DataFrame, epoch: int) -> None:
        signs.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{output}/turn={epoch % 2}")

    return (last_signs(telemetry_stream).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_lost_links(spark: SparkSession, output: str, max_silence_ms: int = 3000) -> DataFrame:
    """The links that are lost by the latest micro-batch; a heartbeat that arrived since an alert has withdrawn it."""
    table = read_written(spark, output, _SIGNS)
    newest = table.agg(F.max("epoch").alias("epoch"))
    return lost_links(table.join(newest, "epoch").drop("epoch"), max_silence_ms)
