"""Geotagging of arriving packets with the latest fix that has arrived, each packet once.

Two queries run one after the other over their file streams.  The first keeps the fixes of new
telemetry by capture and hour, with a small table that says which hours have any.  The second tags
each micro-batch of new packets by the same as-of join as the batch job.  It reads only the
hours of its packets and, for each, the one hour before that last had a fix; so a batch costs the
same however much telemetry came before.  Nothing waits for a watermark, so packets without a time,
packets of an older flight that arrives late and the last seconds of a flight all come out.
Repeated packets are dropped by their key, also across micro-batches: the rows written earlier
for the same captures tell which packets are known, so no keys are held in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyscan.operators.asof import FIX_FIELDS, MS_PER_BLOCK, geotag
from skyscan.operators.telemetry import HEARTBEAT, POSITION_MESSAGE, decode, well_formed
from skyscan.sources.tables import read_written

GEOTAGS = ("capture_id string, packet_id long, ts_sec long, fix_seq long, fix_ts_ms long, lat_deg double, lon_deg double, "
           "alt_m double, heading_deg double")
_FIXES = "capture_id string, hour long, seq long, ts_ms long, lat_deg double, lon_deg double, alt_m double, heading_deg double"
_PACKET_KEY = ["capture_id", "packet_id"]
_HOURS = "capture_id string, hour long, first_heartbeat long, last_fix long"


def _hour(ms: Column) -> Column:
    return F.floor(ms / F.lit(MS_PER_BLOCK))


def keep_fixes(telemetry: DataFrame, output: str, epoch: int) -> None:
    """Add the fixes of a micro-batch of telemetry to those below ``output``."""
    telemetry = telemetry.withColumn("hour", _hour(F.col("ts_ms"))).persist()
    is_fix = (F.col("msg_type") == POSITION_MESSAGE) & well_formed()
    fixes = decode(telemetry.where(is_fix)).select("capture_id", _hour(F.col("ts_ms")).alias("hour"), *FIX_FIELDS)
    fixes.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{output}/fixes/epoch={epoch}")
    (telemetry.groupBy("capture_id", "hour").agg(
        F.min(F.when(F.col("msg_type") == HEARTBEAT, F.col("seq"))).alias("first_heartbeat"),
        F.max(F.when(is_fix, F.col("seq"))).alias("last_fix")).write.mode("overwrite").parquet(f"{output}/hours/epoch={epoch}"))
    telemetry.unpersist()


def fixes_for(packets: DataFrame, output: str) -> DataFrame:
    """The kept fixes after their capture's first heartbeat that ``packets`` may need."""
    spark = packets.sparkSession
    hours = read_written(spark, f"{output}/hours", _HOURS)
    gates = hours.groupBy("capture_id").agg(F.min("first_heartbeat").alias("gate")).where("gate is not null")
    with_fix = hours.join(gates, "capture_id").where("last_fix > gate").select("capture_id", "gate", "hour").distinct()
    wanted = packets.where("ts_sec is not null").select(
        "capture_id", _hour(F.col("ts_sec") * 1000 + 999).alias("wanted")).distinct()
    near = with_fix.join(wanted, "capture_id").where("hour <= wanted").groupBy("capture_id", "gate", "wanted").agg(
        F.max("hour").alias("last"), F.max(F.when(F.col("hour") < F.col("wanted"), F.col("hour"))).alias("before"))
    needed = near.select("capture_id", "gate", F.explode(F.array("last", "before")).alias("hour")).where("hour is not null").distinct()
    needed = needed.persist()
    folders = [r[0] for r in needed.select("hour").distinct().collect()]  # as few as the hours that the packets span
    fixes = read_written(spark, f"{output}/fixes", _FIXES).where(F.col("hour").isin(folders))
    return fixes.join(needed, ["capture_id", "hour"]).where("seq > gate").select("capture_id", *FIX_FIELDS)


def new_packets(batch: DataFrame, output: str, epoch: int) -> DataFrame:
    """The packets of a micro-batch, each once, without those that earlier micro-batches have tagged."""
    packets = batch.dropDuplicates(_PACKET_KEY)
    if epoch == 0:
        return packets
    captures = [r[0] for r in batch.select("capture_id").distinct().collect()]
    written = read_written(batch.sparkSession, f"{output}/rows", f"{GEOTAGS}, epoch long")
    known = written.where((F.col("epoch") < epoch) & F.col("capture_id").isin(captures))
    return packets.join(known.select(*_PACKET_KEY), _PACKET_KEY, "left_anti")


def run_geotag_stream(packet_stream: DataFrame, telemetry_stream: DataFrame, output_path: str) -> None:
    """Process what has arrived in both streams and stop; later runs on the same path go on from there.

    Results lie in ``<output_path>/rows``, one folder per micro-batch, which a
    repeated micro-batch replaces.
    """
    def tag(batch: DataFrame, epoch: int) -> None:
        tagged = geotag(new_packets(batch, output_path, epoch), fixes_for(batch, output_path))
        (tagged.select(*[c.split()[0] for c in GEOTAGS.split(", ")]).hint("rebalance", "capture_id").write.mode("overwrite")
         .partitionBy("capture_id").parquet(f"{output_path}/rows/epoch={epoch}"))

    def run(stream: DataFrame, write, checkpoint: str) -> None:
        (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{output_path}/{checkpoint}")
         .trigger(availableNow=True).start().awaitTermination())

    run(telemetry_stream, lambda batch, epoch: keep_fixes(batch, output_path, epoch), "_telemetry")
    run(packet_stream.select("capture_id", "packet_id", "ts_sec"), tag, "_packets")


def read_geotags(spark: SparkSession, output_path: str) -> DataFrame:
    """The packets tagged so far by ``run_geotag_stream``."""
    return read_written(spark, f"{output_path}/rows", GEOTAGS)
