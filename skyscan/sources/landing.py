"""Landing jobs: raw files to typed tables partitioned by capture, repeats removed.

Re-running a landing over the same files, or after a failure, rewrites the same
capture partitions with the same rows (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyscan.schemas import SCHEMAS
from skyscan.sources.sinks import write_partitioned
from skyscan.sources.tables import read_table

ROWS_PER_PIECE = 1 << 20  # a longer capture lands in several pieces, each in a file of its own


def landed(raw: DataFrame, number: str) -> DataFrame:
    """Each distinct row once; rows sharing a table's key are whole copies of one record.

    One shuffle, by capture and piece of its row ``number``, serves both the removal of
    repeats and the files per capture.
    """
    pieces = raw.withColumn("_piece", F.floor(F.col(number) / F.lit(ROWS_PER_PIECE)))
    return pieces.repartition("capture_id", "_piece").distinct().drop("_piece")


def land_table(spark: SparkSession, source_path: str, target_path: str, table: str) -> DataFrame:
    """Read raw files with the declared schema, drop repeats and write partitioned by capture."""
    rows = landed(read_table(spark, source_path, table), SCHEMAS[table].fieldNames()[1])
    write_partitioned(rows, target_path, dealt=True)
    return read_table(spark, target_path, table)


def land_packets(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Land packet logs; no content filter and no rescaling, invalid frames are kept."""
    return land_table(spark, source_path, target_path, "packets")


def land_devices(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Land device records with their blobs unchanged as bytes."""
    return land_table(spark, source_path, target_path, "devices")


def land_telemetry(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Land decoded telemetry messages."""
    return land_table(spark, source_path, target_path, "telemetry")
