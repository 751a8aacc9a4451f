"""Writers: partitioned tables, per-capture CSV and NMEA text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition: str = "capture_id", dealt: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by capture, replacing only the captures it holds.

    Dynamic partition overwrite makes a re-run over the same input leave the
    same table, and leaves other captures untouched.  Adaptive execution cuts a
    large capture into several files, each written by its own task.  ``dealt`` rows
    are already shuffled so that each capture lies in few tasks.
    """
    ((df if dealt else df.hint("rebalance", partition)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def write_text_per_capture(lines: DataFrame, path: str, order: list[str], line_sep: str,
                           partition: str = "capture_id") -> None:
    """Write ``line`` as text files, one folder per capture, rows in ``order`` within each file."""
    (lines.repartition(partition).sortWithinPartitions(partition, *order)
     .select(partition, "line").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("lineSep", line_sep)
     .partitionBy(partition).text(path))


def write_survey_csv(csv_lines: DataFrame, path: str) -> None:
    """Write the wide survey CSV records (``capture_id, line_no, line``) as one file per capture.

    Records end in LF; the header is record 1 and data records follow in time order.
    """
    write_text_per_capture(csv_lines, path, ["line_no"], "\n")


def write_sentences(sentences: DataFrame, path: str) -> None:
    """Write NMEA sentences as ASCII text per capture, each ending in CR LF, in seq then pos order."""
    write_text_per_capture(sentences.withColumnRenamed("sentence", "line"), path, ["seq", "pos"], "\r\n")


def read_text_lines(spark, path: str, line_sep: str) -> DataFrame:
    """Read back per-capture text files written by the writers above."""
    return spark.read.option("lineSep", line_sep).text(path).select(
        "capture_id", F.col("value").alias("line"))
