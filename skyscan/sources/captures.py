"""Discovering capture files among everything the survey hosts landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE_SUFFIX = ".kismet"


def list_captures(capture_files: DataFrame) -> DataFrame:
    """Non-empty files ending in ``.kismet`` (case-sensitive) with their capture id.

    Journals (``.kismet-journal``), earlier ``.csv`` exports, upper-case
    ``.KISMET`` files and empty files of aborted runs are skipped.
    """
    return (capture_files.where(F.col("path").endswith(CAPTURE_SUFFIX) & (F.col("length") > 0))
            .select(F.regexp_extract("path", r"([^/]*)\.kismet$", 1).alias("capture_id"),
                    "path", "host", "length", "modified_at"))


def require_captures(captures: DataFrame) -> DataFrame:
    """Fail when no capture file was found."""
    if captures.isEmpty():
        raise FileNotFoundError("no capture file (*.kismet) found")
    return captures


def scan_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files below a landing folder as ``path, host, length, modified_at``.

    Only file metadata is read (the ``binaryFile`` source with the content column
    pruned); ``host`` is the folder the file lies in.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime"))
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("host"),
        "length", F.col("modificationTime").alias("modified_at"))
