"""Typed readers for the landed survey tables.

A survey folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``
(a file or a folder of part files, possibly partitioned by ``capture_id``).
Readers always apply the declared schema; column pruning and filters reach the
Parquet scan because everything downstream is declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyscan.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, streaming: bool = False,
               max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table with its declared schema, as a batch or a file stream.

    A stream takes in at most so many files, or files of so many bytes (one at least), per micro-batch.
    """
    schema = SCHEMAS[name]
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        folder, pattern = _stream_location(spark, path)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        df = reader.parquet(folder)
    else:
        df = spark.read.schema(schema).parquet(path)
    # Cast to the declared types so files written with a narrower type still
    # give the same columns; the casts are no-ops when the file matches.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single-file table is watched through its folder and name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return str(hpath.getParent()), hpath.getName()
    return path, None


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that a job wrote; empty, with the same columns, if the job had nothing to write."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], schema)
    written = spark.read.schema(schema).parquet(path)
    names = schema.fieldNames() if isinstance(schema, StructType) else spark.createDataFrame([], schema).columns
    return written.select(*names)


def load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables of one survey folder."""
    return [read_table(spark, table_path(folder, n), n) for n in names]
