"""What the corpus operators share: session limits, written intermediate tables, labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyscan.session import prepare_session, work_dir

# Whole documents travel to Python in Arrow batches; both limits keep a batch of long texts small.
_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the library plus Arrow batches that stay small with very long texts."""
    prepare_session(spark)
    for key, value in _BATCHES.items():
        spark.conf.set(key, value)
    return spark


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``<folder>/<table>.parquet``."""
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Cuts the lineage and fixes the rows: later jobs, and tasks that run again
    after an executor is lost, all see the same table.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with numbered names for all columns but the ``used`` ones, and the names to give back.

    An operator that passes a table's other columns through can then name its helper columns freely.
    """
    names = {f"other {i}": c for i, c in enumerate(df.columns) if c not in used}
    numbered = {c: n for n, c in names.items()}
    return df.toDF(*[numbered.get(c, c) for c in df.columns]), names


def held_out_bucket(doc_id: Column, buckets: int) -> Column:
    """``crc32`` of the id's text modulo ``buckets``; null ids count as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets


def labelled_sample(df: DataFrame, label: str, per_label: int, *row: Column) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, chosen by a hash of ``row``.

    One cheap count of the labels sets each label's share, so no label is sorted
    or gathered; a final limit of twice the expected total bounds the sample even
    where many rows are identical.
    """
    df = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    place = F.pmod(F.xxhash64(*row), F.lit(1 << 30)) / float(1 << 30)
    return df.where(place < share[F.col(label)]).limit(2 * per_label * len(counts))
