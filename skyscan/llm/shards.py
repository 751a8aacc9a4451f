"""Contiguous shards of nearly equal size, cut from a global prefix sum, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyscan.llm.common import written

BLOCK_ROWS = 1 << 14


def balanced_shards(rows: DataFrame, n_shards: int, size: Column) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards - 1``) and ``slot`` (position in the shard, from 0).

    The rows keep the order in which the table is read.  Every block of a few
    thousand consecutive rows reports its row count and total size; a prefix sum
    over these totals gives each block its start, and a row goes to the shard in
    whose equal share of the total its middle falls.  So shards are contiguous and
    differ from the mean by about one row's size.  Only block totals meet in one
    task, never rows.

    ``rows`` is written once with its row numbers, so select only the columns the
    result needs.  Defined cases: null or negative sizes count as 0; if all sizes
    are 0 every row goes to shard 0; repeated rows each get their own slot; an
    empty table stays empty; columns named ``shard`` or ``slot`` are replaced.
    """
    place = F.monotonically_increasing_id()
    numbered = written(rows.drop("shard", "slot").withColumns({
        "_row": place, "_size": F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long")}), "shards")
    numbered = numbered.withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))

    totals = numbered.groupBy("_block").agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select(
        "_block", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_total"))

    inside = Window.partitionBy("_block").orderBy("_row")
    middle = F.col("_bytes_before") + F.sum("_size").over(inside) - F.col("_size") / 2
    share = F.col("_total") / n_shards
    placed = numbered.join(starts, "_block").withColumns({
        "shard": F.when(F.col("_total") == 0, F.lit(0)).otherwise(
            F.least(F.floor(middle / F.nullif(share, F.lit(0.0))), F.lit(n_shards - 1))).cast("int"),
        "_index": F.col("_rows_before") + F.row_number().over(inside) - 1})
    first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(first, "shard").withColumn("slot", (F.col("_index") - F.col("_first")).cast("long")).select(
        *[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot")
