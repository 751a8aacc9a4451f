"""Ordered scans within a key (a capture, a transmitter) that never put a whole key in one task.

Spark evaluates a window partitioned by ``capture_id`` in one task per capture,
so one very long or very busy capture would become one huge task.  These helpers
split each key into *blocks* of consecutive rows (a block number that never
decreases along the order, such as the hour of a timestamp) and scan each block
in its own window partition.  Each block is then summarised by its last row,
taken from the scanned rows themselves (same partitioning, so no new shuffle and
no second pass over the input); the small summary table, one row per block, is
scanned across blocks and joined back.  Its size grows with the time span, not
with the rows, and adaptive execution broadcasts it when it is measured small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def _cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _order_key(order_cols: list[Column]) -> Column:
    return order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)


def _last_of_block(local: DataFrame, keys: Sequence[str], order_cols: list[Column],
                   values: dict[str, Column]) -> DataFrame:
    """One row per block with ``values`` evaluated on the block's last row."""
    packed = F.struct(*[v.alias(k) for k, v in values.items()])
    last = local.groupBy(*keys, BLOCK).agg(F.max_by(packed, _order_key(order_cols)).alias("_last"))
    return last.select(*keys, BLOCK, *[F.col(f"_last.{k}").alias(k) for k in values])


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence, block: Column,
                  columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` by its last non-null value up to and including the row."""
    order_cols = _cols(order)
    w_local = Window.partitionBy(*keys, BLOCK).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn(BLOCK, block).withColumns(
        {c: F.last(c, ignorenulls=True).over(w_local) for c in columns})
    summary = _last_of_block(local, keys, order_cols, {c: F.col(c) for c in columns})
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BLOCK, *[
        F.last(c, ignorenulls=True).over(w_blocks).alias(f"_in_{c}") for c in columns])
    out = local.join(carry, [*keys, BLOCK], "left").withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_in_{c}")) for c in columns})
    return out.drop(BLOCK, *[f"_in_{c}" for c in columns])


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence, block: Column,
                 columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row in order (null on the first row)."""
    order_cols = _cols(order)
    w_local = Window.partitionBy(*keys, BLOCK).orderBy(*order_cols)
    local = df.withColumn(BLOCK, block).withColumns(
        {**{f"_lag_{c}": F.lag(c).over(w_local) for c in columns},
         "_first": F.row_number().over(w_local) == 1})
    summary = _last_of_block(local, keys, order_cols, {c: F.col(c) for c in columns})
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    carry = summary.select(*keys, BLOCK, *[F.lag(c).over(w_blocks).alias(f"_in_{c}") for c in columns])
    out = local.join(carry, [*keys, BLOCK], "left").withColumns({
        prefix + c: F.when(F.col("_first"), F.col(f"_in_{c}")).otherwise(F.col(f"_lag_{c}")) for c in columns})
    return out.drop(BLOCK, "_first", *[f"_lag_{c}" for c in columns], *[f"_in_{c}" for c in columns])


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence, block: Column,
                      column: str, out: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Running ``sum`` or ``max`` of ``column`` along the order, including the row or not."""
    agg = {"sum": F.sum, "max": F.max}[how]
    order_cols = _cols(order)
    w_upto = Window.partitionBy(*keys, BLOCK).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_before = Window.partitionBy(*keys, BLOCK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(BLOCK, block).withColumns({
        "_upto": agg(column).over(w_upto),
        "_local": agg(column).over(w_upto if inclusive else w_before)})
    summary = _last_of_block(local, keys, order_cols, {"_blk": F.col("_upto")})
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BLOCK, agg("_blk").over(w_blocks).alias("_in"))
    joined = local.join(carry, [*keys, BLOCK], "left")
    if how == "sum":
        value = F.when(F.col("_local").isNull() & F.col("_in").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0)))
    else:
        value = F.greatest(F.col("_local"), F.col("_in"))
    return joined.withColumn(out, value).drop(BLOCK, "_local", "_upto", "_in")


def row_index(df: DataFrame, keys: Sequence[str], order: Sequence, block: Column,
              out: str = "row_index") -> DataFrame:
    """Number rows from 1 within each key along the order (a distributed ``row_number``)."""
    order_cols = _cols(order)
    w_local = Window.partitionBy(*keys, BLOCK).orderBy(*order_cols)
    local = df.withColumn(BLOCK, block).withColumn("_rn", F.row_number().over(w_local))
    counts = _last_of_block(local, keys, order_cols, {"_n": F.col("_rn")})
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)).alias("_off"))
    joined = local.join(offsets, [*keys, BLOCK], "left")
    return joined.withColumn(out, (F.col("_rn") + F.col("_off")).cast("long")).drop(BLOCK, "_rn", "_off")
