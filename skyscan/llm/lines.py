"""Removal of lines that many documents repeat, with built-in functions only.

Lines are exploded once as 128-bit hashes of their normalised text, the distinct
documents of each hash are counted in two map-side-combined steps, and the
positions to drop are gathered per document.  The texts themselves move only in
the last join, which puts every document together again from the positions that
stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyscan.llm.common import set_aside, written

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The text's lines, split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line whose key (see ``line_key``) has at least ``min_chars`` characters and
    occurs in at least ``min_docs`` distinct documents stays only in the document
    with the largest id that holds it (there as often as it occurs).  Lines keep
    their order and their exact text.  Defined cases: a null or empty text is one
    empty line and comes back empty; rows with the same id count as one document;
    rows with a null id neither count nor lose lines; all other columns pass
    through, except that columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs, names = set_aside(docs.drop("n_lines", "n_dropped"), id_col, text_col)
    key = F.col("_line._key")
    long_lines = F.filter(
        F.transform(split_lines(F.col(text_col)), lambda line, i: F.struct(i.alias("pos"), line_key(line).alias("_key"))),
        lambda x: F.length(x["_key"]) >= min_chars)
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("_id"), F.explode(long_lines).alias("_line"))
             .select("_id", F.col("_line.pos").alias("_pos"), F.xxhash64(key).alias("_h1"),
                     F.xxhash64(key, F.lit(1)).alias("_h2")))
    # Written, because a join with a table can be split at a very common line; one with an aggregation cannot.
    common = written(lines.select("_h1", "_h2", "_id").distinct()
                     .groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_keeper"))
                     .where(F.col("_docs") >= min_docs), "common-lines")
    dropped = (lines.join(common, ["_h1", "_h2"]).where(F.col("_id") != F.col("_keeper"))
               .groupBy("_id").agg(F.collect_set("_pos").alias("_drop")))
    whole = docs.withColumn("_lines", split_lines(F.col(text_col)))
    size = F.size("_lines")
    stay = F.array_except(F.sequence(F.lit(0), size - 1), F.col("_drop"))
    # Rows that share an id may differ in length, so only positions inside the row's own text count.
    joined = whole.join(dropped, whole[id_col] == dropped["_id"], "left").withColumn(
        "_stay", F.when(F.col("_drop").isNotNull(), stay))
    untouched = F.col("_stay").isNull()
    text = F.when(untouched, F.coalesce(F.col(text_col), F.lit(""))).otherwise(
        F.array_join(F.transform("_stay", lambda i: F.get("_lines", i)), "\n"))
    return joined.withColumns({
        text_col: text,
        "n_lines": size.cast("long"),
        "n_dropped": F.when(untouched, F.lit(0)).otherwise(size - F.size("_stay")).cast("long"),
    }).drop("_lines", "_id", "_drop", "_stay").withColumnsRenamed(names)
