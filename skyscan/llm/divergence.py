"""How differently the sources of a language use its words, in exact whole numbers.

Counting terms leaves one row per language, source and term.  The comparison of all
sources with each other is cut into a cube of cells: a cell owns two blocks of sources
and one block of terms, gets only its slices of the counts and sums the divergence of
its pairs over its terms.  Adding the cells up along the terms gives each pair's value.
No cell grows with the data, and no source or term has a task of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyscan.llm.common import written

SCALE = 1_000_000_000  # a share of 1 as a whole number
MIN_DOCUMENTS = 3
TOP_TERMS = 200
SOURCES_IN_BLOCK, TERMS_IN_BLOCK = 64, 4096
_COUNTED_AT_ONCE = 400_000  # terms a task remembers before it passes its counts on
_PIECE = 1 << 20  # bytes of a long text split into words at once
# Terms are runs of ASCII letters and of all characters beyond ASCII, so they can be cut from UTF-8 bytes.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; an empty term stands for the source itself."""
    counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            terms = [b"", *occurrences]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.binary()), "source": pa.array([source] * len(terms), pa.binary()),
                "term": pa.array(terms, pa.binary()),
                "occurrences": pa.array([0, *occurrences.values()], pa.int64()),
                "documents": pa.array([0, *(documents[t] for t in occurrences)], pa.int64())})
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            words: Counter = Counter()
            for piece in _pieces(text.translate(_LETTERS)):
                words.update(piece.split())
            occurrences, documents = counts[lang, source]
            occurrences.update(words)
            documents.update(words.keys())
        if sum(len(c[0]) for c in counts.values()) > _COUNTED_AT_ONCE:
            yield from passed_on()
    yield from passed_on()


def _share(count: Column, total: Column) -> Column:
    """``1 + floor(SCALE * (count + 1) / total)``, exact for any count; 1 where there are no terms."""
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(total > 0, 1 + F.call_function("div", scaled, total.cast("decimal(19,0)"))).otherwise(F.lit(1)).cast("long")


def _chi_square(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """``source, item, value`` for the pairs of a cell: the divergence of source from item over the cell's terms."""
    own = rows["term"] == ""
    sources = rows[own].reset_index(drop=True)
    rest = sources["share"].to_numpy()  # the share of a term that the source never uses
    row_of = {name: i for i, name in enumerate(sources["source"])}
    terms, vocabulary = pd.factorize(rows.loc[~own, "term"])
    shares = np.repeat(rest[:, None], len(vocabulary), axis=1)
    shares[rows.loc[~own, "source"].map(row_of).to_numpy(dtype=np.int64), terms] = rows.loc[~own, "share"]
    unused = int(sources["terms"].iloc[0]) - len(vocabulary)
    block, one_block = sources["block"].to_numpy(), sources["block"].nunique() == 1 and rows["low"].iloc[0] == rows["high"].iloc[0]
    found = []
    for i in range(len(sources)):
        others = np.flatnonzero((block != block[i]) | (one_block & (np.arange(len(sources)) != i)))
        q, q_rest = shares[others], rest[others]
        values = ((shares[i] - q) ** 2 // q).sum(axis=1) + unused * ((rest[i] - q_rest) ** 2 // q_rest)
        found.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources["source"][i],
                                   "item": sources["source"].to_numpy()[others], "value": values}))
    return pd.concat(found)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source's words are from the others', and which words stand out.

    Reads ``text``, ``lang`` and ``source`` of ``docs``.  A language keeps the terms that at
    least ``min_documents`` of its documents hold.  A term's share in a source or language is
    ``1 + floor(10^9 (count + 1) / (all counts + terms))``, and a share ``p`` diverges from ``q`` by
    ``floor((p - q)^2 / q)``.  Part ``pair`` has, for every other source of the language, the sum
    over all kept terms; part ``term`` the ``top_terms`` terms that the source uses more than its
    language does.  Ranks start at 1 with the largest value, equal values in the order of the items.

    Defined cases: nulls count as empty text, language or source; a source without any kept term
    still takes part, and with no kept terms in a language all its pairs have value 0; a language
    with one source has no pairs; repeated rows count each time; other columns are ignored.
    """
    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in ("lang", "source", "text")])
    counted = plain.mapInArrow(_count_terms, "lang binary, source binary, term binary, occurrences long, documents long")
    names = [F.col(c).cast("string").alias(c) for c in ("lang", "source", "term")]
    counts = written(counted.groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("n"), F.sum("documents").alias("documents")).select(*names, "n", "documents"), "terms")

    used = counts.where("term != ''")
    kept = written(used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                   .where(F.col("documents") >= min_documents).drop("documents"), "kept_terms")
    entries = written(used.drop("documents").join(kept, ["lang", "term"]), "uses")

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    blocks = lambda n, size: F.greatest(F.lit(1), F.ceil(n / size)).cast("int")
    sources = counts.where("term = ''").select("lang", "source")
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = written(
        sources.join(totals, ["lang", "source"], "left").join(sizes, "lang").join(languages, "lang", "left")
        .na.fill(0, ["total", "vocabulary", "lang_total"]).select(
            "lang", "source", (F.col("total") + F.col("vocabulary")).alias("total"),
            (F.col("lang_total") + F.col("vocabulary")).alias("lang_total"),
            blocks(F.col("sources"), SOURCES_IN_BLOCK).alias("source_blocks"),
            blocks(F.col("vocabulary"), TERMS_IN_BLOCK).alias("term_blocks")), "groups")

    shares = entries.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (_pair_values(shares, groups, kept).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank")))
    usual = _share(F.col("lang_n"), F.col("lang_total"))
    terms = (shares.withColumn("usual", usual).where("share > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _chi_square(F.col("share"), F.col("usual")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    return pairs.union(terms)


def _pair_values(shares: DataFrame, groups: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang, source, item, value`` per cell of the cube."""
    term_block = lambda n: F.pmod(F.xxhash64("term"), n).cast("int")
    block = F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")
    in_block = (kept.join(groups.select("lang", "term_blocks").distinct(), "lang")
                .groupBy("lang", term_block(F.col("term_blocks")).alias("term_block")).agg(F.count(F.lit(1)).alias("terms")))
    # Every cell also learns of the sources that use none of its terms, and how many terms it has.
    own = (groups.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
           .join(in_block, ["lang", "term_block"], "left")
           .select("lang", "source", F.lit("").alias("term"), _share(F.lit(0), F.col("total")).alias("share"),
                   "source_blocks", "term_block", F.coalesce("terms", F.lit(0)).alias("terms")))
    uses = shares.select("lang", "source", "term", "share", "source_blocks",
                         term_block(F.col("term_blocks")).alias("term_block"), F.lit(0).cast("long").alias("terms"))
    slices = own.union(uses).withColumn("block", block).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1))).select(
        "lang", "source", "term", "share", "terms", "block", "term_block",
        F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    return slices.groupBy("lang", "low", "high", "term_block").applyInPandas(
        _compare_cell, "lang string, source string, item string, value long")
