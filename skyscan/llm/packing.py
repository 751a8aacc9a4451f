"""Packing of token sequences by harmonic classes.

A piece of at most 1/k of a sequence (and more than 1/(k+1)) belongs to class k, and
a full sequence of that class always holds k pieces.  So once the pieces of a class
are numbered, every worker knows the sequence and the place of its pieces without
asking another.  Documents are cut so that most pieces fill their class exactly.  Only
the few pieces left over in each class, whose number is bounded, are packed together
by best fit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyscan.llm.common import written
from skyscan.llm.tokens import WordTokenizer
from skyscan.operators.ordered import row_index

CAPACITY = 4096
END_OF_DOCUMENT = 2
_UNCUT_CLASS = 16  # pieces of at most 1/16 of a sequence are not cut further
_FINE_CLASS = 64  # above this, classes are rounded down to 1/32 of their size, which bounds their number


def cut(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, then the largest exact fractions that fit."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest * _UNCUT_CLASS > capacity:
        exact = capacity // -(-capacity // rest)
        pieces.append(exact)
        rest -= exact
    return pieces + [rest] * (rest > 0)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: ``id, start, length, doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    A document is its text's ids and one end id, so a null or empty text still has
    one piece of one id.  Joined in order of ``start``, the pieces give all ids.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            out = []
            for doc, text in zip(batch["_id"], batch["_text"]):
                ids, start = tokenizer.encode(text) + end, 0
                for length in cut(len(ids) // 4, capacity):
                    out.append((doc, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)]))
                    start += length
            yield pd.DataFrame(out, columns=["id", "start", "length", "doc_tokens", "ids"])

    kind = dict(docs.dtypes)[id_col]
    # As text, ids keep their exact value in pandas even where some are null.
    light = docs.select(F.col(id_col).cast("string").alias("_id"), F.col(text_col).alias("_text"))
    return light.mapInPandas(pieces, "id string, start long, length long, doc_tokens long, ids binary").select(
        F.col("id").cast(kind).alias(id_col), "start", "length", "doc_tokens", "ids")


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_tokens(docs: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """The pieces of every document (see ``tokenized_pieces``) with their ids, ``sequence_id`` and ``offset``.

    Only the lengths are packed; the ids are written once and joined to their places.
    """
    pieces = written(tokenized_pieces(docs, tokenizer_path, **options).withColumn(
        "_place", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("_place", "length"), options.get("capacity", CAPACITY))
    return pieces.join(places.drop("length"), "_place").drop("_place")


def _class(length: Column, capacity: int) -> Column:
    per_sequence = F.floor(F.lit(capacity) / length)
    step = F.pow(F.lit(2.0), F.floor(F.log2(per_sequence)) - 5).cast("long")
    return F.when(per_sequence < _FINE_CLASS, per_sequence).otherwise(F.floor(per_sequence / step) * step).cast("long")


def _best_fit(capacity: int):
    """Longest first, each piece into the fullest sequence that still has room for it."""
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "_piece"], ascending=[False, True])
        open_with, rooms, sequences, offsets, n = {}, 0, [], [], 0
        for length in pieces["length"].tolist():
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence = open_with[room].pop()
                if not open_with[room]:
                    rooms ^= 1 << room
            else:
                room, sequence, n = capacity, n, n + 1
            sequences.append(sequence)
            offsets.append(capacity - room)
            if room > length:
                open_with.setdefault(room - length, []).append(sequence)
                rooms |= 1 << (room - length)
        return pd.DataFrame({"_piece": pieces["_piece"], "sequence_id": sequences, "offset": offsets})
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Every piece gets a place of its own; places in a sequence follow each other from
    0 without a gap.  All other columns pass through and repeated rows count
    separately; an empty table stays empty; columns named ``sequence_id`` or
    ``offset`` are replaced.  The pieces are written once, so leave out columns (such
    as the ids) that the result does not need.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    table = written(pieces.withColumns({"_class": _class(F.col("length"), capacity),
                                        "_piece": F.monotonically_increasing_id()}), "packing")
    numbered = row_index(table, ["_class"], ["_piece"], F.floor(F.col("_piece") / (1 << 14)), "_n")
    counts = table.groupBy("_class").agg(F.count(F.lit(1)).alias("_count"))  # a few hundred classes at most
    full = F.floor(F.col("_count") / F.col("_class"))
    before = Window.orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_class").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    classes = counts.select("_class", full.alias("_full"), F.coalesce(F.sum(full).over(before), F.lit(0)).alias("_first"),
                            F.sum(full).over(every).alias("_all_full"))
    placed = numbered.join(F.broadcast(classes), "_class").withColumn(
        "_sequence", F.floor((F.col("_n") - 1) / F.col("_class")))
    regular = F.col("_sequence") < F.col("_full")
    in_sequence = Window.partitionBy("sequence_id").orderBy("_piece")
    whole = placed.where(regular).withColumn("sequence_id", F.col("_first") + F.col("_sequence")).withColumn(
        "offset", F.sum("length").over(in_sequence) - F.col("length"))
    # At most k - 1 pieces of each class k are left over.
    left = placed.where(~regular)
    fitted = left.groupBy().applyInPandas(_best_fit(capacity), "_piece long, sequence_id long, offset long")
    rest = left.join(fitted, "_piece").withColumn("sequence_id", F.col("sequence_id") + F.col("_all_full"))
    columns = [*columns, "sequence_id", "offset"]
    return whole.select(*columns).unionByName(rest.select(*columns))
