"""Search for benchmark items inside documents.

An item counts as contained in a document if the document has at least 80% of the
item's distinct five-word shingles.  Items are partitioned by size: the number of
smallest shingle hashes (a MinHash sketch) kept for an item of n shingles is one more
than a document may lack, so every document that contains the item holds at least one
hash of its sketch, however long the document is.  Candidates found this way are then
verified on all shingles of the item and of the document.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.llm.text import SHINGLE_WORDS, shingles_of, word_hashes

CONTAINMENT = 0.8
BLOCK_CHARS = 16 << 20
_FILTER_BITS = 20


class ItemIndex:
    """Sketches and full shingle sets of a block of items, by shingle width."""

    def __init__(self, items: list[tuple[int, str]], containment: float = CONTAINMENT):
        self.containment = containment
        self.items: list[tuple[int, np.ndarray]] = []
        sketches = defaultdict(list)
        for item, text in items:
            words = word_hashes(text)
            shingles = np.unique(shingles_of(words))
            if not len(shingles):
                continue
            may_lack = len(shingles) - math.ceil(containment * len(shingles) - 1e-9)
            sketches[min(SHINGLE_WORDS, len(words))] += [(h, len(self.items)) for h in shingles[:may_lack + 1].tolist()]
            self.items.append((item, shingles))
        self.widths = {}
        for width, entries in sketches.items():
            entries.sort()
            hashes = np.array([e[0] for e in entries], np.uint64)
            maybe = np.zeros(1 << _FILTER_BITS, bool)  # most shingles of a document are ruled out by one lookup
            maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.widths[width] = hashes, np.array([e[1] for e in entries]), maybe

    def search(self, text: str | None) -> list[tuple[int, float]]:
        """``(item, containment)`` for every item contained in the whole text."""
        words, found = word_hashes(text), []
        for width, (hashes, owners, maybe) in self.widths.items():
            if len(words) < width:
                continue
            shingles = shingles_of(words, width)
            hits = np.unique(shingles[maybe[shingles >> np.uint64(64 - _FILTER_BITS)]])
            first, last = np.searchsorted(hashes, hits), np.searchsorted(hashes, hits, "right")
            candidates = np.unique(np.concatenate([owners[a:b] for a, b in zip(first, last) if a < b] or [owners[:0]]))
            if len(candidates):
                held = np.unique(shingles)
                for i in candidates:
                    item, wanted = self.items[i]
                    place = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                    share = np.count_nonzero(held[place] == wanted) / len(wanted)
                    if share >= self.containment - 1e-9:
                        found.append((item, share))
        return found


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``id_col, item_col, containment`` for every document and item it contains.

    Documents are searched where they lie, once for every block of items; a block
    holds about ``block_chars`` characters, so its index has a bounded size however
    many items there are.  Defined cases: an item of fewer than five words is one
    shingle of all its words; items and documents without words match nothing,
    nor do items with a null id; documents with a null id report null; repeated rows report once; other
    columns of either table play no part.
    """
    kinds = dict(docs.dtypes)[id_col], dict(items.dtypes)[item_col]
    schema = f"id string, item {kinds[1]}, containment double"
    texts = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(
        F.col("item").isNotNull() & F.col("text").isNotNull()).distinct()
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    # As text, ids keep their exact value in pandas even where some are null.
    light = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))

    def searched(block: int) -> DataFrame:
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([(r["item"], r["text"]) for r in rows], containment)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(doc, *hit) for doc, text in zip(batch["id"], batch["text"]) for hit in index.search(text)]
                yield pd.DataFrame(found, columns=["id", "item", "containment"])

        return light.mapInPandas(search, schema)

    found = searched(0)
    for block in range(1, blocks):
        found = found.unionByName(searched(block))
    return found.groupBy(F.col("id").cast(kinds[0]).alias(id_col), F.col("item").alias(item_col)).agg(
        F.max("containment").alias("containment"))


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text contains an item; each row is judged by its own text, whatever its id."""
    text_col = options.get("text_col", "text")
    texts = docs.select(F.xxhash64(text_col).alias("_hash"), text_col)
    found = contained_items(texts, items, **options | {"id_col": "_hash"}).select("_hash").distinct()
    return docs.join(found, F.xxhash64(docs[text_col]) == found["_hash"], "left_anti")
