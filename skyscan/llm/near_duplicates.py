"""Near-duplicate documents by Order MinHash and banded alignment.

Each distinct text gets several sketches.  A sketch takes the smallest two hashes
among the text's three-word shingles (shorter ones for short texts), each labelled with
how often it occurred before, and keeps the two in text order; so texts that agree in
content and in order share sketches, and reordered ones do not.  Within a bucket of equal
sketches every text is first compared with two leaders, which joins nearly all copies.
Then all texts of the bucket that are still in different classes are compared.  Where a bucket
is busy, as with a passage that thousands of texts quote, its texts are first dealt anew by
sketches of more and shorter shingles, which a common passage does not fill.
Candidates are verified by aligning their words within the band that the similarity leaves.
Classes are the connected components of the verified links.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyscan.llm.common import set_aside, written
from skyscan.llm.components import connected_components
from skyscan.llm.text import mix, shingles_of, word_hashes

SIMILARITY = 0.8
SKETCHES = 48  # two texts that just reach the similarity share none about once in a hundred times
WIDTHS = {1: 5, 2: 40, 3: math.inf}  # words in a shingle, and in the longest text that has such shingles
BUSY = 64  # texts from which a bucket is dealt anew
# For that, single words are the shingles.  Texts that just reach the similarity have the same 7 smallest of them for one
# seed in 17, so they miss each other about once in a hundred times; texts that are half the same, for one in 2,000.
FINE_SKETCHES, FINE_SHINGLES = 96, {4: 24, 7: math.inf}  # shingles in a sketch, and words in the longest such text
GROUP_TEXTS, GROUP_WORDS = 1024, 1 << 20  # groups with more than this are cut
_SEEDS = mix(np.arange(1, max(SKETCHES, FINE_SKETCHES) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_HASHES_AT_ONCE = 1 << 17  # they stay in the processor's cache


def order_sketches(words: np.ndarray, at_least: float = SIMILARITY) -> np.ndarray:
    """The Order MinHash sketches of a text, given the hashes of its words; none without words.

    A text near a limit of ``WIDTHS`` has sketches of both widths, so any two texts whose
    lengths allow the similarity ``at_least`` have a width in common.
    """
    limits = [0, *WIDTHS.values()]
    return np.concatenate([np.empty(0, np.int64)] + [
        _sketches(shingles_of(words, width)) for width, below, limit in zip(WIDTHS, limits, limits[1:])
        if at_least * below - 1e-9 <= len(words) <= limit and len(words)])


def fine_sketches(words: np.ndarray, at_least: float = SIMILARITY) -> np.ndarray:
    """Order MinHash sketches that tell texts with a common passage apart.

    Each kind of ``FINE_SHINGLES`` has its places; they hold 0 if the text's length does not call for it.
    """
    out, below = np.zeros((len(FINE_SHINGLES), FINE_SKETCHES), np.uint64), 0
    labelled = _labelled(words)
    short = (labelled >> np.uint64(32)).astype(np.uint32)
    step = max(1, _HASHES_AT_ONCE // max(1, len(words)))
    for kind, (taken, limit) in enumerate(FINE_SHINGLES.items()):
        if len(words) and at_least * below - 1e-9 <= len(words) <= limit:
            for start in range(0, FINE_SKETCHES, step):
                seeds = _SEEDS[start:min(start + step, FINE_SKETCHES), None]
                hashes = (short ^ seeds.astype(np.uint32)) * ((seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1))
                if taken < len(words):
                    places = np.sort(np.argpartition(hashes, taken - 1, axis=1)[:, :taken], axis=1)
                else:
                    places = np.broadcast_to(np.arange(len(words)), hashes.shape)
                sketch = seeds[:, 0] + np.uint64(taken)
                for shingle in labelled[places].T:
                    sketch = mix(sketch * np.uint64(3) + shingle)
                out[kind, start:start + len(seeds)] = sketch
        below = limit
    return out.reshape(-1).view(np.int64)


def _labelled(shingles: np.ndarray) -> np.ndarray:
    """A hash per shingle and the number of its earlier occurrences."""
    n = len(shingles)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))[:n]
    run_start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    labelled = np.empty(n, np.uint64)
    labelled[order] = mix(ranked + (np.arange(n) - run_start).astype(np.uint64))
    return labelled


def _sketches(shingles: np.ndarray) -> np.ndarray:
    n = len(shingles)
    labelled = _labelled(shingles)
    short = (labelled >> np.uint64(32)).astype(np.uint32)  # half a hash is enough to pick the smallest
    out = np.empty(SKETCHES, np.uint64)
    step = max(1, _HASHES_AT_ONCE // n)
    for start in range(0, SKETCHES, step):
        seeds = _SEEDS[start:min(start + step, SKETCHES), None]
        factors = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        hashes = short ^ seeds.astype(np.uint32)
        hashes *= factors
        row = np.arange(len(hashes))
        first = hashes.argmin(1)
        hashes[row, first] = np.iinfo(np.uint32).max
        second = hashes.argmin(1)
        early, late = labelled[np.minimum(first, second)], labelled[np.maximum(first, second)]
        out[start:start + len(hashes)] = mix(early * np.uint64(3) + mix(late) + seeds[:, 0])
    return out.view(np.int64)


def _least_common(n: int, similarity: float) -> int:
    return math.ceil(similarity * n - 1e-9)


@lru_cache(maxsize=4)  # a leader is compared with many texts in a row
def _words(text: str) -> np.ndarray:
    return word_hashes(text)


def similarity(left: str, right: str, at_least: float = SIMILARITY) -> float:
    """Share of the longer text's words that an alignment matches; 0 if it is below ``at_least``.

    The alignment is a longest common subsequence of words.  Only word pairs within
    the band that ``at_least`` allows are looked at; a row of the band is one integer,
    with a bit per word.
    """
    return _aligned(_words(left), _words(right), at_least)


def _aligned(a: np.ndarray, b: np.ndarray, at_least: float) -> float:
    longer = max(len(a), len(b))
    need = _least_common(longer, at_least)
    if min(len(a), len(b)) < max(need, 1):
        return float(longer == 0)
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    start = int(differ[0]) if len(differ) else shorter
    differ = np.flatnonzero(a[len(a) - shorter + start:] != b[len(b) - shorter + start:])
    end = shorter - start - (int(differ[-1]) + 1 if len(differ) else 0)
    same = start + end  # words at both ends that agree need no alignment
    a, b = a[start:len(a) - end].tolist(), b[start:len(b) - end].tolist()
    above, below = len(a) + same - need, len(b) + same - need
    width = above + below + 1
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << (i + below)
    band = state = (1 << width) - 1  # a zero bit: the alignment gains a word here
    matched, top = same, 1 << (width - 1)
    for j, word in enumerate(b):
        hits = state & (places.get(word, 0) >> j)
        state = ((state + hits) | (state - hits)) & band
        matched += not state & 1
        state = (state >> 1) | top
    matched += width - state.bit_count()
    return matched / longer if matched >= need else 0.0


def _verified(pairs: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """The pairs ``a, b`` of nodes whose texts are similar."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [similarity(x, y, at_least) > 0 for x, y in zip(batch["left"], batch["right"])]
            yield batch.loc[keep, ["a", "b"]]

    return (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
            .select("a", "b", "left", "right").mapInPandas(align, "a long, b long"))


def _links_in_group(rows: pd.DataFrame, at_least: float) -> Iterator[tuple[int, int]]:
    """Pairs of classes to join, from comparing all texts of a group that are in different classes.

    Most pairs need no alignment: each text has a bit for every remainder of its word
    hashes, set if an odd number of words has it, and two texts differ in at least as many
    words as bits.  Two texts that agree in a sketch before this bucket's ``slot`` meet in that
    one's bucket; ``marks`` holds part of every sketch.
    """
    slot, marks = int(rows["slot"].iloc[0]), np.stack([np.frombuffer(m, np.uint32) for m in rows["marks"]])
    words = [word_hashes(text) for text in rows["text"]]
    sizes = np.array([len(w) for w in words])
    bits = 1 << int(8 * sizes.max()).bit_length()
    odd = np.stack([np.packbits(np.bincount((w & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1)
                    for w in words]).view(np.uint64)
    classes, side, longest = (rows[name].to_numpy().copy() for name in ("class", "side", "longest"))
    for i in range(len(words) - 1):
        rest = slice(i + 1, None)
        may_differ = sizes[i] + sizes[rest] - 2 * np.ceil(at_least * np.maximum(sizes[i], sizes[rest]) - 1e-9)
        meet = (classes[rest] != classes[i]) & (longest[rest] | longest[i]) & ((side[rest] != side[i]) | (side[i] == 0))
        others = np.flatnonzero(meet & (may_differ >= 0))
        earlier = (marks[rest][others, :slot] == marks[i, :slot]) & (marks[i, :slot] != 0)
        others = others[~earlier.any(1)]
        others = others[np.bitwise_count(odd[rest][others] ^ odd[i]).sum(1) <= may_differ[others]] + i + 1
        for j in others.tolist():
            if classes[i] != classes[j] and _aligned(words[i], words[j], at_least):
                yield int(classes[i]), int(classes[j])
                classes[classes == classes[j]] = classes[i]


def _meetings(members: DataFrame) -> DataFrame:
    """``group, node, class, slot, side, longest``: every text once for each group in which it meets others.

    Texts meet within a bucket and band, if it is the ``own`` one of either.  Busy buckets are cut into
    parts, and each two parts meet in a group of their own.  A large class has parts to itself, which do
    not meet each other; so a crowd of copies costs one row per text for each part of the others.
    """
    groups = F.greatest(F.count(F.lit(1)) / GROUP_TEXTS, F.sum("words") / GROUP_WORDS)
    several = written(members.groupBy("bucket", "band").agg(
        F.min("class").alias("least"), F.max("class").alias("most"), F.max("own").alias("longest"), groups.alias("groups"))
        .where("least != most and longest = band").select("bucket", "band", "groups"), "several")
    large = members.join(several.where("groups > 1").select("bucket", "band"), ["bucket", "band"]).groupBy(
        "bucket", "band", "class").agg(groups.alias("of_class")).where("of_class >= 0.5")
    own_parts = F.ceil("of_class").cast("int")
    before = F.sum(own_parts).over(Window.partitionBy("bucket", "band").orderBy("class")) - own_parts
    large = written(large.select("bucket", "band", "class", "of_class", own_parts.alias("own_parts"), before.cast("int").alias("start")),
                    "large_classes")
    taken = large.groupBy("bucket", "band").agg(F.sum("own_parts").cast("int").alias("taken"), F.sum("of_class").alias("of_large"))
    # The parts of large classes come first, then those of all other texts.
    rest = F.greatest(F.ceil(F.col("groups") - F.coalesce("of_large", F.lit(0))), F.lit(1)).cast("int")
    several = written(several.join(taken, ["bucket", "band"], "left").select(
        "bucket", "band", F.coalesce("taken", F.lit(0)).alias("taken"), rest.alias("rest")), "parts")
    met = members.join(several, ["bucket", "band"]).join(large.drop("of_class"), ["bucket", "band", "class"], "left")
    part = F.coalesce("start", "taken") + F.pmod(F.xxhash64("node"), F.coalesce("own_parts", "rest"))
    others = F.filter(F.sequence(F.lit(0), F.col("taken") + F.col("rest") - 1), lambda p: (
        F.col("start").isNull() | (p < F.col("start")) | (p >= F.col("start") + F.col("own_parts"))))
    met = met.withColumn("part", part.cast("int")).withColumn("other", F.explode(others))
    return met.select(
        F.xxhash64("bucket", "band", F.least("part", "other"), F.greatest("part", "other")).alias("group"), "node", "class", "slot",
        F.signum(F.col("part") - F.col("other")).cast("int").alias("side"), (F.col("own") == F.col("band")).alias("longest"))


def _links_between_classes(members: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """``a, b``: classes that hold similar texts, from all pairs of ``members`` in a common bucket.

    ``members`` holds ``bucket, slot, node, words, class, own, band`` and ``texts`` holds ``node, text, marks``.
    """
    grouped = _meetings(members).join(texts, "node").repartition("group").sortWithinPartitions("group")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            edges = np.flatnonzero(np.diff(rows["group"].to_numpy())) + 1
            found = [link for a, b in zip([0, *edges], [*edges, len(rows)]) if b - a > 1
                     for link in _links_in_group(rows.iloc[a:b], at_least)]
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        waiting: list[pd.DataFrame] = []  # rows of the last group, which may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            group = batch["group"].to_numpy()
            start = int(np.argmax(group == group[-1]))
            if waiting and (start or waiting[-1]["group"].iloc[-1] != group[0]):
                yield links(pd.concat([*waiting, batch.iloc[:start]]))
                waiting = []
            elif start:
                yield links(batch.iloc[:start])
            waiting.append(batch.iloc[start:])
        if waiting:
            yield links(pd.concat(waiting))

    return grouped.select("group", "class", "slot", "side", "longest", "text", "marks").mapInPandas(compare, "a long, b long")


def _links_of_busy(members: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """``a, b``: classes that hold similar texts, among the texts of busy buckets (``node, words, class``)."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketches = [fine_sketches(word_hashes(text), at_least) for text in batch.pop("text")]
            yield batch.assign(buckets=sketches, marks=[s.astype(np.uint32).tobytes() for s in sketches])

    sketched = written(members.join(texts, "node").mapInPandas(
        sketch, "node long, words long, class long, buckets array<long>, marks binary"), "fine_sketches")
    placed = F.filter(F.transform("buckets", lambda b, i: F.struct(i.alias("slot"), b.alias("bucket"))), lambda x: x["bucket"] != 0)
    dealt = sketched.select(F.inline(placed), "node", "words", "class")
    dealt = dealt.withColumns({"own": F.lit(0), "band": F.lit(0)})  # texts that share a fine sketch seldom differ much in length
    return _links_between_classes(dealt, texts.join(sketched.select("node", "marks"), "node"), at_least)


def duplicate_classes(docs: DataFrame, at_least: float = SIMILARITY, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col, text_hash, class_id, stays`` for every row of ``docs``.

    ``class_id`` is the smallest id of the class; ``stays`` marks one text of it, the
    smallest id's (of several, the one with the smallest hash).

    Two texts are linked if an alignment matches at least ``at_least`` of the longer
    one's words.  Defined cases: equal texts are always one class, null counting as
    empty; texts without words are linked to equal texts only; texts of fewer than
    five words are linked only if all their words are equal; repeated rows each get a row; a class whose ids are
    all null has a null id.  ``text_hash`` tells rows with the same id apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                         F.xxhash64(text).alias("h1"), F.xxhash64(text, F.lit(1)).alias("h2"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(t) for t in batch["text"]]
            yield pd.DataFrame({"h1": batch["h1"], "h2": batch["h2"], "words": [len(w) for w in words],
                                "sketches": [order_sketches(w, at_least) for w in words]})

    sketched = hashed.select("h1", "h2", "text").mapInPandas(sketch, "h1 long, h2 long, words long, sketches array<long>")
    nodes = written(sketched.groupBy("h1", "h2").agg(F.first("words").alias("words"), F.first("sketches").alias("sketches"))
                    .withColumn("node", F.monotonically_increasing_id()), "texts")
    members = nodes.select(F.explode("sketches").alias("bucket"), "node", "words")
    # Written, because a join with a table can be split at a very busy bucket; one with an aggregation cannot.
    shared = written(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    members = written(members.join(shared, "bucket"), "buckets")
    near = nodes.join(members.select("node").distinct(), "node").select("node", "h1", "h2")
    texts = written(hashed.select("h1", "h2", "text").join(near, ["h1", "h2"]).groupBy("node").agg(
        F.first("text").alias("text")), "candidates")

    order = F.struct(F.xxhash64("node"), F.col("node"))
    leaders = written(members.groupBy("bucket").agg(*[
        pick(F.struct("node", "words"), order).alias(name) for name, pick in (("first", F.min_by), ("last", F.max_by))])
        .select("bucket", F.explode(F.array_distinct(F.array("first", "last"))).alias("leader")), "leaders")
    fewer, more = F.least("words", "leader.words"), F.greatest("words", "leader.words")
    pairs = written(members.join(leaders, "bucket")
                    .where((F.col("node") != F.col("leader.node")) & (fewer >= at_least * more - 1e-9))
                    .groupBy(F.col("leader.node").alias("a"), F.col("node").alias("b")).agg(F.count(F.lit(1)).alias("shared")),
                    "pairs")
    # First each text meets the leader with which it shares most, which joins nearly all copies; then the
    # other leaders that are still apart from it, and at last all texts of its buckets that are.
    closest = written(pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")), "closest")
    components = connected_components(_verified(closest, texts, at_least))
    apart = pairs.join(closest, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        apart = apart.join(components.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
        apart = apart.withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
    apart = written(apart.where("of_a != of_b").select("a", "b", "of_a", "of_b"), "apart")
    merged = connected_components(_verified(apart, texts, at_least).join(apart, ["a", "b"]).select(
        F.col("of_a").alias("a"), F.col("of_b").alias("b")))

    def joined(classes: DataFrame, step: DataFrame) -> DataFrame:
        step = step.select(F.col("node").alias("class"), "component")
        return classes.join(step, "class", "left").withColumn("class", F.coalesce("component", "class")).drop("component")

    classes = written(joined(joined(near.select("node", F.col("node").alias("class")), components), merged), "classes")
    members = members.join(classes, "node")
    # Only texts of about the same length can be similar: each is in the band of its length and in the next one.
    own = F.floor(F.log("words") / -math.log(at_least) + 1e-9) if at_least < 1 else F.col("words")
    quiet = members.where(F.col("n") <= BUSY).select(
        "bucket", F.lit(0).alias("slot"), "node", "words", "class", own.cast("long").alias("own")).withColumn(
        "band", F.explode(F.array("own", F.col("own") + 1)))
    busy = members.where(F.col("n") > BUSY)
    mixed = written(busy.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most"))
                    .where("least != most").select("bucket"), "mixed")  # a bucket that is one class has nothing left to join
    links = _links_between_classes(quiet, texts.withColumn("marks", F.lit(b"")), at_least).union(_links_of_busy(
        busy.join(mixed, "bucket").select("node", "words", "class").distinct(), texts, at_least))
    last = connected_components(links)
    of_text = nodes.join(joined(classes, last), "node", "left").select("h1", "h2", F.coalesce("class", "node").alias("node"))
    rows = hashed.select("id", "h1", "h2").join(of_text, ["h1", "h2"])
    smallest = F.struct(F.col("id").isNull(), "id", F.col("h1"))
    names = rows.groupBy("node").agg(F.min(smallest).alias("first"))
    return rows.join(names, "node").select(
        F.col("id").alias(id_col), F.col("h1").alias("text_hash"), F.col("first.id").alias("class_id"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("h1") == F.col("first.h1"))).alias("stays"))


def drop_near_duplicates(docs: DataFrame, at_least: float = SIMILARITY, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of every class of near duplicates; its columns are unchanged."""
    docs, names = set_aside(docs, id_col, text_col)
    classes = duplicate_classes(docs, at_least, id_col, text_col)
    kept = written(classes.where("stays").groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count(F.lit(1)).alias("_rows")), "kept")

    def of(rows: DataFrame) -> DataFrame:
        same_text = F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == rows["_hash"]
        return docs.join(rows, docs[id_col].eqNullSafe(rows["_id"]) & same_text)

    repeated = of(kept.where("_rows > 1")).dropDuplicates(["_id", "_hash"])
    return of(kept.where("_rows = 1")).union(repeated).drop("_id", "_hash", "_rows").withColumnsRenamed(names)
