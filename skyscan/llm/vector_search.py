"""Nearest vectors by inner product: inverted lists with an adaptive scan of dimensions.

Vectors get one more component that makes all norms equal, so the largest inner
product is the smallest distance.  A bounded sample places the centres of the lists;
every vector is then indexed under its nearest centre, and a query searches the
lists with the nearest centres.  Within a list the vectors, turned by a random rotation,
lie in blocks of columns.  After each block a hypothesis test compares the distance
estimated from the dimensions seen so far with the best full distances, and most
candidates are abandoned after a fraction of the dimensions.  What is left is ranked by
the exact inner product of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyscan.llm.common import written

SAMPLE_ROWS = 20_000
GROUP_ROWS = 2048  # vectors, and queries, that meet in one task group
COLUMNS = 16
QUERIES_AT_ONCE = 16
CERTAINTY = 2.1  # standard deviations an estimate may err before a candidate is abandoned


@dataclass(frozen=True)
class ListIndex:
    """Centres of the lists in the rotated space, the rotation, and the common norm."""

    rotation: np.ndarray
    centres: np.ndarray
    norm: float

    def vectors(self, x: np.ndarray) -> np.ndarray:
        last = np.sqrt(np.maximum(self.norm**2 - (x**2).sum(1), 0))
        return np.hstack([x, last[:, None]]) @ self.rotation

    def queries(self, q: np.ndarray) -> np.ndarray:
        """Scaling a query changes no ranking, so all get the common norm."""
        return (q * (self.norm / np.linalg.norm(q, axis=1))[:, None]) @ self.rotation[:-1]

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        distance = (self.centres**2).sum(1) - 2 * rotated @ self.centres.T
        return np.argsort(distance, axis=1, kind="stable")[:, :n]


def fit(sample: np.ndarray, norm: float, lists: int, rounds: int = 12, seed: int = 7) -> ListIndex:
    """k-means on the sample; a centre that loses all its vectors stays where it was."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
    x = ListIndex(rotation, np.empty((0, 0)), norm).vectors(sample)
    distinct = np.unique(x, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        own = ListIndex(rotation, centres, norm).nearest_lists(x, 1)[:, 0]
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return ListIndex(rotation, centres, norm)


class _Group:
    """Vectors of one list, in order of their ids, with the rotated ones in blocks of columns."""

    def __init__(self, index: ListIndex, ids: np.ndarray, x: np.ndarray):
        rotated = index.vectors(x)
        self.ids, self.x, self.size = ids, x, rotated.shape[1]
        self.blocks = [np.ascontiguousarray(rotated[:, a:a + COLUMNS]) for a in range(0, self.size, COLUMNS)]
        self.squares = [(b**2).sum(1) for b in self.blocks]

    def _partial(self, k: int, rows: np.ndarray | slice, targets: np.ndarray) -> np.ndarray:
        """Squared distances within the columns of block ``k``: targets by rows."""
        t = targets[:, k * COLUMNS:(k + 1) * COLUMNS]
        return np.maximum(self.squares[k][rows] - 2 * t @ self.blocks[k][rows].T + (t**2).sum(1)[:, None], 0)

    def best(self, query_ids: np.ndarray, q: np.ndarray, targets: np.ndarray, top: int) -> Iterator[tuple]:
        """``(query, id, inner product)`` of the best vectors for a few queries; ``targets`` are their rotated forms."""
        own = self.ids == query_ids[:, None]
        alive = ~own
        if len(self.ids) > 4 * top:
            first = slice(0, 4 * top)
            known = np.where(own[:, first], np.inf, sum(self._partial(k, first, targets) for k in range(len(self.blocks))))
            bound = np.partition(known, top - 1, axis=1)[:, top - 1:top]
            rows = np.arange(len(self.ids))
            seen = np.zeros(own.shape)
            for k in range(len(self.blocks)):
                seen[:, rows] += self._partial(k, rows, targets)
                columns = min((k + 1) * COLUMNS, self.size)
                slack = 1 + CERTAINTY / math.sqrt(columns) if columns < self.size else 1 + 1e-9
                alive[:, rows] &= seen[:, rows] * (self.size / columns) <= bound * slack**2 + 1e-9
                rows = np.flatnonzero(alive.any(0))  # what every query has abandoned is not read again
        for query, v, near in zip(query_ids.tolist(), q, alive):
            kept = np.flatnonzero(near)
            exact = (self.x[kept] * v).sum(1)  # row by row, so equal vectors tie exactly
            order = np.lexsort((self.ids[kept], -exact))[:top]
            yield from zip([query] * len(order), self.ids[kept[order]].tolist(), exact[order].tolist())


def probes_needed(index: ListIndex, sample: np.ndarray, top: int, share: float = 0.96, queries: int = 256) -> int:
    """How many lists hold ``share`` of the sample's true neighbours, by brute force over the sample."""
    asked = sample[:queries]
    products = asked @ sample.T
    products[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    true = np.argsort(-products, axis=1)[:, :top]
    lists = index.nearest_lists(index.vectors(sample), 1)[:, 0]
    ranks = np.argsort(index.nearest_lists(index.queries(asked), len(index.centres)), axis=1)
    return int(np.quantile(np.take_along_axis(ranks, lists[true], 1), share)) + 1


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 20, probes: int | None = None,
                    lists: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score`` of the ``top`` nearest vectors found for each query.

    Queries are the rows where ``is_query`` holds; candidates are all rows with
    another id.  The centres are fitted on at most ``SAMPLE_ROWS`` rows, which also tell how
    many lists a query has to search (``probes``) to find nearly all neighbours; every row is indexed.
    A query whose lists hold too few vectors goes on to further ones until it has ``top`` candidates.
    Defined cases: unusable vectors (see ``usable``), those with a null id and
    those that differ in length from most take no part; rows with the same id count as
    one vector, the smallest; ties go to the smaller id; with fewer candidates than
    ``top`` in all, all are returned; other columns play no part.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable(F.col("v")) & F.col("id").isNotNull())
    given = written(given.groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")), "vectors")
    lengths = given.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.max(
        F.aggregate("v", F.lit(0.0), lambda s, e: s + e * e)).alias("square"))
    most = lengths.orderBy(F.desc("rows"), "n").first()
    result = f"query_id long, rank int, `{id_col}` long, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], result)
    given = given.where(F.size("v") == most["n"])
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 0.9 * SAMPLE_ROWS / most["rows"]) + 1)
    sample = np.array([r["v"] for r in given.where(share).select("v").limit(SAMPLE_ROWS).collect()] or
                      [given.first()["v"]])
    index = fit(sample, math.sqrt(most["square"]),
                lists or int(max(1, min(4096, math.sqrt(most["rows"]) / 2, most["rows"] / (10 * top)))))
    probes = probes or probes_needed(index, sample, top)

    def own_list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=index.nearest_lists(index.vectors(np.stack(batch["v"])), 1)[:, 0])

    listed = written(given.select("id", "v").mapInPandas(own_list, "id long, v array<double>, list int"), "lists")
    held = np.zeros(len(index.centres), np.int64)  # vectors in each list
    for row in listed.groupBy("list").count().collect():  # at most one row per centre
        held[row["list"]] = row["count"]

    def lists_to_search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = index.nearest_lists(index.queries(np.stack(batch["v"])), len(held))
                enough = (np.cumsum(held[near], axis=1) <= top).sum(1) + 1  # the query itself may be among them
                yield batch.assign(list=[lists[:max(probes, n)] for lists, n in zip(near, enough)])

    asked = given.where("asks").select("id", "v").mapInPandas(lists_to_search, "id long, v array<double>, list array<int>")
    placed = [listed, written(asked.withColumn("list", F.explode("list")), "probes")]
    # Busy lists are cut into groups of bounded size: each group of vectors meets each group of queries.
    groups = [part.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("groups")) for part in placed]
    own = [F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("x_groups", "q_groups")]
    sizes = groups[0].withColumnRenamed("groups", "x_groups").join(groups[1].withColumnRenamed("groups", "q_groups"), "list")
    sizes = F.broadcast(sizes)  # one row per list
    every = [F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("x_groups", "q_groups")]
    x = placed[0].join(sizes, "list").select("list", own[0].alias("x_group"), every[1].alias("q_group"), "id", "v")
    q = placed[1].join(sizes, "list").select("list", every[0].alias("x_group"), own[1].alias("q_group"), "id", "v")

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("id")
            group = _Group(index, vectors["id"].to_numpy(), np.stack(vectors["v"]))
            asked = np.stack(queries["v"])
            targets, ids = index.queries(asked), queries["id"].to_numpy()
            for a in range(0, len(ids), QUERIES_AT_ONCE):
                part = slice(a, a + QUERIES_AT_ONCE)
                found += group.best(ids[part], asked[part], targets[part], top)
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    keys = ["list", "x_group", "q_group"]
    found = x.groupBy(*keys).cogroup(q.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
