"""Clusters of transmitters heard together: connected components of a co-visibility graph.

Per capture, two distinct transmitters are linked when both are heard in at
least ``min_seconds`` common seconds.  The links are counted exactly without
listing the pairs of every second: each capture's transmitters (those heard in
at least ``min_seconds`` seconds at all) are hashed into blocks, and every
pair of blocks is one task that multiplies the two sparse transmitter-by-second
incidence matrices, a chunk of seconds at a time, and keeps only the pairs
over the threshold.  The number of blocks grows with the capture (by
transmitters and by rows), so a task's matrices stay bounded however large one
flight is.  Components then come from min-label propagation over the links,
one join and aggregation per round, with the labels checkpointed between
rounds, until no label changes.  A component is named by its smallest address
in byte order (Spark compares strings by their UTF-8 bytes).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LINKS = T.StructType([T.StructField("capture_id", T.StringType()), T.StructField("a", T.StringType()),
                       T.StructField("b", T.StringType())])
SECONDS_PER_CHUNK = 4096  # seconds per dense slice of the incidence matrices in one block-pair task


def _block_links(min_seconds: int, seconds_per_chunk: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iat[0]), int(pdf["bj"].iat[0])
        left = pdf[pdf["blk"] == bi]
        right = left if bi == bj else pdf[pdf["blk"] == bj]
        if left.empty or right.empty:
            return _links_frame(pdf, [], [])
        lmacs, lcode = np.unique(left["sourcemac"].to_numpy(), return_inverse=True)
        rmacs, rcode = np.unique(right["sourcemac"].to_numpy(), return_inverse=True)
        secs, lsec = np.unique(left["ts_sec"].to_numpy(), return_inverse=True)
        rsec = np.searchsorted(secs, right["ts_sec"].to_numpy())
        rkeep = (rsec < len(secs)) & (secs[np.minimum(rsec, len(secs) - 1)] == right["ts_sec"].to_numpy())
        rcode, rsec = rcode[rkeep], rsec[rkeep]
        counts = np.zeros((len(lmacs), len(rmacs)), dtype=np.int64)
        for start in range(0, len(secs), seconds_per_chunk):
            width = min(seconds_per_chunk, len(secs) - start)
            lm = (lsec >= start) & (lsec < start + width)
            rm = (rsec >= start) & (rsec < start + width)
            if not lm.any() or not rm.any():
                continue
            a = np.zeros((len(lmacs), width), dtype=np.float32)
            b = np.zeros((len(rmacs), width), dtype=np.float32)
            a[lcode[lm], lsec[lm] - start] = 1.0
            b[rcode[rm], rsec[rm] - start] = 1.0
            counts += np.rint(a @ b.T).astype(np.int64)
        hit = counts >= min_seconds
        if bi == bj:
            hit &= np.triu(np.ones_like(hit, dtype=bool), k=1)
        li, ri = np.nonzero(hit)
        return _links_frame(pdf, lmacs[li], rmacs[ri])
    return run


def _links_frame(pdf: pd.DataFrame, a, b) -> pd.DataFrame:
    capture = np.full(len(a), pdf["capture_id"].iat[0], dtype=object)
    return pd.DataFrame({"capture_id": capture, "a": np.asarray(a, dtype=object), "b": np.asarray(b, dtype=object)})


def co_visibility_links(packets: DataFrame, min_seconds: int = 30, max_block_macs: int = 1024,
                        max_block_rows: int = 2_000_000, seconds_per_chunk: int = SECONDS_PER_CHUNK) -> DataFrame:
    """Undirected links ``(capture_id, a, b)`` of transmitters sharing at least ``min_seconds`` seconds."""
    heard = (packets.where(F.col("ts_sec").isNotNull() & F.col("sourcemac").isNotNull())
             .select(F.col("capture_id").cast("string").alias("capture_id"), "sourcemac", "ts_sec").distinct())
    per_mac = heard.groupBy("capture_id", "sourcemac").agg(F.count(F.lit(1)).alias("_secs"))
    active = per_mac.where(F.col("_secs") >= min_seconds)
    sizes = active.groupBy("capture_id").agg(F.count(F.lit(1)).alias("_macs"), F.sum("_secs").alias("_rows"))
    blocks = sizes.select("capture_id", F.greatest(
        F.ceil(F.col("_macs") / F.lit(max_block_macs)), F.ceil(F.col("_rows") / F.lit(max_block_rows)),
        F.lit(1)).cast("int").alias("_nb"))
    rows = (heard.join(active.select("capture_id", "sourcemac"), ["capture_id", "sourcemac"])
            .join(blocks, "capture_id")
            .withColumn("blk", F.pmod(F.xxhash64("sourcemac"), F.col("_nb")).cast("int")))
    # Each row goes to every block pair its block belongs to: (blk, j) for all j.
    spread = rows.select("capture_id", "sourcemac", "ts_sec", "blk",
                         F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_j"))
    spread = spread.select("capture_id", "sourcemac", "ts_sec", "blk",
                           F.least("blk", "_j").alias("bi"), F.greatest("blk", "_j").alias("bj"))
    return spread.groupBy("capture_id", "bi", "bj").applyInPandas(
        _block_links(int(min_seconds), int(seconds_per_chunk)), _LINKS)


def co_visibility_components(packets: DataFrame, min_seconds: int = 30, **blocking) -> DataFrame:
    """``capture_id, sourcemac, component, size`` for every transmitter with at least one link.

    ``blocking`` passes ``max_block_macs``, ``max_block_rows`` and
    ``seconds_per_chunk`` to ``co_visibility_links``; they change task sizes, not results.
    """
    spark = packets.sparkSession
    from skyscan.session import checkpoint_root
    checkpoint_root(spark)
    links = co_visibility_links(packets, min_seconds, **blocking).checkpoint()
    edges = links.select("capture_id", F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select("capture_id", F.col("b").alias("src"), F.col("a").alias("dst")))
    labels = edges.select("capture_id", F.col("src").alias("v")).distinct().withColumn("label", F.col("v"))
    labels = labels.checkpoint()
    while True:
        offered = edges.join(labels.withColumnRenamed("v", "src"), ["capture_id", "src"]).select(
            "capture_id", F.col("dst").alias("v"), "label")
        new = offered.unionByName(labels).groupBy("capture_id", "v").agg(F.min("label").alias("label")).checkpoint()
        changed = new.alias("n").join(labels.alias("o"), ["capture_id", "v"]).where(
            F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            break
    size = labels.groupBy("capture_id", "label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size, ["capture_id", "label"]).select(
        "capture_id", F.col("v").alias("sourcemac"), F.col("label").alias("component"),
        F.col("size").cast("long").alias("size"))
