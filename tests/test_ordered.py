"""Blocked ordered scans equal plain single-window scans, whatever the block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyscan.operators.ordered import carry_forward, previous_row, row_index, running_aggregate


@pytest.fixture(scope="module")
def series(spark):
    rnd = random.Random(5)
    rows = []
    for key in ["k1", "k2", "k3"]:
        t = 0
        for _ in range(400):
            t += rnd.choice([1, 1, 2, 7, 30])
            rows.append((key, t, rnd.choice([None, None, rnd.randint(-50, 50)])))
    return spark.createDataFrame(rows, "k string, t long, v int"), rows


@pytest.mark.parametrize("block_size", [1, 10, 97, 100000])
def test_scans(series, block_size):
    df, rows = series
    block = F.floor(F.col("t") / F.lit(block_size))
    ff = {(r.k, r.t): r.v for r in carry_forward(df, ["k"], ["t"], block, ["v"]).collect()}
    pr = {(r.k, r.t): r.prev_t for r in previous_row(df, ["k"], ["t"], block, ["t"]).collect()}
    rs = {(r.k, r.t): r.s for r in running_aggregate(df, ["k"], ["t"], block, "v", "s").collect()}
    rm = {(r.k, r.t): r.m for r in running_aggregate(df, ["k"], ["t"], block, "v", "m", how="max",
                                                     inclusive=False).collect()}
    ri = {(r.k, r.t): r.i for r in row_index(df, ["k"], ["t"], block, out="i").collect()}
    last, prev, total, best, n = {}, {}, {}, {}, {}
    for k, t, v in sorted(rows):
        assert rm[(k, t)] == best.get(k)
        if v is not None:
            last[k] = v
            total[k] = total.get(k, 0) + v
            best[k] = max(best.get(k, v), v)
        n[k] = n.get(k, 0) + 1
        assert ff[(k, t)] == last.get(k)
        assert pr[(k, t)] == prev.get(k)
        assert rs[(k, t)] == total.get(k)
        assert ri[(k, t)] == n[k]
        prev[k] = t
