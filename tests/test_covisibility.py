"""Co-visibility components against a plain-Python count of shared seconds and a union-find."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from skyscan.plans.covisibility import co_visibility_components, co_visibility_links
from tests import builders
from tests.conftest import data_root


def _expected(rows, min_seconds):
    """rows: (capture_id, sourcemac, ts_sec); returns {(capture, mac): (component, size)}."""
    secs = {}
    for cap, mac, ts in rows:
        if mac is None or ts is None:
            continue
        secs.setdefault(cap, {}).setdefault(mac, set()).add(ts)
    out = {}
    for cap, macs in secs.items():
        names = sorted(macs)
        parent = {m: m for m in names}

        def find(m):
            while parent[m] != m:
                parent[m] = parent[parent[m]]
                m = parent[m]
            return m

        linked = set()
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                if len(macs[a] & macs[b]) >= min_seconds:
                    linked.update((a, b))
                    ra, rb = find(a), find(b)
                    if ra != rb:
                        parent[ra] = rb
        groups = {}
        for m in linked:
            groups.setdefault(find(m), []).append(m)
        for members in groups.values():
            name = min(members, key=lambda x: x.encode("utf-8"))
            for m in members:
                out[(cap, m)] = (name, len(members))
    return out


def _got(df):
    return {(r.capture_id, r.sourcemac): (r.component, r.size) for r in df.collect()}


def _rows(spark):
    # Made-up sightings: a chain a-b-c (a and c share too few seconds), a pair in a
    # second capture, a loner, repeated rows and rows without an address or a time.
    rows, pid = [], 1

    def heard(cap, mac, seconds):
        nonlocal pid
        for s in seconds:
            rows.append((cap, pid, s, mac, 2412.0, -50, 0.0, 0.0, 0.0, 0.0))
            pid += 1

    heard("c1", "aa:01", range(0, 10))
    heard("c1", "bb:02", range(5, 20))
    heard("c1", "cc:03", range(15, 30))
    heard("c1", "bb:02", range(5, 8))           # repeated sightings of the same seconds
    heard("c1", "dd:04", range(100, 140))       # heard alone
    heard("c1", "ÿe:05", range(16, 22))        # non-ASCII address, linked to c
    heard("c1", None, range(0, 30))
    heard("c2", "aa:01", range(0, 6))
    heard("c2", "ff:06", range(2, 8))
    rows.append(("c2", pid, None, "ff:06", 2412.0, -50, 0.0, 0.0, 0.0, 0.0))
    return rows


def test_components_on_made_up_rows(spark):
    rows = _rows(spark)
    df = builders.packets(spark, rows)
    want = _expected([(r[0], r[3], r[2]) for r in rows], 4)
    assert _got(co_visibility_components(df, 4)) == want
    assert want[("c1", "aa:01")] == ("aa:01", 4)
    assert ("c1", "dd:04") not in want


def test_small_blocks_and_chunks_give_the_same_links(spark):
    rows = _rows(spark)
    df = builders.packets(spark, rows)
    plain = {tuple(sorted((r.a, r.b))) + (r.capture_id,) for r in co_visibility_links(df, 4).collect()}
    split = {tuple(sorted((r.a, r.b))) + (r.capture_id,)
             for r in co_visibility_links(df, 4, max_block_macs=1, max_block_rows=5, seconds_per_chunk=3).collect()}
    assert plain == split and len(plain) == 5
    comps = co_visibility_components(df, 4, max_block_macs=1, seconds_per_chunk=2)
    assert _got(comps) == _expected([(r[0], r[3], r[2]) for r in rows], 4)


def test_components_on_whole_table(spark, sf001):
    from skyscan.sources.tables import load
    (p,) = load(spark, sf001, "packets")
    t = pq.read_table(os.path.join(data_root(), "sf0.01", "packets.parquet"),
                      columns=["capture_id", "sourcemac", "ts_sec"]).to_pydict()
    want = _expected(zip([str(c) for c in t["capture_id"]], t["sourcemac"], t["ts_sec"]), 30)
    got = _got(co_visibility_components(p, 30, max_block_macs=64))
    assert got == want and len(want) > 0
