"""Jobs that follow flights in progress: capture files that still grow, and links that are lost for good."""

from __future__ import annotations

import os
import sqlite3

import pytest

from skyscan import jobs
from skyscan.streaming.lost_links import read_lost_links, start_last_signs
from tests import builders


def _add(folder, capture, packets=(), devices=()):
    with sqlite3.connect(f"{folder}/{capture}.kismet") as con:
        con.execute("CREATE TABLE IF NOT EXISTS packets (ts_sec, sourcemac, frequency, signal, lat, lon, alt, heading)")
        con.executemany("INSERT INTO packets VALUES (?, ?, 2412000, ?, ?, 0.5, 10, 90)", packets)
        if devices:
            con.execute("CREATE TABLE IF NOT EXISTS devices (devmac, device)")
            con.executemany("INSERT INTO devices VALUES (?, ?)", devices)
    con.close()


def test_lost_links(spark, scratch):
    gpi, hb = "GLOBAL_POSITION_INT", "HEARTBEAT"

    def arrive(name, rows):
        builders.telemetry(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        stream = spark.readStream.schema(builders.telemetry(spark, []).schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        start_last_signs(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        return {tuple(r) for r in read_lost_links(spark, f"{scratch}/out").collect()}

    none = (None,) * 6
    position = lambda lat: (lat, 20_000_000, 3000, 0, 0, 0)
    assert arrive("a", [("x", 1, 1000, hb, *none), ("x", 2, 4000, gpi, *position(10_000_000)), ("y", 1, 4000, "ATTITUDE", *none)]) == set()
    lost = ("x", 1, 1000, 1.0, 2.0, 3.0)
    assert arrive("b", [("y", 2, 4001, "ATTITUDE", *none)]) == {lost}  # nothing new of x itself
    assert arrive("c", [("y", 2, 4001, "ATTITUDE", *none)]) == {lost}
    assert arrive("d", [("x", 4, 4500, hb, *none), ("x", 3, 4400, gpi, 0, 0, 1, 1, 1, 1)]) == set()
    assert arrive("e", [("x", 3, 1, hb, *none), ("z", 1, 9000, hb, *none)]) == {("x", 4, 4500, 1.0, 2.0, 3.0)}
    assert arrive("f", [("z", 5, 20_000, gpi, None, 1, 1, 1, 1, 1)]) == {("x", 4, 4500, 1.0, 2.0, 3.0), ("z", 1, 9000, None, None, None)}


@pytest.mark.parametrize("job", ["peak_signal_stream", "track_stream", "capture_progress_stream", "peak_signal_watermarked_stream",
                                 "geotag_stream", "lost_link_stream", "rf_fingerprint_clusters"])
def test_jobs_over_empty_tables(spark, scratch, job):
    for name in ("packets", "devices", "telemetry"):
        getattr(builders, name)(spark, []).write.parquet(f"{scratch}/{name}.parquet")
    assert getattr(jobs, job)(spark, scratch).isEmpty()
