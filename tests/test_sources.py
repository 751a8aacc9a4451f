"""Capture discovery, landing round trips and idempotent re-runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skyscan.sources.captures import list_captures, require_captures, scan_capture_files
from skyscan.sources.landing import land_devices, land_packets, land_telemetry
from skyscan.sources.tables import read_table, table_path


def test_list_captures(spark):
    ts = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([
        ("/srv/survey/h1/Kismet-20240101-00-00-00-1.kismet", "h1", 10, ts),
        ("/srv/survey/h1/Kismet-20240101-00-00-00-1.kismet-journal", "h1", 10, ts),
        ("/srv/survey/h1/Kismet-20240101-00-00-00-1.csv", "h1", 10, ts),
        ("/srv/survey/h2/Kismet-20240101-00-00-00-2.kismet", "h2", 0, ts),
        ("/srv/survey/h2/Kismet-20240101-00-00-00-3.KISMET", "h2", 10, ts)],
        "path string, host string, length long, modified_at timestamp")
    got = [(r.capture_id, r.host) for r in list_captures(files).collect()]
    assert got == [("Kismet-20240101-00-00-00-1", "h1")]
    with pytest.raises(FileNotFoundError):
        require_captures(list_captures(files.where("length = 0")))


def test_scan_capture_files(spark, scratch):
    os.makedirs(f"{scratch}/hostA")
    with open(f"{scratch}/hostA/Kismet-x-1.kismet", "wb") as fh:
        fh.write(b"abc")
    open(f"{scratch}/hostA/Kismet-x-2.kismet", "wb").close()
    got = list_captures(scan_capture_files(spark, scratch)).collect()
    assert [(r.capture_id, r.host, r.length) for r in got] == [("Kismet-x-1", "hostA", 3)]


@pytest.mark.parametrize("table,land", [("packets", land_packets), ("devices", land_devices),
                                        ("telemetry", land_telemetry)])
def test_landing_round_trip_and_rerun(spark, odd, scratch, table, land):
    src = table_path(odd, table)
    raw = read_table(spark, src, table)
    first = land(spark, src, scratch)
    assert sorted(first.columns) == sorted(raw.columns)
    assert first.exceptAll(raw.distinct()).isEmpty() and raw.distinct().exceptAll(first).isEmpty()
    again = land(spark, src, scratch)
    assert again.count() == raw.distinct().count()
    assert os.path.isdir(scratch) and any(n.startswith("capture_id=") for n in os.listdir(scratch))
