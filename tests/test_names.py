"""Device names and blob quarantine on whole tables against the plain-Python rule."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from skyscan.operators.names import device_blob_quarantine, device_names
from skyscan.operators.packets import packet_quarantine, valid_packets
from skyscan.sources.tables import load
from tests.test_functions import python_name


def _strict_object(blob) -> bool:
    if blob is None:
        return False
    try:
        value = json.loads(blob.decode("utf-8"), parse_constant=lambda t: (_ for _ in ()).throw(ValueError(t)))
    except ValueError:
        return False
    return isinstance(value, dict)


@pytest.mark.parametrize("folder_name", ["sf0.1", "odd"])
def test_names_and_quarantine_match_python(spark, folder_name):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    rows = pq.read_table(os.path.join(folder, "devices.parquet")).to_pylist()
    best = {}
    for r in rows:
        if r["devmac"] is None:
            continue
        key = (r["capture_id"], r["devmac"])
        if key not in best or r["device_id"] > best[key][0]:
            best[key] = (r["device_id"], python_name(r["device"]))
    (d,) = load(spark, folder, "devices")
    got = {(r.capture_id, r.devmac): r.name for r in device_names(d).collect()}
    assert got == {k: v[1] for k, v in best.items()}
    bad = {(r["capture_id"], r["device_id"]) for r in rows if not _strict_object(r["device"])}
    quarantined = {(r.capture_id, r.device_id) for r in device_blob_quarantine(d).collect()}
    assert quarantined == bad


def test_quarantine_and_valid_cover_every_packet(spark, odd):
    (p,) = load(spark, odd, "packets")
    q = packet_quarantine(p).select("capture_id", "packet_id")
    v = valid_packets(p).select("capture_id", "packet_id").distinct()
    every = p.select("capture_id", "packet_id").distinct()
    assert q.join(v, ["capture_id", "packet_id"]).isEmpty()
    assert q.unionByName(v).exceptAll(every).isEmpty() and every.exceptAll(q.unionByName(v)).isEmpty()
    reasons = {r.reason for r in packet_quarantine(p).select("reason").distinct().collect()}
    assert reasons <= {"ts_sec", "sourcemac", "ts_sec,sourcemac"}
