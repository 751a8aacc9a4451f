"""Reading SQLite capture files through the data source gives the landed rows back."""

from __future__ import annotations

import os
import pytest
import sqlite3

import pyarrow.parquet as pq

from skyscan import jobs
from skyscan.sources.tables import load


def _write_captures(folder: str, odd: str) -> None:
    """Write one SQLite file per capture from the test tables (rowid = packet_id / device_id)."""
    packets = pq.read_table(os.path.join(odd, "packets.parquet")).to_pylist()
    devices = pq.read_table(os.path.join(odd, "devices.parquet")).to_pylist()
    captures = sorted({r["capture_id"] for r in packets})
    for i, cap in enumerate(captures):
        con = sqlite3.connect(os.path.join(folder, f"{cap}.kismet"))
        con.execute("CREATE TABLE packets (ts_sec INT, sourcemac TEXT, frequency REAL, signal INT, "
                    "lat REAL, lon REAL, alt REAL, heading REAL)")
        rows = {r["packet_id"]: r for r in packets if r["capture_id"] == cap}
        con.executemany("INSERT INTO packets (rowid, ts_sec, sourcemac, frequency, signal, lat, lon, alt, heading) "
                        "VALUES (?,?,?,?,?,?,?,?,?)",
                        [(k, r["ts_sec"], r["sourcemac"], r["frequency"], r["signal"], r["lat"], r["lon"], r["alt"],
                          r["heading"]) for k, r in rows.items()])
        if i > 0:  # the first capture has no devices table at all
            con.execute("CREATE TABLE devices (devmac TEXT, device BLOB)")
            drows = {r["device_id"]: r for r in devices if r["capture_id"] == cap}
            con.executemany("INSERT INTO devices (rowid, devmac, device) VALUES (?,?,?)",
                            [(k, r["devmac"], r["device"]) for k, r in drows.items()])
        con.commit()
        con.close()
    with open(os.path.join(folder, "broken.kismet-journal"), "wb") as fh:
        fh.write(b"not a database")


def test_survey_of_capture_files(spark, scratch):
    # Made-up captures: numbers of other types, a fraction and a word in integer columns, and a name with odd characters.
    columns = "ts_sec, sourcemac, frequency, signal, lat, lon, alt, heading"
    for name, rows in {"a b#1%?": [("5", "AA", 2412000, b"-40.0", 1, 2, 3, 4), (5, "AA", 2412000, -30.5, 1, 2, 3, 4),
                                   ("soon", "BB", 2412000, -20, 1, 2, 3, 4)], "plain": [(7.0, "CC", "5180000", 1 << 40, 0, 0, 0, 0)]}.items():
        with sqlite3.connect(f"{scratch}/{name}.kismet") as con:
            con.execute(f"CREATE TABLE packets ({columns})")
            con.executemany("INSERT INTO packets VALUES (?,?,?,?,?,?,?,?)", rows)
    got = {(r.capture_id, r.ts_sec, r.signal) for r in jobs.survey_capture_files(spark, scratch).collect()}
    assert got == {("a b#1%?", 5, -40), ("plain", 7, None)}
    with sqlite3.connect(f"{scratch}/plain.kismet") as con:
        con.execute("DROP TABLE packets")
    with pytest.raises(Exception, match="plain.kismet"):
        jobs.survey_capture_files(spark, scratch)
