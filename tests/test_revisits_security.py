"""Changes between flights over the same ground, and the review of networks, on made-up rows."""

from __future__ import annotations

import json

from skyscan.plans.revisits import revisit_changes
from skyscan.plans.security import network_security_audit
from tests import builders

GPI = "GLOBAL_POSITION_INT"


def test_revisit_compares_with_the_last_flight_over_shared_cells(spark):
    # Made-up flights: b is elsewhere, so c follows a; a's second cell is not shared with c.
    fixes, heard = [], []
    for capture, start, lats in (("a", 1000, (10.001, 10.101)), ("b", 2000, (50.001,)), ("c", 3000, (10.002,))):
        fixes.append((capture, 1, start * 1000 - 500, "HEARTBEAT", *[None] * 6))
        fixes += [(capture, 2 + i, (start + i) * 1000, GPI, int(lat * 1e7), 200_010_000, 0, 0, 0, 0)
                  for i, lat in enumerate(lats)]
    for capture, ts, mac, signal in (("a", 1000, "GONE", -50), ("a", 1000, "STAYS", -60), ("a", 1001, "STAYS", -10),
                                     ("a", 1001, "FAR", -40), ("b", 2000, "GONE", -30), ("c", 3000, "STAYS", -70),
                                     ("c", 3000, "NEW", None)):
        heard.append((capture, len(heard), ts, mac, 2412000.0, signal, None, None, None, None))
    names = builders.devices(spark, [("a", 1, "GONE", '{"kismet.device.base.name": "old"}')])
    rows = revisit_changes(builders.packets(spark, heard), names, builders.telemetry(spark, fixes)).collect()
    assert sorted(tuple(r) for r in rows if r.sourcemac != "NEW") == [
        ("c", "a", "GONE", "old", "vanished", -50, None), ("c", "a", "STAYS", "NaN", "kept", -60, -70)]
    assert [tuple(r) for r in rows if r.sourcemac == "NEW"] == [("c", "a", "NEW", "NaN", "appeared", None, None)]


def test_networks_offered_open_and_protected_are_suspect(spark):
    def record(name, crypt, kind="Wi-Fi AP"):
        return json.dumps({"kismet.device.base.name": name, "kismet.device.base.type": kind, "kismet.device.base.crypt": crypt})

    devices = builders.devices(spark, [
        (1, "A", record("cafe", "WPA2")), (2, "B", record("cafe", "WPA2")), (3, "B", record("cafe", "Open")),
        (3, "B", record("cafe", "Open")), (4, "C", record("Cafe", 5)), (5, "D", record("cafe", "Open", "Wi-Fi Client")),
        (6, "E", record("", "Open")), (7, "F", record("lost", "Open")), (8, "F", b"\xff")])
    packets = builders.packets(spark, [(1, None, "B", None, -70, *[None] * 4), (2, 5, "B", None, -50, *[None] * 4),
                                       (3, 5, "A", None, -20, *[None] * 4)])
    rows = network_security_audit(devices, packets).collect()
    assert sorted(tuple(r) for r in rows) == [("cap", "Cafe", 1, 0, 0, False, None), ("cap", "cafe", 2, 1, 1, True, -50)]
