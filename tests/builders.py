"""Small hand-made tables with the declared schemas (all rows are made up for the tests)."""

from __future__ import annotations

from skyscan import schemas


def packets(spark, rows, capture="cap"):
    """Rows of ``(packet_id, ts_sec, sourcemac, frequency, signal, lat, lon, alt, heading)``."""
    full = [(capture, *r) if len(r) == 9 else r for r in rows]
    return spark.createDataFrame(full, schemas.PACKETS)


def devices(spark, rows, capture="cap"):
    """Rows of ``(device_id, devmac, blob)``; text blobs are encoded as UTF-8."""
    full = []
    for r in rows:
        r = (capture, *r) if len(r) == 3 else r
        blob = r[3].encode("utf-8") if isinstance(r[3], str) else r[3]
        full.append((r[0], r[1], r[2], blob))
    return spark.createDataFrame(full, schemas.DEVICES)


def telemetry(spark, rows, capture="cap"):
    """Rows of ``(seq, ts_ms, msg_type, lat, lon, relative_alt, hdg, vx, vy)``."""
    full = [(capture, *r) if len(r) == 9 else r for r in rows]
    return spark.createDataFrame(full, schemas.TELEMETRY)
