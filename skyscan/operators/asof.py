"""As-of join of packets to the latest flight-controller fix at their time.

A packet's time has whole seconds only, so its fix is the capture's latest fix
with ``ts_ms <= ts_sec * 1000 + 999``, highest ``seq`` on ties.  The lookup is
done once per distinct packet second: fixes and second boundaries are merged
into one time line per capture, the last fix is carried forward along it in
hour blocks, and the result is equi-joined back to the packets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.operators.ordered import carry_forward

MS_PER_BLOCK = 3_600_000  # the time line is scanned in blocks of one hour
FIX_FIELDS = ["seq", "ts_ms", "lat_deg", "lon_deg", "alt_m", "heading_deg"]


def fix_per_second(seconds: DataFrame, fixes: DataFrame, tolerance_s: float | None = None) -> DataFrame:
    """For distinct ``(capture_id, ts_sec)``, the struct ``fix`` of the latest fix as of the second's end."""
    boundary = F.col("ts_sec") * F.lit(1000) + F.lit(999)
    queries = seconds.select("capture_id", "ts_sec", boundary.alias("_t"), F.lit(1).alias("_kind"),
                             F.lit(None).cast("long").alias("_seq"),
                             F.lit(None).cast(_fix_type(fixes)).alias("fix"))
    events = fixes.select("capture_id", F.lit(None).cast("long").alias("ts_sec"), F.col("ts_ms").alias("_t"),
                          F.lit(0).alias("_kind"), F.col("seq").alias("_seq"),
                          F.struct(*FIX_FIELDS).alias("fix"))
    line = queries.unionByName(events)
    carried = carry_forward(line, ["capture_id"], ["_t", "_kind", "_seq"],
                            F.floor(F.col("_t") / F.lit(MS_PER_BLOCK)), ["fix"])
    out = carried.where(F.col("_kind") == 1)
    if tolerance_s is not None:
        oldest = F.col("_t") - F.lit(int(round(tolerance_s * 1000)))
        out = out.withColumn("fix", F.when(F.col("fix.ts_ms") >= oldest, F.col("fix")))
    return out.select("capture_id", "ts_sec", "fix")


def _fix_type(fixes: DataFrame):
    return fixes.select(F.struct(*FIX_FIELDS).alias("f")).schema["f"].dataType


def geotag(packets: DataFrame, fixes: DataFrame, tolerance_s: float | None = None) -> DataFrame:
    """Packets with ``fix_seq, fix_ts_ms, lat_deg, lon_deg, alt_m, heading_deg`` of their fix (or nulls)."""
    seconds = packets.where(F.col("ts_sec").isNotNull()).select("capture_id", "ts_sec").distinct()
    lookup = fix_per_second(seconds, fixes, tolerance_s)
    tagged = packets.join(lookup, ["capture_id", "ts_sec"], "left")
    return tagged.withColumns({
        "fix_seq": F.col("fix.seq"), "fix_ts_ms": F.col("fix.ts_ms"),
        "lat_deg": F.col("fix.lat_deg"), "lon_deg": F.col("fix.lon_deg"),
        "alt_m": F.col("fix.alt_m"), "heading_deg": F.col("fix.heading_deg"),
    }).drop("fix")
