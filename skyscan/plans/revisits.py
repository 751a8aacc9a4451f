"""What changed on the ground between two flights over the same cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.functions.devices import MISSING_NAME
from skyscan.operators.asof import fix_per_second
from skyscan.operators.names import device_names
from skyscan.operators.ordered import previous_row
from skyscan.operators.packets import valid_packets
from skyscan.operators.telemetry import gated_fixes
from skyscan.plans.transmitters import capture_starts
from skyscan.session import checkpoint_root

CELL = ["cell_lat", "cell_lon"]
SECONDS_PER_BLOCK = 30 * 86_400  # the flights over a cell are scanned in blocks of 30 days


def heard_per_cell(packets: DataFrame, telemetry: DataFrame, cell_deg: float) -> DataFrame:
    """Strongest signal of each transmitter in each cell a flight crossed, positioned by telemetry."""
    per_second = valid_packets(packets).groupBy("capture_id", "ts_sec", "sourcemac").agg(F.max("signal").alias("signal"))
    fixes = fix_per_second(valid_packets(packets).select("capture_id", "ts_sec").distinct(), gated_fixes(telemetry))
    located = fixes.where(F.col("fix").isNotNull() & ((F.col("fix.lat_deg") != 0) | (F.col("fix.lon_deg") != 0))).select(
        "capture_id", "ts_sec", F.floor(F.col("fix.lat_deg") / cell_deg).alias("cell_lat"),
        F.floor(F.col("fix.lon_deg") / cell_deg).alias("cell_lon"))
    return per_second.join(located, ["capture_id", "ts_sec"]).groupBy("capture_id", *CELL, "sourcemac").agg(
        F.max("signal").alias("signal"))


def revisit_changes(packets: DataFrame, devices: DataFrame, telemetry: DataFrame, cell_deg: float = 0.005) -> DataFrame:
    """Per flight and transmitter, how the shared ground differs from the last flight over any of it.

    The last earlier flight of every cell is a previous-row lookup along the cell's
    flights, and the latest of these over a flight's cells is its predecessor; no
    pairs of flights are formed.  Signals are compared in the cells both crossed.
    """
    checkpoint_root(packets.sparkSession)
    heard = heard_per_cell(packets, telemetry, cell_deg).checkpoint()
    flown = heard.select("capture_id", *CELL).distinct()
    flights = flown.join(capture_starts(packets), "capture_id")
    lagged = previous_row(flights, CELL, ["start", "capture_id"], F.floor(F.col("start") / F.lit(SECONDS_PER_BLOCK)),
                          ["start", "capture_id"])
    previous = lagged.where(F.col("prev_capture_id").isNotNull()).groupBy("capture_id").agg(
        F.max(F.struct("prev_start", "prev_capture_id")).alias("_last")).select(
        "capture_id", F.col("_last.prev_capture_id").alias("previous_id"))
    shared = flown.join(previous, "capture_id").join(
        flown.withColumnRenamed("capture_id", "previous_id"), ["previous_id", *CELL])
    now = shared.join(heard, ["capture_id", *CELL]).withColumn("_now", F.lit(True))
    before = shared.join(heard.withColumnRenamed("capture_id", "previous_id"), ["previous_id", *CELL]).withColumn(
        "_now", F.lit(False))
    change = F.when(~F.max("_now"), "vanished").when(F.min("_now"), "appeared").otherwise("kept")
    changes = now.unionByName(before).groupBy("capture_id", "previous_id", "sourcemac").agg(
        change.alias("change"), F.max(F.when(~F.col("_now"), F.col("signal"))).alias("signal_before"),
        F.max(F.when(F.col("_now"), F.col("signal"))).alias("signal_now"))
    names = device_names(devices).select(F.col("capture_id").alias("_named_in"), F.col("devmac").alias("sourcemac"), "name")
    named_in = F.when(F.col("change") == "vanished", F.col("previous_id")).otherwise(F.col("capture_id"))
    return changes.withColumn("_named_in", named_in).join(names, ["_named_in", "sourcemac"], "left").select(
        "capture_id", "previous_id", "sourcemac", F.coalesce("name", F.lit(MISSING_NAME)).alias("name"), "change",
        "signal_before", "signal_now")
