"""Activity, channel and coverage summaries of the packet log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.functions.radio import channel_text, wifi_band, wifi_channel
from skyscan.functions.timefmt import utc_date
from skyscan.operators.names import device_names
from skyscan.operators.packets import distinct_packets, valid_packets
from skyscan.operators.signals import labelled_signals
from skyscan.operators.track import track

HLL_LG_K = 14  # sketch size 2^14: about 0.8% relative standard error, exact for small counts


def _valid_distinct(packets: DataFrame, columns: list[str], dealt_by: list[str] | None = None) -> DataFrame:
    return distinct_packets(valid_packets(packets), columns, dealt_by)


def wifi_channel_map(packets: DataFrame) -> DataFrame:
    """Channel of every frequency seen, with the number of distinct packets on it."""
    f = packets.where(F.col("frequency").isNotNull())
    counts = f.groupBy("frequency").agg(F.count_distinct("capture_id", "packet_id").alias("packets"))
    return counts.select("frequency", wifi_channel("frequency").alias("channel"),
                         channel_text(wifi_channel("frequency")).alias("channel_text"), "packets")


def capture_activity_minutes(packets: DataFrame) -> DataFrame:
    """Packets, transmitters and strongest signal per capture in one-minute tumbling windows."""
    v = _valid_distinct(packets, ["ts_sec", "sourcemac", "signal"]).withColumn("minute_start", F.floor(F.col("ts_sec") / 60) * 60)
    return v.groupBy("capture_id", "minute_start").agg(
        F.count(F.lit(1)).alias("packets"), F.count_distinct("sourcemac").alias("transmitters"),
        F.max("signal").alias("max_signal")).withColumn("minute_start", F.col("minute_start").cast("long"))


def channel_occupancy(packets: DataFrame) -> DataFrame:
    """Transmitters, packets and seconds per capture, band and channel.

    Packets are counted per second and transmitter first, so the distinct counts expand those few rows.
    """
    v = _valid_distinct(packets, ["ts_sec", "sourcemac", "frequency"], dealt_by=["capture_id", "sourcemac", "ts_sec"]).withColumns(
        {"band": wifi_band("frequency"), "channel": wifi_channel("frequency")})
    heard = v.groupBy("capture_id", "band", "channel", "sourcemac", "ts_sec").agg(F.count(F.lit(1)).alias("n"))
    return heard.groupBy("capture_id", "band", "channel").agg(
        F.count_distinct("sourcemac").alias("transmitters"), F.sum("n").alias("packets"),
        F.count_distinct("ts_sec").alias("seconds"))


def daily_rollup(packets: DataFrame) -> DataFrame:
    """Daily activity by band, with per-day and grand totals (a rollup over day and band).

    The rollup works on one row per day, band, capture and transmitter, not on packets.
    """
    v = _valid_distinct(packets, ["ts_sec", "sourcemac", "frequency"]).withColumns({"day": utc_date("ts_sec"), "band": wifi_band("frequency")})
    heard = v.groupBy("day", "band", "capture_id", "sourcemac").agg(F.count(F.lit(1)).alias("n"))
    return heard.rollup("day", "band").agg(
        F.count_distinct("capture_id").alias("captures"), F.sum("n").alias("packets"),
        F.count_distinct("sourcemac").alias("transmitters"))


def distinct_transmitters_approx(packets: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct transmitters per capture and UTC day from mergeable HLL sketches.

    Duplicate rows cannot change a distinct count, so no de-duplication pass is
    needed; the sketches aggregate partially on the map side.
    """
    v = valid_packets(packets).withColumn("day", utc_date("ts_sec"))
    return v.groupBy("capture_id", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sourcemac", lg_k)).alias("transmitters"))


def signal_quantiles_approx(packets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each transmitter's signal per capture."""
    v = _valid_distinct(packets, ["sourcemac", "signal"]).where(F.col("signal").isNotNull())
    q = F.percentile_approx("signal", [0.5, 0.9], accuracy)
    return v.groupBy("capture_id", "sourcemac").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "capture_id", "sourcemac", "n", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"))


def heavy_transmitters_approx(packets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Transmitters with at least ``min_share`` of a capture's valid packets, with their share.

    Counts are combined on the map side, so the pass is one aggregation plus a
    join with one row per capture; the shares are exact.
    """
    v = _valid_distinct(packets, ["sourcemac"])
    per_mac = v.groupBy("capture_id", "sourcemac").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_mac.groupBy("capture_id").agg(F.sum("_n").alias("_total"))
    return (per_mac.join(totals, "capture_id")
            .select("capture_id", "sourcemac", (F.col("_n") / F.col("_total")).alias("share"))
            .where(F.col("share") >= min_share))


def _survey_with_mac(packets: DataFrame, devices: DataFrame) -> DataFrame:
    sig = labelled_signals(packets, device_names(devices))
    return track(packets).join(sig, ["capture_id", "ts_sec"], "inner")


def coverage_grid(packets: DataFrame, devices: DataFrame, cell_deg: float = 0.0005) -> DataFrame:
    """Strongest signal per flight, grid cell and transmitter (stored coordinates × 60)."""
    rows = _survey_with_mac(packets, devices).where(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull() & F.col("signal").isNotNull())
    cells = rows.select("capture_id",
                        F.floor(F.col("Latitude") / F.lit(cell_deg)).alias("cell_lat"),
                        F.floor(F.col("Longitude") / F.lit(cell_deg)).alias("cell_lon"),
                        "sourcemac", "signal", "ts_sec")
    return cells.groupBy("capture_id", "cell_lat", "cell_lon", "sourcemac").agg(
        F.max("signal").alias("max_signal"), F.count_distinct("ts_sec").alias("seconds"))


def altitude_signal_profile(packets: DataFrame, devices: DataFrame, band_m: int = 10) -> DataFrame:
    """Per transmitter and ten-metre altitude band: seconds heard, strongest and mean signal."""
    rows = _survey_with_mac(packets, devices).where(F.col("Altitude").isNotNull() & F.col("signal").isNotNull())
    banded = rows.withColumn("alt_band", (F.floor(F.col("Altitude") / F.lit(band_m)) * F.lit(band_m)).cast("long"))
    return banded.groupBy("capture_id", "sourcemac", "alt_band").agg(
        F.count_distinct("ts_sec").alias("seconds"), F.max("signal").alias("max_signal"),
        F.avg("signal").alias("mean_signal"))
