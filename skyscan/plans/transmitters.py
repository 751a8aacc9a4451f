"""Per-transmitter analyses over the packet log and the long signal table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyscan.operators.names import device_names
from skyscan.operators.ordered import previous_row, running_aggregate
from skyscan.operators.packets import distinct_packets, valid_packets
from skyscan.operators.signals import peak_signal
from skyscan.operators.track import SECONDS_PER_BLOCK, second_block, track
from skyscan.plans.survey import join_track_signals


def valid_distinct(packets: DataFrame, columns: list[str], dealt_by: list[str] | None = None) -> DataFrame:
    """Distinct ``(capture_id, packet_id)`` rows with a time and a transmitter, with ``columns``."""
    return distinct_packets(valid_packets(packets), columns, dealt_by)


def transmitter_stats(packets: DataFrame) -> DataFrame:
    """How often, how long and how strongly each transmitter was heard in each capture.

    Packets are first combined per second and frequency, so the distinct counts expand few rows even for the busiest transmitter.
    """
    v = valid_distinct(packets, ["sourcemac", "ts_sec", "frequency", "signal"], dealt_by=["capture_id", "sourcemac", "ts_sec"])
    heard = v.groupBy("capture_id", "sourcemac", "ts_sec", "frequency").agg(
        F.count(F.lit(1)).alias("n"), F.count("signal").alias("measured"), F.sum("signal").alias("total"),
        F.min("signal").alias("weakest"), F.max("signal").alias("strongest"))
    return heard.groupBy("capture_id", "sourcemac").agg(
        F.sum("n").alias("packets"),
        F.count_distinct("ts_sec").alias("seconds_heard"),
        F.count_distinct("frequency").alias("frequencies"),
        F.min("weakest").alias("min_signal"), F.max("strongest").alias("max_signal"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("avg_signal"),
        F.min("ts_sec").alias("first_ts"), F.max("ts_sec").alias("last_ts"))


def top_transmitters(packets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest transmitters of each capture by valid packets, ties by address.

    The rank filter lets Spark keep only the top ``k`` per capture in each task
    before the shuffle (window group limit).
    """
    counts = valid_distinct(packets, ["sourcemac"]).groupBy("capture_id", "sourcemac").agg(F.count(F.lit(1)).alias("packets"))
    w = Window.partitionBy("capture_id").orderBy(F.desc("packets"), F.asc("sourcemac"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("capture_id", F.col("rank").cast("int"), "sourcemac", "packets"))


def unnamed_transmitters(packets: DataFrame, devices: DataFrame) -> DataFrame:
    """Transmitters the survey cannot name: no device record, or a record named ``NaN``."""
    stats = valid_distinct(packets, ["sourcemac", "signal"]).groupBy("capture_id", "sourcemac").agg(
        F.count(F.lit(1)).alias("packets"), F.max("signal").alias("max_signal"))
    names = device_names(devices).select("capture_id", F.col("devmac").alias("sourcemac"), "name")
    joined = stats.join(names, ["capture_id", "sourcemac"], "left")
    return (joined.where(F.col("name").isNull() | (F.col("name") == "NaN"))
            .select("capture_id", "sourcemac", F.col("name").isNotNull().alias("has_record"),
                    "packets", "max_signal"))


def cross_capture_transmitters(packets: DataFrame) -> DataFrame:
    """Transmitters heard on at least two flights, over the whole archive."""
    return (valid_distinct(packets, ["sourcemac", "ts_sec"]).groupBy("sourcemac").agg(
        F.count_distinct("capture_id").alias("captures"), F.count(F.lit(1)).alias("packets"),
        F.min("ts_sec").alias("first_ts"), F.max("ts_sec").alias("last_ts"))
        .where(F.col("captures") >= 2))


def capture_starts(packets: DataFrame) -> DataFrame:
    """Smallest valid ``ts_sec`` of each capture."""
    return valid_packets(packets).groupBy("capture_id").agg(F.min("ts_sec").alias("start"))


def new_transmitters(packets: DataFrame) -> DataFrame:
    """Per flight, the transmitters heard on no flight ordered before it (by start, then id).

    A transmitter is new exactly in the first of its captures in that order, so
    one aggregation per address finds it; no pairs of captures are formed.
    """
    firsts = valid_packets(packets).groupBy("capture_id", "sourcemac").agg(F.min("ts_sec").alias("first_ts"))
    order = firsts.join(capture_starts(packets), "capture_id")
    winner = order.groupBy("sourcemac").agg(
        F.min(F.struct("start", "capture_id", "first_ts")).alias("w"))
    return winner.select(F.col("w.capture_id").alias("capture_id"), "sourcemac",
                         F.col("w.first_ts").alias("first_ts"))


def multi_frequency_transmitters(packets: DataFrame) -> DataFrame:
    """Transmitters heard on two or more frequencies in one flight."""
    v = valid_distinct(packets, ["sourcemac", "frequency"]).where(F.col("frequency").isNotNull())
    return (v.groupBy("capture_id", "sourcemac").agg(
        F.sort_array(F.collect_set("frequency")).alias("frequencies"),
        F.count(F.lit(1)).alias("packets"))
        .where(F.size("frequencies") >= 2))


def transmitter_sessions(packets: DataFrame, max_gap_s: int = 10) -> DataFrame:
    """Stretches in which a transmitter kept being heard, split where it was silent over ``max_gap_s``."""
    v = valid_packets(packets)
    secs = v.groupBy("capture_id", "sourcemac", "ts_sec").agg(F.count_distinct("packet_id").alias("_n"))
    keys = ["capture_id", "sourcemac"]
    with_prev = previous_row(secs, keys, ["ts_sec"], second_block(), ["ts_sec"])
    starts = with_prev.withColumn(
        "_start", F.when(F.col("prev_ts_sec").isNull() | (F.col("ts_sec") - F.col("prev_ts_sec") > max_gap_s),
                         F.lit(1)).otherwise(F.lit(0)))
    numbered = running_aggregate(starts, keys, ["ts_sec"], second_block(), "_start", "session")
    return numbered.groupBy(*keys, "session").agg(
        F.min("ts_sec").alias("start_ts"), F.max("ts_sec").alias("end_ts"),
        F.count(F.lit(1)).alias("seconds"), F.sum("_n").alias("packets")).select(
        *keys, F.col("session").cast("int"), "start_ts", "end_ts", "seconds", "packets")


def transmitter_strongest_position(packets: DataFrame, devices: DataFrame) -> DataFrame:
    """Where the drone was when each label was heard strongest (earliest second on ties)."""
    survey = join_track_signals(track(packets), peak_signal(packets, device_names(devices)))
    rows = survey.where(F.col("signal").isNotNull())
    best = rows.groupBy("capture_id", "label").agg(
        F.max_by(F.struct("ts_sec", "signal", "Latitude", "Longitude", "Altitude"),
                 F.struct(F.col("signal"), -F.col("ts_sec"))).alias("b"))
    return best.select("capture_id", "label", "b.ts_sec", "b.signal", "b.Latitude", "b.Longitude", "b.Altitude")


def _heard(packets: DataFrame, devices: DataFrame) -> DataFrame:
    return peak_signal(packets, device_names(devices)).where(F.col("signal").isNotNull())


def strongest_per_second(packets: DataFrame, devices: DataFrame) -> DataFrame:
    """The loudest label of every second (ties by label) and how many labels were heard."""
    heard = _heard(packets, devices)
    return heard.groupBy("capture_id", "ts_sec").agg(
        F.min_by(F.struct("label", "signal"), F.struct(-F.col("signal"), F.col("label"))).alias("t"),
        F.count(F.lit(1)).alias("labels_heard")).select(
        "capture_id", "ts_sec", "t.label", "t.signal", "labels_heard")


def signal_jumps(packets: DataFrame, devices: DataFrame, min_jump_db: int = 20) -> DataFrame:
    """Changes of at least ``min_jump_db`` between consecutive heard seconds of a label."""
    heard = _heard(packets, devices)
    keys = ["capture_id", "label"]
    with_prev = previous_row(heard, keys, ["ts_sec"], second_block(), ["ts_sec", "signal"])
    return (with_prev.where(F.abs(F.col("signal") - F.col("prev_signal")) >= min_jump_db)
            .select(*keys, "ts_sec", "prev_ts_sec", "signal", "prev_signal",
                    (F.col("signal") - F.col("prev_signal")).alias("delta")))


def signal_outliers(packets: DataFrame, devices: DataFrame, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Seconds whose peak lies more than ``z_limit`` population deviations from the label's mean."""
    heard = _heard(packets, devices)
    stats = heard.groupBy("capture_id", "label").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("signal").alias("mean_signal"),
        F.stddev_pop("signal").alias("std_signal")).where(
        (F.col("_n") >= min_rows) & (F.col("std_signal") > 0))
    joined = heard.join(stats, ["capture_id", "label"], "inner")
    return (joined.where(F.abs(F.col("signal") - F.col("mean_signal")) > F.lit(z_limit) * F.col("std_signal"))
            .select("capture_id", "label", "ts_sec", "signal", "mean_signal", "std_signal",
                    ((F.col("signal") - F.col("mean_signal")) / F.col("std_signal")).alias("z")))


def sliding_signal_mean(packets: DataFrame, devices: DataFrame, width_s: int = 10, step_s: int = 5) -> DataFrame:
    """Mean peak signal per label over windows ``[w, w + width_s)`` for every ``w`` divisible by ``step_s``."""
    heard = _heard(packets, devices)
    n = -(-width_s // step_s)
    first = F.floor(F.col("ts_sec") / F.lit(step_s)) * F.lit(step_s)
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: first - i * F.lit(step_s)),
                      lambda w: w > F.col("ts_sec") - F.lit(width_s))
    exploded = heard.select("capture_id", "label", "signal", F.explode(starts).alias("window_start"))
    return exploded.groupBy("capture_id", "label", "window_start").agg(
        F.avg("signal").alias("mean_signal"), F.count(F.lit(1)).alias("seconds")).withColumn(
        "window_start", F.col("window_start").cast("long"))


def label_presence_ratio(packets: DataFrame, devices: DataFrame) -> DataFrame:
    """Share of a capture's track seconds in which each label was heard."""
    peaks = peak_signal(packets, device_names(devices))
    heard = peaks.groupBy("capture_id", "label").agg(F.count(F.lit(1)).alias("seconds_heard"))
    secs = valid_packets(packets).groupBy("capture_id").agg(F.count_distinct("ts_sec").alias("capture_seconds"))
    return heard.join(secs, "capture_id").withColumn(
        "ratio", F.col("seconds_heard") / F.col("capture_seconds"))


def shared_second_sightings(packets: DataFrame) -> DataFrame:
    """Transmitters heard in the same second by two or more flights."""
    per_capture = valid_packets(packets).groupBy("sourcemac", "ts_sec", "capture_id").agg(
        F.max("signal").alias("_s"))
    return (per_capture.groupBy("sourcemac", "ts_sec").agg(
        F.count(F.lit(1)).alias("captures"), F.max("_s").alias("max_signal"), F.min("_s").alias("min_signal"))
        .where(F.col("captures") >= 2))


def overlapping_captures(packets: DataFrame) -> DataFrame:
    """Pairs of flights whose valid-packet spans share a second, with shared transmitters.

    Spans are matched by an equi-join on the hours they touch (an interval join),
    not by pairing every capture with every other.
    """
    spans = valid_packets(packets).groupBy("capture_id").agg(F.min("ts_sec").alias("lo"), F.max("ts_sec").alias("hi"))
    hours = spans.select("capture_id", "lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") / SECONDS_PER_BLOCK), F.floor(F.col("hi") / SECONDS_PER_BLOCK))).alias("_h"))
    a = hours.select(F.col("capture_id").alias("capture_a"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"), "_h")
    b = hours.select(F.col("capture_id").alias("capture_b"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"), "_h")
    pairs = (a.join(b, "_h").where(F.col("capture_a") < F.col("capture_b"))
             .where((F.col("lo_a") <= F.col("hi_b")) & (F.col("lo_b") <= F.col("hi_a")))
             .select("capture_a", "capture_b",
                     (F.least("hi_a", "hi_b") - F.greatest("lo_a", "lo_b") + 1).alias("overlap_s"))
             .distinct())
    macs = valid_packets(packets).select("capture_id", "sourcemac").distinct()
    in_a = pairs.join(macs.withColumnRenamed("capture_id", "capture_a"), "capture_a")
    both = in_a.join(macs.withColumnRenamed("capture_id", "capture_b"), ["capture_b", "sourcemac"], "left_semi")
    shared = both.groupBy("capture_a", "capture_b").agg(F.count(F.lit(1)).alias("shared_macs"))
    return (pairs.join(shared, ["capture_a", "capture_b"], "left")
            .select("capture_a", "capture_b", "overlap_s",
                    F.coalesce("shared_macs", F.lit(0)).cast("long").alias("shared_macs")))
