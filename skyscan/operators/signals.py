"""Transmitter labels and per-second peak signals.

Within a capture a label depends only on the transmitter address and the
frequency, so signals are first reduced per ``(capture, second, address,
frequency)`` and labels are attached to that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyscan.functions.radio import signal_label, wifi_channel
from skyscan.operators.ordered import row_index
from skyscan.operators.packets import valid_packets
from skyscan.operators.track import POSITION, SECONDS_PER_BLOCK

LABEL_PARTS = ["capture_id", "sourcemac", "frequency"]
LABELS_PER_TILE = 1000  # columns of one table of the wide signal matrix
PARTIAL_KEY = ["capture_id", "ts_sec", "sourcemac", "frequency"]


def survey_partials(packets: DataFrame, *more: Column) -> DataFrame:
    """Valid packets reduced per capture, second, address and frequency, in one aggregation.

    Holds the strongest signal and, for each position column, the non-null
    value with the highest ``packet_id`` and that id (fixed-width buffers, so the
    aggregation is hash-based).  Both
    halves of the survey derive from this table: signals directly, positions by
    a second reduction per second.  The partial results are associative, so
    repeated rows change nothing and late rows only refine them (the same table
    is kept as streaming state).  ``more`` aggregates are added as they are.
    """
    valid = valid_packets(packets)
    seen = {c: F.when(F.col(c).isNotNull(), F.col("packet_id")) for c in POSITION}
    return valid.groupBy(*PARTIAL_KEY).agg(
        F.max("signal").alias("signal"),
        *[F.max_by(c, seen[c]).alias(f"_{c}") for c in POSITION],
        *[F.max(seen[c]).alias(f"_{c}_id") for c in POSITION], *more)


def merged_partials(partials: DataFrame) -> DataFrame:
    """One row per key from partial tables of separate packets; ``packets`` counts add up."""
    return partials.groupBy(*PARTIAL_KEY).agg(
        F.max("signal").alias("signal"), F.sum("packets").alias("packets"),
        *[F.max_by(f"_{c}", f"_{c}_id").alias(f"_{c}") for c in POSITION],
        *[F.max(f"_{c}_id").alias(f"_{c}_id") for c in POSITION])


def positions_from_partials(partials: DataFrame) -> DataFrame:
    """Per capture and second, the last non-null value of each position column (by packet id)."""
    return partials.groupBy("capture_id", "ts_sec").agg(
        *[F.max_by(f"_{c}", f"_{c}_id").alias(c) for c in POSITION])


def label_partials(partials: DataFrame, names: DataFrame) -> DataFrame:
    """Peak signals of the partial table with their labels."""
    return attach_names(partials, names).select(
        "capture_id", "ts_sec", "sourcemac", "frequency",
        signal_label("name", "sourcemac", "frequency").alias("label"), "signal")


def peak_per_transmitter(packets: DataFrame) -> DataFrame:
    """Strongest signal per capture, second, address and frequency (null when all are null)."""
    return (valid_packets(packets)
            .groupBy("capture_id", "ts_sec", "sourcemac", "frequency")
            .agg(F.max("signal").alias("signal")))


def attach_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Left lookup of ``name`` by ``(capture_id, sourcemac = devmac)``, case-sensitive."""
    n = names.select("capture_id", F.col("devmac").alias("sourcemac"), "name")
    return df.join(n, ["capture_id", "sourcemac"], "left")


def labelled_signals(packets: DataFrame, names: DataFrame) -> DataFrame:
    """Peak signals with their label: ``capture_id, ts_sec, sourcemac, frequency, label, signal``."""
    return label_partials(peak_per_transmitter(packets), names)


def peak_signal(packets: DataFrame, names: DataFrame) -> DataFrame:
    """Strongest signal per capture, second and label: the survey's long signal table."""
    return labelled_signals(packets, names).select("capture_id", "ts_sec", "label", "signal")


def label_catalog(packets: DataFrame, names: DataFrame) -> DataFrame:
    """Every label of each capture with its parts, first second and column rank."""
    return catalog_of_heard(valid_packets(packets), names)


def catalog_of_heard(heard: DataFrame, names: DataFrame) -> DataFrame:
    """The label catalog of ``heard``, any table with ``ts_sec`` and the parts of a label.

    Ranks follow the first second, ties by label in code-point order; they are
    numbered with a distributed row index, so a capture with very many labels
    is not ranked in a single task.
    """
    first = heard.groupBy(*LABEL_PARTS).agg(F.min("ts_sec").alias("first_ts"))
    named = attach_names(first, names).withColumn("name", F.coalesce("name", F.lit("NaN")))
    cat = named.select(
        "capture_id", signal_label("name", "sourcemac", "frequency").alias("label"),
        "sourcemac", "frequency", "name", wifi_channel("frequency").alias("channel"), "first_ts")
    ranked = row_index(cat, ["capture_id"], ["first_ts", "label"],
                       F.floor(F.col("first_ts") / F.lit(SECONDS_PER_BLOCK)), out="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(
        "capture_id", "label", "sourcemac", "frequency", "name", "channel", "first_ts", "rank")


def signal_matrix(peaks: DataFrame) -> DataFrame:
    """One row per capture and second with a map from each label heard to its peak signal."""
    return (peaks.groupBy("capture_id", "ts_sec")
            .agg(F.map_from_entries(F.collect_list(F.struct("label", "signal"))).alias("signals")))


def signal_tiles(peaks: DataFrame, catalog: DataFrame, width: int = LABELS_PER_TILE) -> DataFrame:
    """The signals as tables of ``width`` columns: ``capture_id, tile, ts_sec, s0, s1, ...``.

    Tile ``t`` holds the labels of ranks ``t * width + 1`` to ``(t + 1) * width`` in rank order, so the
    columns are the same for all captures however many labels they have.  A second has a row in each
    tile where it has a signal's label.
    """
    place = F.col("rank") - 1
    ranked = peaks.join(catalog.select("capture_id", "label", "rank"), ["capture_id", "label"]).select(
        "capture_id", F.floor(place / width).cast("int").alias("tile"), "ts_sec", (place % width).alias("place"), "signal")
    tiles = ranked.groupBy("capture_id", "tile", "ts_sec").pivot("place", list(range(width))).agg(F.max("signal"))
    return tiles.withColumnsRenamed({str(n): f"s{n}" for n in range(width)})


def signal_matrix_wide(peaks: DataFrame, catalog: DataFrame, capture_id: str, tile: int = 0,
                       width: int = LABELS_PER_TILE) -> DataFrame:
    """One tile of a capture as a table: ``ts_sec`` then one column per label, named by it, in rank order.

    Labels are arbitrary text (dots, backticks, case variants), so the pivot runs
    on numbers and the names are applied last with ``toDF``.  Only the names of this tile, at
    most ``width``, reach the driver.
    """
    own = catalog.where((F.col("capture_id") == capture_id) & (F.floor((F.col("rank") - 1) / width) == tile))
    labels = [row["label"] for row in own.select("rank", "label").orderBy("rank").collect()]
    signals = signal_tiles(peaks.where(F.col("capture_id") == capture_id), own, width)
    return signals.select("ts_sec", *[f"s{n}" for n in range(len(labels))]).toDF("ts_sec", *labels)
