"""Packet-log operators: validity, repeats, the coordinate encoding and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.schemas import PACKETS

KEY = ["capture_id", "packet_id"]

# The sniffer stores the bridge's decimal degrees as if they were ddmm.mmmm, so
# a stored value is the true value / 60 below 100 degrees and wrong from 100
# degrees up (122.4194 comes back as 82.4194).  Multiplying by 60 undoes the
# first half and reproduces the second by design.  Use scale 1 for packets that
# already hold true degrees.
STORED_COORDINATE_SCALE = 60


def is_valid(df: DataFrame | None = None):
    """The survey's validity rule: the packet has a time and a transmitter."""
    return F.col("ts_sec").isNotNull() & F.col("sourcemac").isNotNull()


def valid_packets(packets: DataFrame) -> DataFrame:
    """Packets with non-null ``ts_sec`` and ``sourcemac``; repeated rows stay repeated."""
    return packets.where(is_valid())


def distinct_packets(packets: DataFrame, columns: list[str] | None = None, dealt_by: list[str] | None = None) -> DataFrame:
    """One row per ``(capture_id, packet_id)``, keeping the key and ``columns`` (all when omitted).

    Rows sharing the key are whole copies, so a plain ``distinct`` over the
    projected columns removes them: a hash aggregation on keys only, combined
    on the map side, with no per-column buffers.  With ``dealt_by``, some of these
    columns, the rows are shuffled by them alone, so that grouping the result by them
    (and more) needs no second shuffle; choose columns with many values.
    """
    if columns is not None:
        packets = packets.select(*KEY, *[c for c in columns if c not in KEY])
    return (packets.repartition(*dealt_by) if dealt_by else packets).distinct()


def rescale_coordinates(packets: DataFrame, scale: float = STORED_COORDINATE_SCALE) -> DataFrame:
    """Multiply ``lat`` and ``lon`` by ``scale`` (null stays null, 0.0 stays 0.0)."""
    if scale == 1:
        return packets
    return packets.withColumns({"lat": F.col("lat") * F.lit(scale), "lon": F.col("lon") * F.lit(scale)})


def clean_packets(packets: DataFrame, scale: float = STORED_COORDINATE_SCALE) -> DataFrame:
    """Valid packets with coordinates turned back into degrees."""
    return rescale_coordinates(valid_packets(packets), scale).select(PACKETS.fieldNames())


def require_packets(packets: DataFrame) -> None:
    """Fail when no packet has both a time and a transmitter (the export writes nothing then)."""
    if valid_packets(packets).isEmpty():
        raise ValueError("no packet with a time and a transmitter: nothing to export")


def packet_quarantine(packets: DataFrame) -> DataFrame:
    """Distinct packets the survey ignores, with the null key columns named in ``reason``."""
    reason = F.concat_ws(",",
                         F.when(F.col("ts_sec").isNull(), F.lit("ts_sec")),
                         F.when(F.col("sourcemac").isNull(), F.lit("sourcemac")))
    return (packets.where(~is_valid())
            .select("capture_id", "packet_id", reason.alias("reason"))
            .distinct())
