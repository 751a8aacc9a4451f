"""Security review of the Wi-Fi networks that flights came across."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.functions.devices import MISSING_NAME, device_name, parsed_blob, text_value

TYPE_KEY, ENCRYPTION_KEY = "kismet.device.base.type", "kismet.device.base.crypt"
ACCESS_POINT, UNPROTECTED = "Wi-Fi AP", "Open"


def access_points(devices: DataFrame) -> DataFrame:
    """Access points by their last device record: ``capture_id, devmac, name, encryption``.

    ``encryption`` is ``open``, ``protected`` or ``unknown``.
    """
    crypt = text_value("device", ENCRYPTION_KEY, "_v")
    records = devices.where(F.col("devmac").isNotNull()).withColumn("_v", parsed_blob("device")).select(
        "capture_id", "devmac", "device_id", F.struct(
            device_name("device", "_v").alias("name"), text_value("device", TYPE_KEY, "_v").alias("type"),
            F.when(crypt.isNull(), "unknown").when(crypt == UNPROTECTED, "open").otherwise("protected").alias("encryption"))
        .alias("record"))
    last = records.groupBy("capture_id", "devmac").agg(F.max_by("record", "device_id").alias("record"))
    return last.where(F.col("record.type") == ACCESS_POINT).select(
        "capture_id", "devmac", "record.name", "record.encryption")


def network_security_audit(devices: DataFrame, packets: DataFrame) -> DataFrame:
    """Per flight and network name: its access points by encryption, and whether the name is suspect.

    A name that is offered both open and protected may hide an impostor;
    ``open_signal`` tells how near its open access points were.
    """
    loudest = packets.where(F.col("sourcemac").isNotNull()).groupBy(
        "capture_id", F.col("sourcemac").alias("devmac")).agg(F.max("signal").alias("signal"))
    points = access_points(devices).where(F.col("name") != MISSING_NAME).join(loudest, ["capture_id", "devmac"], "left")
    is_open, is_protected = F.col("encryption") == "open", F.col("encryption") == "protected"
    return points.groupBy("capture_id", "name").agg(
        F.count(F.lit(1)).alias("access_points"), F.count_if(is_open).alias("open_points"),
        F.count_if(is_protected).alias("protected_points"),
        (F.max(is_open) & F.max(is_protected)).alias("suspect"),
        F.max(F.when(is_open, F.col("signal"))).alias("open_signal"))
