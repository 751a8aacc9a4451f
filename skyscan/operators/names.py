"""Device records to one network name per address and capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.functions.devices import blob_problem, device_name, parsed_blob

KEY = ["capture_id", "device_id"]


def record_names(devices: DataFrame) -> DataFrame:
    """Each record's name (``NaN`` for unusable blobs); records without an address are dropped."""
    parsed = (devices.where(F.col("devmac").isNotNull())
              .select("capture_id", "device_id", "devmac", "device", parsed_blob("device").alias("_v")))
    return parsed.select("capture_id", "device_id", "devmac", device_name("device", "_v").alias("name"))


def device_names(devices: DataFrame) -> DataFrame:
    """One name per ``(capture_id, devmac)``: that of the record with the highest ``device_id``.

    A broken last record overwrites an earlier good name, so the ``NaN``
    fallback is applied per record before picking the last one.
    """
    return (record_names(devices)
            .groupBy("capture_id", "devmac")
            .agg(F.max_by("name", "device_id").alias("name")))


def device_name_conflicts(devices: DataFrame) -> DataFrame:
    """Addresses whose records in one capture disagree on the name, with the name that wins."""
    recs = record_names(devices).distinct()
    return (recs.groupBy("capture_id", "devmac")
            .agg(F.count_distinct("device_id").alias("records"),
                 F.count_distinct("name").alias("distinct_names"),
                 F.max_by("name", "device_id").alias("final_name"))
            .where(F.col("distinct_names") >= 2))


def device_blob_quarantine(devices: DataFrame) -> DataFrame:
    """Records whose blob is not one strict JSON object, with the fault."""
    parsed = devices.select("capture_id", "device_id", "devmac", "device", parsed_blob("device").alias("_v"))
    return (parsed.select("capture_id", "device_id", "devmac", blob_problem("device", "_v").alias("problem"))
            .where(F.col("problem").isNotNull())
            .distinct())
