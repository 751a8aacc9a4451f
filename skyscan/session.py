"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings that change results, not only speed:
# - variant parsing keeps the last of repeated JSON keys, as the device
#   name rule requires;
# - the session time zone is pinned so timestamps shown to users are UTC
#   (all date and time text is computed from epoch arithmetic anyway).
_RESULT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only affect the physical plan: adaptive execution re-plans
# joins from measured sizes (a broadcast only happens when the measured side is
# below the threshold) and splits skewed shuffle partitions.  Tables are read in
# pieces of at most 32 MB and shuffled rows in pieces of about 16 MB: a task that removes
# repeated rows or counts them holds every row of its piece, unpacked, several times
# over, and would need gigabytes for Spark's usual 128 and 64 MB.
_PLAN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 << 20),
    "spark.sql.files.maxPartitionBytes": str(32 << 20),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job of this package expects and ship the package to executors."""
    for key, value in {**_PLAN_SETTINGS, **_RESULT_SETTINGS}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``skyscan`` importable in Python workers (used by the streaming state functions).

    The package is zipped once per Spark application on the driver and added
    with ``addPyFile``, which copies it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="skyscan-pkg-"), "skyscan.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables and streaming checkpoints only below this
    folder.  On a cluster it must be set to a folder shared by all executors;
    only a local-mode session without the setting gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/skyscan/{name}-{uuid.uuid4().hex[:12]}"
