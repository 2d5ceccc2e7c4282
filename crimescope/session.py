"""Session settings and the shared folders that jobs write to.

Jobs never invent machine-local paths.  Tables go under the output root, which is the
``spark.crimescope.output.dir`` setting when present and Spark's warehouse folder otherwise.
Lineage is cut with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; a folder is chosen only when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.crimescope.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "crimescope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as the session zone."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables, exports and published results of the jobs."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set under the output root only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the checkpoint root for one run of a streaming or staged job."""
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"
