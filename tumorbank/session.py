"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (runtime re-planning, skew splitting, coalescing of small
# shuffle partitions) and the Spark 4 ANSI default, which the code meets with try_cast / try_divide.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "tumorbank", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs; on a cluster use the session the platform provides."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, storage that every executor can reach.

    A local session that names none gets a new temporary folder, as its one machine runs all tasks. On a cluster a
    missing setting is an error: files in a machine's own folder would be invisible to the others.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    context = spark.sparkContext
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError("Set spark.checkpoint.dir to a shared folder when the session starts; intermediate tables are written there.")
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tumorbank-"))
    return context._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared checkpoint folder for a table written to cut lineage."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

