"""Check streamed expression rows against the (static) sample registry, per landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.session import scratch_path
from tumorbank.sources.tables import Tables, table_path
from tumorbank.streaming.store import land_stream, read_parquet_stream, read_store

COLUMNS = ["provider", "sample_id", "platform_id", "symbol", "source_file", "line_no"]


def registry_keys(registry: DataFrame) -> DataFrame:
    return registry.select("provider", F.trim("sample_id").alias("sample_id"), "platform_id").distinct().withColumn(
        "registered", F.lit(True))


def stream_registry_check(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream expression rows, flag each against the registry (a stream-static join), keep unregistered rows in a
    side table, and return per-file counts of registered and unregistered rows."""
    root = work_dir.rstrip("/") if work_dir else scratch_path(spark, "registry-check")
    keys = registry_keys(Tables(spark, data_dir).molecular_sample)
    stream = read_parquet_stream(spark, table_path(data_dir, "expression"), max_files_per_trigger).select(*COLUMNS)
    stream = stream.withColumn("sample_id", F.trim("sample_id"))
    flagged = stream.join(keys, ["provider", "sample_id", "platform_id"], "left").withColumn(
        "registered", F.coalesce(F.col("registered"), F.lit(False)))
    land_stream(spark, flagged, f"{root}/store", f"{root}/checkpoint",
                side_tables={"unregistered": lambda b: b.where(~F.col("registered"))})
    rows = read_store(spark, f"{root}/store")
    return rows.groupBy("source_file").agg(
        F.min("provider").alias("provider"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("registered").alias("registered"),
        F.count_if(~F.col("registered")).alias("unregistered"),
    )
