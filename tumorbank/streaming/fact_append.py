"""Incremental, exactly-once append of landed mutation files to the fact store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.session import scratch_path
from tumorbank.sources.tables import table_path
from tumorbank.streaming.store import land_stream, read_parquet_stream, read_store


def file_summary(store_rows: DataFrame) -> DataFrame:
    """Per source file: provider, distinct lines stored, first and last line, distinct symbols."""
    return store_rows.groupBy("source_file").agg(
        F.min("provider").alias("provider"),
        F.count_distinct("line_no").alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count_distinct("symbol").alias("symbols"),
    )


def append_landed_facts(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Append every not yet loaded file under ``source`` to the store under ``root``.

    The stream's checkpoint records which files were loaded; a manifest of loaded source files per batch is kept
    beside the store. Rows already stored (same source_file and line_no) are never appended again.
    """
    stream = read_parquet_stream(spark, source, max_files_per_trigger)
    land_stream(spark, stream, f"{root}/store", f"{root}/checkpoint")


def incremental_fact_append(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the mutation table into the fact store exactly once and summarise what the store holds per file.

    Running it again with the same ``work_dir`` finds no new files and leaves the store unchanged.
    """
    root = work_dir.rstrip("/") if work_dir else scratch_path(spark, "fact-store")
    append_landed_facts(spark, table_path(data_dir, "mutation"), root)
    return file_summary(read_store(spark, f"{root}/store"))
