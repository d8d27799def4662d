"""Per-gene mutation counts maintained as mutation files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.session import scratch_path
from tumorbank.sources.tables import table_path
from tumorbank.streaming.store import land_stream, read_parquet_stream, read_store

COLUMNS = ["provider", "symbol", "sample_id", "allele_frequency", "source_file", "line_no"]


def gene_counts(store_rows: DataFrame) -> DataFrame:
    """Variant rows, mutated samples and largest allele frequency per provider and symbol."""
    rows = store_rows.select("provider", F.upper(F.trim("symbol")).alias("symbol"),
                             F.trim("sample_id").alias("sample_id"), "allele_frequency").where(
        F.col("symbol").isNotNull())
    return rows.groupBy("provider", "symbol").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct("sample_id").alias("samples"),
        F.max("allele_frequency").alias("max_allele_frequency"),
    )


def stream_gene_mutation_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the mutation table into a deduplicated store and return the per-gene counts over it.

    Restarting with the same ``work_dir`` resumes from the checkpoint: processed files are skipped and rows
    already landed are not counted again.
    """
    root = work_dir.rstrip("/") if work_dir else scratch_path(spark, "gene-counts")
    stream = read_parquet_stream(spark, table_path(data_dir, "mutation"), max_files_per_trigger).select(*COLUMNS)
    land_stream(spark, stream, f"{root}/store", f"{root}/checkpoint")
    return gene_counts(read_store(spark, f"{root}/store"))
