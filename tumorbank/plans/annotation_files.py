"""Loading delivered mutation annotation files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.operators.dims import bounded_broadcast
from tumorbank.sources.files import named_cell, read_lines
from tumorbank.sources.outputs import materialize, output_root, write_parquet


def load_maf_files(spark: SparkSession, root: str, columns: Mapping[str, str], out_dir: str | None = None) -> DataFrame:
    """Load gzipped mutation annotation files into one typed table, set malformed lines aside, and report on each file.

    Lines that start with ``#`` before the header are comments. A line with more cells than the header is malformed: ``<out_dir>/malformed`` has it with
    its ``source_file``, ``line_no`` and text. All others go to ``<out_dir>/loaded``, with the cells named in ``columns`` as their types; empty cells,
    and those that don't fit their type, are null.
    """
    out = output_root(spark, out_dir, "annotation")
    # A gzipped file is read from start to end by one task, so ids within a file follow its lines without a gap.
    lines = materialize(spark, read_lines(spark, root, "*.gz").withColumn("id", F.monotonically_increasing_id()), "annotation-lines")
    heads = lines.groupBy("source_file").agg(F.min("id").alias("_first"), F.min(F.when(~F.startswith("value", F.lit("#")), F.struct("id", "value"))).alias("_head"))
    rows = lines.join(bounded_broadcast(heads), "source_file").where(F.col("id") > F.col("_head.id"))
    rows = rows.select("source_file", (F.col("id") - F.col("_first") + 1).alias("line_no"), "value", F.split("_head.value", "\t").alias("names"), F.split("value", "\t", -1).alias("cells"))
    whole = F.size("cells") <= F.size("names")
    typed = [F.nullif(named_cell(name), F.lit("")).try_cast(kind).alias(name) for name, kind in columns.items()]
    write_parquet(rows.where(whole).select(F.col("source_file").alias("_file"), F.col("line_no").alias("_line"), *typed), f"{out}/loaded")
    write_parquet(rows.where(~whole).select("source_file", "line_no", F.col("value").alias("text")), f"{out}/malformed")
    loaded = spark.read.parquet(f"{out}/loaded").groupBy(F.col("_file").alias("source_file")).agg(F.count(F.lit(1)).alias("loaded"), F.count_distinct("sample_id").alias("samples"))
    bad = spark.read.parquet(f"{out}/malformed").groupBy("source_file").agg(F.count(F.lit(1)).alias("malformed"), F.min("line_no").alias("first_malformed"))
    report = heads.select("source_file").join(loaded, "source_file", "left").join(bad, "source_file", "left")
    return report.select("source_file", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("loaded", "malformed")], "first_malformed", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"))
