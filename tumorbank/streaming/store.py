"""Exactly-once landing of streamed fact rows into a persistent store.

A landed table is read with the file stream source, which records every file it has processed in the query's
checkpoint. Rows are told apart by ``(source_file, line_no)``: a batch is compared with what the store holds of the same
source files, so a re-landed line is never stored twice and the stream keeps no state that grows with the store. A manifest beside the
store (``<store>_files``) says which batches hold a source file, so that only those are read. Each micro-batch is written to its own ``_batch=<id>``
folder with overwrite, which makes a replayed batch (after a failure between write and commit) idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tumorbank.operators.dims import bounded_broadcast

ROW_ID = ["source_file", "line_no"]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table that is a folder of landed files or a single file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A single file is read through a one-file glob rooted at its folder.
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def land_stream(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str,
                side_tables: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                key: Sequence[str] = ROW_ID) -> None:
    """Run ``stream`` until all landed files are processed, appending unseen rows to ``store``.

    ``side_tables`` maps a folder name to a function of the batch's new rows whose result is written next to the
    store, under the same batch id.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(list(key))
        if _exists(spark, store):
            # A replayed batch must not be compared with its own first attempt.
            schema = StructType([*batch.schema, StructField("_batch", LongType())])
            files = bounded_broadcast(batch.select("source_file").distinct())
            manifest = spark.read.schema("source_file string, _batch long").parquet(f"{store}_files").where(F.col("_batch") != batch_id)
            same = [number for (number,) in manifest.join(files, "source_file", "left_semi").select("_batch").distinct().collect()]
            if same:  # only those batches' folders are read
                earlier = spark.read.schema(schema).parquet(store).where(F.col("_batch").isin(*same)).select(*key)
                batch = batch.join(earlier.join(files, "source_file", "left_semi"), list(key), "left_anti")
        batch.persist()
        try:
            batch.select("source_file").distinct().write.mode("overwrite").parquet(f"{store}_files/_batch={batch_id}")
            batch.write.mode("overwrite").parquet(f"{store}/_batch={batch_id}")
            for name, fn in (side_tables or {}).items():
                fn(batch).write.mode("overwrite").parquet(f"{store}_{name}/_batch={batch_id}")
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_store(spark: SparkSession, store: str, schema_like: DataFrame | None = None) -> DataFrame:
    """The rows landed so far (empty, with ``schema_like``'s columns, before the first batch)."""
    if _exists(spark, store):
        return spark.read.parquet(store)
    if schema_like is None:
        raise FileNotFoundError(store)
    return schema_like.limit(0).withColumn("_batch", F.lit(0))
