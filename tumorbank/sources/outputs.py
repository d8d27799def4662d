"""Writers for the standard tables the ingestion jobs produce."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tumorbank.session import scratch_path


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def output_root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a new folder for ``name`` under the shared checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, clustered by the partition columns so each task writes few files.

    The ``rebalance`` hint clusters rows by the partition columns but lets adaptive execution split a hot value
    (a provider holding a large share of the rows) over several tasks instead of one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Used for small intermediate tables that several branches of a plan read (such as the distinct sample ids
    of a fact table): the fact table is scanned once instead of once per branch, and the lineage after this
    point is a plain Parquet scan, cheap to recompute after a lost executor.
    """
    path = scratch_path(spark, name)
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes inside of this context when it ends.

    For jobs that write their result before the end. DataFrames that read those tables can't be used after it.
    """
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
