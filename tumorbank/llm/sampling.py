"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumorbank.operators.dims import bounded_broadcast


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of ``key`` as text falls into ``fold``; false for a null key."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def sample_rows(labelled: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each value of ``label``, those whose key hashes lowest.

    Only key and label are read, once to count labels and once to sample; callers join the texts of the sampled keys afterwards. The counts
    tell how low a hash has to be, so that however many rows a label has, only a few times ``per_label`` are put in order.
    """
    rows = labelled.select(key, label).where(F.col(key).isNotNull() & F.col(label).isNotNull())
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.xxhash64(key) / F.lit(float(1 << 64)) + 0.5
    low = rows.join(bounded_broadcast(sizes), F.col(label) == F.col("_label")).where(share * F.col("_n") <= 4 * per_label + 100)
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    return low.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label).select(key, label)
