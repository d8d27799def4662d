"""Row selection operators: distinct deliveries, current rows per key, first rows in file order, duplicates.

Every delivered row carries ``source_file`` and ``line_no``; rows equal on both are copies of one landed line,
so that pair identifies a row. File order is ``(source_file, line_no)``. Releases order by their numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumorbank.functions.values import release_key

ROW_ID = ["source_file", "line_no"]


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per landed line: copies of a ``(source_file, line_no)`` collapse to one.

    Copies of a line are alike, so comparing whole rows gives the same result as comparing their place, and Spark
    hashes them without a sort. Projecting first keeps the shuffle narrow.
    """
    if cols is not None:
        keep = list(dict.fromkeys(list(cols) + ROW_ID))
        df = df.select(*keep)
    return df.distinct()


def count_lines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``rows``: how many landed lines each key has, copies of a line once, as :func:`distinct_rows` tells them apart.

    Lines are marked as the bits of numbers, 64 neighbouring lines of a file in each. The lines of a sample mostly follow each
    other, so that much fewer rows are moved and held in memory than there are lines; scattered ones only take more room.
    """
    line = F.expr("shiftleft(1L, cast(line_no & 63 as int))")
    marked = df.groupBy(*keys, "source_file", F.expr("shiftright(line_no, 6)").alias("_block")).agg(F.bit_or(line).alias("_lines"))
    # Without a line number, rows that are equal count as one.
    return marked.groupBy(*keys).agg(F.sum(F.coalesce(F.bit_count("_lines"), F.lit(1))).alias("rows"))


def file_order() -> list[Column]:
    return [F.col("source_file").asc(), F.col("line_no").asc()]


def newest_first() -> list[Column]:
    """Latest release first, then file order."""
    return [release_key(F.col("release")).desc()] + file_order()


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """First row per key under ``order``.

    ``row_number() == 1`` lets Spark insert a partial window group limit before the shuffle, so each map task
    forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_rows(df: DataFrame, keys: Sequence[str], trim_keys: bool = True) -> DataFrame:
    """The current row of each key: latest release, then first in file order.

    Key columns are trimmed in place (ids arrive with stray spaces) and must include ``provider``.
    """
    if trim_keys:
        for k in keys:
            if k != "provider":
                df = df.withColumn(k, F.trim(F.col(k)))
    return keep_first(df, list(keys), newest_first())

