"""Joining each row to the record of the same owner that is nearest in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_in_time(rows: DataFrame, records: DataFrame, by: Sequence[str], date: str, label: str) -> DataFrame:
    """``rows`` with ``nearest``: ``date`` and ``label`` of the record with the same ``by`` columns that is fewest days away.

    Of equally near records the earlier wins, then the smallest label. ``nearest`` is null for rows without a date or with a null
    among ``by``, and where no record has a date. Rows are never paired with all records of their owner: each owner's dates, every one
    once, are put in order, and each asks for the last record up to it and the first from it on.
    """
    marks = records.where(F.col(date).isNotNull()).groupBy(*by, date).agg(F.min(label).alias(label))
    marks = marks.select(*by, date, F.struct(date, label).alias("_mark"))
    asked = rows.select(*by, date).where(F.col(date).isNotNull()).distinct()
    both = asked.withColumn("_mark", F.lit(None).cast(marks.schema["_mark"].dataType)).unionByName(marks)
    order = Window.partitionBy(*by).orderBy(date)
    before = F.max("_mark").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min("_mark").over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    found = both.select(*by, date, "_mark", before.alias("_before"), after.alias("_after")).where(F.col("_mark").isNull())
    later = F.datediff(F.col("_after")[date], date) < F.datediff(date, F.col("_before")[date])
    nearest = F.when(F.col("_before").isNull() | later, F.col("_after")).otherwise(F.col("_before"))
    return rows.join(found.select(*by, date, nearest.alias("nearest")), [*by, date], "left")
