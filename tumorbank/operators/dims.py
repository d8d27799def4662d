"""Dimension handling: broadcast only sides whose size has been checked.

Dimension tables (genes, platforms, vocabularies) do not grow with the fact tables, but nothing stops a user from
passing a large one. :func:`bounded_broadcast` counts at most ``max_rows + 1`` rows of the side (a cheap job over a
small table) and hints a broadcast only under that bound; above it the join is left to the planner, which with
adaptive execution picks a sort-merge or shuffled hash join from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, rows: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    Where ``df`` holds lists, ``rows`` are the rows that they were made from, and these count.
    """
    n = (df if rows is None else rows).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
