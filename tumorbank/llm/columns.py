"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(table: DataFrame, used: Collection[str]) -> tuple[DataFrame, dict[str, Column]]:
    """``table`` with all columns but the ``used`` ones renamed, so that no other name can clash with theirs, and each column under its old name."""
    names = {name: name if name in used else f"_own_{i}" for i, name in enumerate(table.columns)}
    return table.toDF(*names.values()), {name: F.col(held).alias(name) for name, held in names.items()}
