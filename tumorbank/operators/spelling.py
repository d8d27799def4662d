"""Matching misspelt names with known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDEXED_CHARACTERS = 10


def deletions(name: Column, most: int, characters: int = INDEXED_CHARACTERS) -> Column:
    """What is left of the first ``characters`` of a name without any 0 to ``most`` of them.

    Two names within ``most`` edits of each other have one of these in common, so it can serve as a join key. Its number
    doesn't grow with the length of a name.
    """
    def shorter(text: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        return F.when(F.length(text) > 0, cut).otherwise(F.array(text))

    last = found = F.array(F.left(name, F.lit(characters)))
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, shorter)))
        found = F.array_union(found, last)
    return found


def nearest_names(names: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """For each ``name`` that is at most ``most`` edits from one in ``known``: ``known_name``, ``distance`` and ``candidates``.

    An edit inserts, deletes or replaces one character. The nearest known name wins, of equally near ones the smallest;
    ``candidates`` counts those. Both tables have a single column ``name``, each value once.
    """
    keyed = [x.select(F.col("name").alias(alias), F.explode(deletions(F.col("name"), most)).alias("_key")) for x, alias in ((names, "name"), (known, "known_name"))]
    pairs = keyed[0].join(keyed[1], "_key").where(F.abs(F.length("name") - F.length("known_name")) <= most).select("name", "known_name").distinct()
    distance = F.levenshtein("name", "known_name", most)
    near = pairs.withColumn("distance", distance).where(F.col("distance") >= 0).groupBy("name", "distance").agg(
        F.min("known_name").alias("known_name"), F.count(F.lit(1)).alias("candidates"))
    return near.groupBy("name").agg(F.min(F.struct("distance", "known_name", "candidates")).alias("_best")).select(
        "name", "_best.known_name", "_best.distance", "_best.candidates")
