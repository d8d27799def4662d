"""Id matching operators: decorated sample ids to registered ids, and sample ids to the model ids they start with.

Both are theta joins (substring, prefix) that a naive plan runs as a nested loop over all id pairs of a provider.
Here each raw id is expanded into its candidate substrings or prefixes, which turns the match into an equi-join
on ``(provider, candidate)``: the work grows with the number and length of ids, never with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.rows import keep_first


def substrings(text: Column, lengths: Column) -> Column:
    """The distinct substrings of ``text`` that have one of ``lengths``, an array."""
    fitting = F.filter(lengths, lambda n: (n > 0) & (n <= F.length(text)))
    return F.array_distinct(F.flatten(F.transform(fitting, lambda n: F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substr(text, i, n)))))


def match_contained_ids(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Map each distinct ``(provider, raw_id)`` to a known ``(provider, sample_id)``.

    An id equal to a known id maps to itself (``exact``); else to the longest known id it contains, ties by the
    smallest (``contained``); else to nothing (``none``). Exact matches are found by a plain equi-join, and only the
    rest are expanded, into substrings as long as some known id of the provider.
    """
    known = known.select("provider", "sample_id").distinct()
    exact = raw.join(known.withColumnRenamed("sample_id", "raw_id"), ["provider", "raw_id"], "left_semi")
    exact = exact.select("provider", "raw_id", F.col("raw_id").alias("sample_id"), F.lit("exact").alias("match"))
    rest = raw.join(exact.select("provider", "raw_id"), ["provider", "raw_id"], "left_anti")
    lengths = known.groupBy("provider").agg(F.collect_set(F.length("sample_id")).alias("_lengths"))
    cand = rest.join(bounded_broadcast(lengths), "provider").select("provider", "raw_id", F.explode(substrings(F.col("raw_id"), F.col("_lengths"))).alias("sample_id"))
    hits = cand.join(known, ["provider", "sample_id"], "inner")
    best = keep_first(hits, ["provider", "raw_id"], [F.length("sample_id").desc(), F.col("sample_id").asc()])
    contained = best.select("provider", "raw_id", "sample_id", F.lit("contained").alias("match"))
    unmatched = rest.join(contained.select("provider", "raw_id"), ["provider", "raw_id"], "left_anti").select(
        "provider", "raw_id", F.lit(None).cast("string").alias("sample_id"), F.lit("none").alias("match"))
    return exact.unionByName(contained).unionByName(unmatched)


def match_model_prefix(samples: DataFrame, models: DataFrame) -> DataFrame:
    """For each ``(provider, sample_id)``, the longest model id such that the sample id starts with it followed
    by ``_``, ``-`` or ``.``; null when none. ``models`` holds (provider, model_id, model_sheet)."""
    positions = F.expr(
        "filter(sequence(2, greatest(length(sample_id), 2)), "
        "i -> substr(sample_id, i, 1) IN ('_', '-', '.'))"
    )
    cand = samples.select("provider", "sample_id", F.explode(positions).alias("_i"))
    cand = cand.select("provider", "sample_id", F.expr("substr(sample_id, 1, _i - 1)").alias("model_id"))
    hits = cand.join(models, ["provider", "model_id"], "inner")
    best = keep_first(hits, ["provider", "sample_id"], [F.length("model_id").desc(), F.col("model_sheet").desc()])
    return samples.join(best.select("provider", "sample_id", "model_id", "model_sheet"),
                        ["provider", "sample_id"], "left")
