"""Mixing sources to target weights by systematic sampling.

Every source gets a target share of the corpus in proportion to its weight, but never more than ``max_repeats``
times what it holds. A document's expected copies are its source's target over its source's size; running along
a source, these expectations are summed up from one random offset, and a document is emitted once for every whole
number the sum crosses. Documents stand in order of size, so every size range is drawn at the same rate and the
words taken come close to the target even where a few long documents hold much of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumorbank.llm.columns import set_aside
from tumorbank.llm.words import WORD_PATTERN
from tumorbank.sources.tables import read_table

MAX_REPEATS = 3
SEED = 17
OFFSETS = 16
ROWS_PER_CELL = 20_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets add up to the sum of all sizes, shared by weight. A source whose share exceeds ``max_repeats``
    times its size stops there and the excess goes to the others by weight. Sources reach their limit in order of
    size over weight, so two running sums settle who does. An empty source gets 0. One row per source, so the
    ordering runs in a single small task.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_room = Window.orderBy(limit / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shared = (
        sizes.withColumn("_total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_left", F.col("_total") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("_rate", F.col("_left") / F.sum("weight").over(from_here))
        .withColumn("_full", F.col("_rate") * F.col("weight") >= limit)
        .withColumn("_rate", F.min(F.when(~F.col("_full"), F.struct(limit / F.col("weight"), "_rate"))).over(everything)["_rate"])
    )
    target = F.when(F.col("_full"), limit).otherwise(F.col("_rate") * F.col("weight"))
    return shared.withColumn("target", target).drop("_total", "_left", "_rate", "_full")


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1).cast("double"))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """One row per document with ``size``, ``source_size``, ``target`` and ``copies``, the times it enters the mix.

    ``weights`` has one row per source with a positive ``weight``; a source without one gets no words. Without
    ``weights``, sources weigh 1, 2, 3 in turn. Null texts have size 0, null sources form one source. Rows that
    repeat are documents of their own. The same rows and seed give the same copies, however rows are partitioned.

    Of ``OFFSETS`` random offsets a source uses the one whose words come nearest to its target. That is settled from
    its counts per size alone, as the copies of documents of one size add up to the whole numbers crossed between
    the first and the last of them.

    Ranks inside a source come from counts per cell (source, size, hash range) and the rank inside a cell, so no
    task holds a whole source, hot or not.
    """
    cells = 1 << max(0, (documents.count() // ROWS_PER_CELL)).bit_length()
    docs = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("_order"))
    docs = docs.withColumn("_cell", F.shiftrightunsigned("_order", 64 - cells.bit_length() + 1) if cells > 1 else F.lit(0).cast("long"))
    counts = docs.groupBy("source", "size", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("_n")).alias("source_size"))
    if weights is None:
        sizes = cycled_weights(sizes)
    else:
        given = weights.select(F.col("source").alias("_source"), "weight")
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = source_targets(sizes, max_repeats).select(F.col("source").alias("_source"), "source_size", "target")

    targets = targets.withColumn("_per_row", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))

    running = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    per_size = counts.groupBy("source", "size").agg(F.sum("_n").alias("_n"))
    per_size = per_size.withColumn("_smaller", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    per_size = per_size.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    def reached(offset: Column, rank: Column) -> Column:
        return F.floor(offset + F.col("_per_row") * rank)

    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(1 << 40)) / F.lit(float(1 << 40)) for i in range(OFFSETS)]
    words = [F.sum(F.col("size") * (reached(u, F.col("_smaller") + F.col("_n")) - reached(u, F.col("_smaller")))) for u in offsets]
    misses = F.array_min(F.array(*[F.struct(F.abs(w - F.first("target")).alias("miss"), F.lit(i).alias("i")) for i, w in enumerate(words)]))
    chosen = per_size.groupBy("source").agg(misses["i"].alias("_i"))
    chosen = chosen.select(F.col("source").alias("_source"), F.element_at(F.array(*offsets), F.col("_i") + 1).alias("_offset"))
    per_size = per_size.join(chosen, F.col("source").eqNullSafe(F.col("_source")))

    in_size = Window.partitionBy("source", "size").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(F.col("source").alias("_s"), F.col("size").alias("_z"), F.col("_cell").alias("_c"),
                            F.coalesce(F.sum("_n").over(in_size), F.lit(0)).alias("_earlier"))
    starts = earlier.join(per_size, F.col("_s").eqNullSafe(F.col("source")) & (F.col("_z") == F.col("size")))
    starts = starts.select("_s", "_z", "_c", (F.col("_smaller") + F.col("_earlier")).alias("_start"), "_offset", "_per_row",
                           "source_size", "target")

    in_cell = Window.partitionBy("source", "size", "_cell").orderBy("_order", "doc_id")
    ranked = docs.withColumn("_rank", F.row_number().over(in_cell))
    ranked = ranked.join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")) & (F.col("_cell") == F.col("_c")))
    last = F.col("_start") + F.col("_rank")
    copies = reached(F.col("_offset"), last) - reached(F.col("_offset"), last - 1)
    bounded = F.least(F.greatest(copies, F.floor("_per_row")), F.ceil("_per_row"))
    return ranked.select("doc_id", "source", "size", "source_size", "target", bounded.cast("int").alias("copies"))


def mixed_documents(documents: DataFrame, weights: DataFrame | None = None, max_repeats: int = MAX_REPEATS,
                    seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``documents``, each repeated as often as it is drawn, numbered by ``copy``.

    Rows that share a doc_id are all repeated as often as the one drawn most. All columns stay; if one is named ``copy``, the copies have
    no number.
    """
    drawn = mix_sources(documents, weights, max_repeats, seed).where(F.col("copies") > 0).select(F.col("doc_id").alias("_id"), "copies")
    drawn = drawn.groupBy("_id").agg(F.max("copies").alias("copies"))
    rows, own = set_aside(documents, ("doc_id",))
    rows = rows.join(drawn, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select(*(own if "copy" in own else own | {"copy": F.col("copy")}).values())


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies", "source")
