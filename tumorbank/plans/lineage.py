"""Model lineage: each in vitro model's root ancestor and depth through parent links.

Roots are found by pointer jumping: every model holds a pointer and a hop count, and each round replaces the
pointer by the pointer's pointer (adding hop counts). A chain of length d resolves in about log2(d) rounds, each one
distributed join. Models whose pointer never reaches a root lie on, or lead into, a cycle. The state is written to
the shared checkpoint folder every round, so the plan (and the recomputation after a lost executor) stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.operators.catalogue import current_sheet
from tumorbank.session import scratch_path
from tumorbank.sources.tables import Tables


def parent_links(models: DataFrame) -> DataFrame:
    """(provider, model_id, parent) with parent null unless it names another current model of the provider."""
    m = models.select("provider", "model_id", F.trim("parent_id").alias("parent"))
    known = models.select("provider", F.col("model_id").alias("parent"), F.lit(True).alias("_known"))
    j = m.join(known, ["provider", "parent"], "left")
    valid = F.col("_known").isNotNull() & (F.col("parent") != F.col("model_id"))
    return j.select("provider", "model_id", F.when(valid, F.col("parent")).alias("parent"))


def lineage_roots(spark: SparkSession, links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root and depth of every node of a parent forest; null for nodes on or leading into a cycle."""
    state = links.select(
        "provider", "model_id",
        F.coalesce(F.col("parent"), F.col("model_id")).alias("ptr"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
        F.col("parent").isNull().alias("is_root"),
    )
    path = scratch_path(spark, "lineage")
    state.write.mode("overwrite").parquet(f"{path}/r0")
    state = spark.read.parquet(f"{path}/r0")
    roots = state.where("is_root").select("provider", F.col("model_id").alias("ptr"), F.lit(True).alias("_at_root"))
    unresolved_before = None
    for n in range(1, max_rounds + 1):
        nxt = state.alias("a").join(
            state.select("provider", F.col("model_id").alias("ptr"), F.col("ptr").alias("_ptr2"),
                         F.col("hops").alias("_hops2")),
            ["provider", "ptr"], "left")
        nxt = nxt.select("provider", "model_id",
                         F.coalesce("_ptr2", "ptr").alias("ptr"),
                         (F.col("hops") + F.coalesce("_hops2", F.lit(0))).alias("hops"), "is_root")
        nxt.write.mode("overwrite").parquet(f"{path}/r{n}")
        state = spark.read.parquet(f"{path}/r{n}")
        unresolved = state.join(roots, ["provider", "ptr"], "left_anti").count()
        if unresolved == 0 or unresolved == unresolved_before:
            break
        unresolved_before = unresolved
    done = state.join(roots, ["provider", "ptr"], "left")
    ok = F.col("_at_root").isNotNull()
    return done.select("provider", "model_id", F.when(ok, F.col("ptr")).alias("root_id"),
                       F.when(ok, F.col("hops")).cast("int").alias("depth"))


def model_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root ancestor and depth of every current in vitro model (null on a parent cycle)."""
    cur = current_sheet(Tables(spark, data_dir).cell_model, "cell_model")
    return lineage_roots(spark, parent_links(cur))
