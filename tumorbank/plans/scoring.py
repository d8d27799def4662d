"""Metadata completeness jobs: per-model scores, their history across releases and the provider reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumorbank.functions.values import release_key
from tumorbank.functions.vocab import MODEL_TYPES
from tumorbank.operators.catalogue import (
    catalogued_models,
    current_sheet,
    model_data_types as model_data_types_op,
    scoring_view,
    with_scores,
)
from tumorbank.sources.tables import METADATA_SHEETS, Tables


def metadata_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's metadata completeness and scale it to a percentage of its group's maximum.

    The score adds the weights of filled fields of the model, its first sample, that sample's patient and its
    first validation, plus the number of data types the model has. ``mcs`` is ``floor(score / max × 100)``
    with maxima 26.5 (PDX) and 31.5 (Organoid, Cell Line); models of type Other get 0.
    """
    scored = with_scores(scoring_view(Tables(spark, data_dir)))
    return scored.select("provider", "model_id", "model_type", "score", "mcs")


def model_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct data types (mutation, copy number alteration, expression, biomarker) of every catalogued model."""
    t = Tables(spark, data_dir)
    models = catalogued_models(current_sheet(t.pdx_model, "pdx_model"), current_sheet(t.cell_model, "cell_model"))
    registry = current_sheet(t.molecular_sample, "molecular_sample")
    return model_data_types_op(models, registry, t.platform)


def model_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogued model with its first sample, that sample's patient and its first validation."""
    t = Tables(spark, data_dir)
    view = scoring_view(t)
    return view.select(
        "provider", "model_id", "model_sheet",
        F.col("ps_sample_id").alias("sample_id"),
        F.col("ps_patient_id").alias("patient_id"),
        F.col("pt_sex").alias("sex"),
        F.col("pt_ethnicity").alias("ethnicity"),
        F.col("ps_diagnosis").alias("diagnosis"),
        F.col("ps_primary_site").alias("primary_site"),
        F.col("mv_validation_technique").alias("validation_technique"),
        F.col("md_passage_number").alias("passage_number"),
    )


def provider_completeness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline quality report: per provider and model type, count, mean, extremes and lower median of mcs."""
    scored = metadata_score(spark, data_dir)
    return scored.groupBy("provider", "model_type").agg(
        F.count(F.lit(1)).alias("models"),
        F.avg("mcs").alias("mcs_mean"),
        F.min("mcs").alias("mcs_min"),
        F.max("mcs").alias("mcs_max"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY mcs)").cast("long").alias("mcs_median"),
        F.count_if(F.col("mcs") == 100).alias("full_models"),
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and model type: model count, score extremes and the most common data-type combination."""
    scored = with_scores(scoring_view(Tables(spark, data_dir)))
    scored = scored.withColumn("combo", F.array_join("data_types", ","))
    keys = ["provider", "model_type"]
    combos = scored.groupBy(*keys, "combo").agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("score", "mcs") for f in (F.min, F.max)])
    return combos.groupBy(*keys).agg(
        F.sum("n").alias("models"), F.min("min_score").alias("min_score"), F.max("max_score").alias("max_score"),
        F.min("min_mcs").alias("min_mcs"), F.max("max_mcs").alias("max_mcs"),
        F.min_by(F.struct("combo", "n"), F.struct(-F.col("n"), "combo")).alias("top"),
    ).select(*keys, "models", "min_score", "max_score", "min_mcs", "max_mcs", F.col("top.combo").alias("top_data_types"), F.col("top.n").alias("top_count"))


def rank_models(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` PDX and in vitro models by mcs, then number of data types, then provider and model id."""
    scored = with_scores(scoring_view(Tables(spark, data_dir)))
    groups = F.when(F.col("model_type") == "PDX", F.lit("PDX")).when(
        F.col("model_type").isin("Organoid", "Cell Line"), F.lit("in vitro"))
    ranked = scored.withColumn("model_group", groups).where(F.col("model_group").isNotNull())
    w = Window.partitionBy("model_group").orderBy(
        F.col("mcs").desc(), F.col("n_types").desc(), F.col("provider").asc(), F.col("model_id").asc())
    ranked = ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("model_group", F.col("rank").cast("int"), "provider", "model_id", "mcs", "n_types")


def release_labels(spark: SparkSession, data_dir: str, t: Tables | None = None) -> list[str]:
    """Distinct release labels of all sheets, oldest first (a handful of short strings)."""
    t = t if t is not None else Tables(spark, data_dir)
    rel = None
    for name in METADATA_SHEETS:
        r = t[name].select("release").distinct()
        rel = r if rel is None else rel.unionByName(r)
    rows = rel.distinct().orderBy(release_key(F.col("release"))).collect()
    return [r["release"] for r in rows]


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """mcs of every model in every release, each computed on the catalogue as it stood at that release.

    Each sheet row is repeated for the releases at or after its own, and the whole scoring plan runs once with
    the release as an extra key, instead of once per release.
    """
    t = Tables(spark, data_dir)
    releases = release_labels(spark, data_dir, t)
    scored = with_scores(scoring_view(t, scope=("as_of",), releases=releases))
    return scored.select("provider", "model_id", F.col("as_of").alias("release"), "model_type", "mcs")


def missing_ethnicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and model type (zero-filled), models whose patient has no usable ethnicity."""
    from tumorbank.functions.values import is_missing

    view = scoring_view(Tables(spark, data_dir))
    per = view.groupBy("provider", "model_type").agg(
        F.count(F.lit(1)).alias("models"),
        F.count_if(is_missing("pt_ethnicity")).alias("missing_ethnicity"),
    )
    types = F.explode(F.array(*[F.lit(m) for m in MODEL_TYPES])).alias("model_type")
    grid = view.select("provider").distinct().select("provider", types)
    out = grid.join(per, ["provider", "model_type"], "left")
    models = F.coalesce(F.col("models"), F.lit(0)).cast("long")
    missing = F.coalesce(F.col("missing_ethnicity"), F.lit(0)).cast("long")
    return out.select(
        "provider", "model_type", models.alias("models"), missing.alias("missing_ethnicity"),
        F.when(models > 0, missing / models).alias("share"),
    )
