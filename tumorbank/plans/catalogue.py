"""Catalogue jobs over the clinical and model sheets: completeness, inventories, reconciliation and curation lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumorbank.functions.values import blank, is_filled, is_missing, release_key
from tumorbank.functions.vocab import data_type, model_type, model_type_label
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.catalogue import (
    catalogued_models,
    current_sheet,
    model_data_types,
    platform_types,
    registry_data_types,
)
from tumorbank.operators.rows import ROW_ID, distinct_rows, file_order, keep_first
from tumorbank.sources.tables import SHEET_KEYS, Tables

ROW_COLUMNS = {"provider", "release", "source_file", "line_no"}


def _models(t: Tables) -> DataFrame:
    return catalogued_models(current_sheet(t.pdx_model, "pdx_model"), current_sheet(t.cell_model, "cell_model"))


def _model_keys(t: Tables) -> DataFrame:
    """Distinct (provider, model_id trimmed) delivered in either model sheet, in any release."""
    pdx = t.pdx_model.select("provider", F.trim("model_id").alias("model_id"))
    cell = t.cell_model.select("provider", F.trim("model_id").alias("model_id"))
    return pdx.unionByName(cell).distinct()


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and patient_sample field: missing, available, total and completeness percent of current rows.

    One aggregation pass counts every field at once; the small per-provider result is then unpivoted.
    """
    t = Tables(spark, data_dir)
    cur = current_sheet(t.patient_sample, "patient_sample")
    fields = [c for c in t.patient_sample.columns if c not in ROW_COLUMNS]
    agg = cur.groupBy("provider").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(is_missing(c)).alias(c) for c in fields],
    )
    long = agg.unpivot(["provider", "_total"], fields, "field", "missing")
    total = F.col("_total").cast("long")
    missing = F.col("missing").cast("long")
    return long.select(
        "provider", "field", missing.alias("missing"), (total - missing).alias("available"), total.alias("total"),
        (F.lit(100.0) * (F.lit(1.0) - missing / total)).alias("completeness"),
    )


PROFILED_FIELDS = {
    "patient": ["sex", "ethnicity"],
    "patient_sample": ["tumour_type", "primary_site", "diagnosis", "grade", "stage"],
}


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased, trimmed values of descriptive fields per provider, with their row counts."""
    t = Tables(spark, data_dir)
    parts = []
    for table, cols in PROFILED_FIELDS.items():
        df = t[table].select("provider", *[F.lower(F.trim(c)).alias(f"{table}.{c}") for c in cols])
        parts.append(df.unpivot(["provider"], [F.col(f"`{table}.{c}`") for c in cols], "field", "value"))
    stacked = parts[0].unionByName(parts[1])
    return stacked.groupBy("field", "provider", "value").agg(F.count(F.lit(1)).alias("rows"))


def denormalised_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of current patients, samples and models, so orphans on every side stay visible."""
    t = Tables(spark, data_dir)
    samples = current_sheet(t.patient_sample, "patient_sample").select(
        "provider", F.trim("patient_id").alias("patient_id"), "sample_id",
        F.trim("model_id").alias("model_id"), F.lit(True).alias("_s"))
    patients = current_sheet(t.patient, "patient").select("provider", "patient_id", F.lit(True).alias("_p"))
    models = _models(t).select("provider", "model_id", F.lit(True).alias("_m"))
    j = samples.join(patients, ["provider", "patient_id"], "full").join(models, ["provider", "model_id"], "full")
    return j.select(
        "provider", "patient_id", "sample_id", "model_id",
        F.coalesce("_p", F.lit(False)).alias("has_patient"),
        F.coalesce("_s", F.lit(False)).alias("has_sample"),
        F.coalesce("_m", F.lit(False)).alias("has_model"),
    )


def reconcile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models named by samples against models delivered in the model sheets, with the side each appears on."""
    t = Tables(spark, data_dir)
    named = distinct_rows(t.patient_sample, ["provider", "model_id"]).select(
        "provider", F.trim("model_id").alias("model_id")).where(~blank(F.col("model_id")))
    left = named.groupBy("provider", "model_id").agg(F.count(F.lit(1)).alias("sample_rows"))
    right = _model_keys(t).withColumn("_m", F.lit(True))
    j = left.join(right, ["provider", "model_id"], "full")
    side = F.when(F.col("sample_rows").isNotNull() & F.col("_m").isNotNull(), F.lit("both")).when(
        F.col("sample_rows").isNotNull(), F.lit("samples_only")).otherwise(F.lit("models_only"))
    return j.select("provider", "model_id", side.alias("side"),
                    F.coalesce("sample_rows", F.lit(0)).cast("long").alias("sample_rows"))


def _typed_models(t: Tables) -> DataFrame:
    models = _models(t)
    registry = current_sheet(t.molecular_sample, "molecular_sample")
    types = model_data_types(models, registry, t.platform)
    return models.select("provider", "model_id", "model_type").join(types, ["provider", "model_id"])


def models_with_all_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models with mutation, copy-number and expression data together ('all_three'), and those with none."""
    m = _typed_models(Tables(spark, data_dir))
    has = [F.array_contains("data_types", x) for x in ("mutation", "copy number alteration", "expression")]
    status = F.when(has[0] & has[1] & has[2], F.lit("all_three")).when(~(has[0] | has[1] | has[2]), F.lit("none"))
    return m.select("provider", "model_id", status.alias("status"), "n_types").where(F.col("status").isNotNull())


def data_type_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every Venn region of models by mutation, copy-number and expression data, per model type."""
    m = _typed_models(Tables(spark, data_dir))
    flags = m.select(
        "model_type",
        F.array_contains("data_types", "mutation").alias("has_mutation"),
        F.array_contains("data_types", "copy number alteration").alias("has_cna"),
        F.array_contains("data_types", "expression").alias("has_expression"),
    ).where(F.col("has_mutation") | F.col("has_cna") | F.col("has_expression"))
    return flags.groupBy("model_type", "has_mutation", "has_cna", "has_expression").agg(
        F.count(F.lit(1)).alias("models"))


def data_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models covered by each data type, library strategy and instrument, and their share of all models."""
    t = Tables(spark, data_dir)
    registry = current_sheet(t.molecular_sample, "molecular_sample").select(
        "provider", F.trim("model_id").alias("model_id"), F.trim("platform_id").alias("platform_id"))
    plat = t.platform.select(
        "provider", F.trim("platform_id").alias("platform_id"),
        data_type(F.col("molecular_characterisation_type")).alias("data_type"),
        F.trim("library_strategy").alias("library_strategy"),
        F.trim("instrument_model").alias("instrument_model"),
    ).dropDuplicates(["provider", "platform_id"])
    reg = registry.join(bounded_broadcast(plat), ["provider", "platform_id"], "inner")
    long = reg.select(
        "provider", "model_id",
        F.explode(F.array(
            F.struct(F.lit("data_type").alias("dimension"), F.col("data_type").alias("value")),
            F.struct(F.lit("library_strategy").alias("dimension"), F.col("library_strategy").alias("value")),
            F.struct(F.lit("instrument_model").alias("dimension"), F.col("instrument_model").alias("value")),
        )).alias("d"),
    ).select("provider", "model_id", "d.dimension", "d.value").where(F.col("value").isNotNull()).distinct()
    catalogued = _model_keys(t).withColumn("_cat", F.lit(True))
    all_models = catalogued.count()
    flagged = long.join(catalogued, ["provider", "model_id"], "left")
    per = flagged.groupBy("dimension", "value").agg(
        F.count_if(F.col("_cat").isNotNull()).alias("models"),
        F.count(F.lit(1)).alias("_pairs"),
        F.count_if(F.col("_cat").isNull()).alias("_unreg"),
    )
    return per.select(
        "dimension", "value", F.col("models").cast("long").alias("models"),
        F.try_divide(F.col("models").cast("double"), F.lit(all_models).cast("double")).alias("share"),
        (F.col("_unreg") / F.col("_pairs")).alias("unregistered_share"),
    )


def provider_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, data type and platform: distinct samples and models, and how many reach a catalogued model."""
    t = Tables(spark, data_dir)
    registry = current_sheet(t.molecular_sample, "molecular_sample")
    typed = registry_data_types(registry, t.platform)
    linked = _model_keys(t).withColumn("_cat", F.lit(True))
    j = typed.join(linked, ["provider", "model_id"], "left")
    return j.groupBy("provider", "data_type", "platform_id").agg(
        F.count_distinct("sample_id").alias("samples"),
        F.count_distinct("model_id").alias("models"),
        F.count_distinct(F.when(F.col("_cat"), F.col("model_id"))).alias("linked_models"),
        F.count_distinct(F.when(F.col("_cat").isNull(), F.col("sample_id"))).alias("unlinked_samples"),
    )


def release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models by type, samples by origin and data points by kind per provider, with provider and grand totals.

    Ids are unique within a provider only, so the grand total sums the providers' totals.
    """
    t = Tables(spark, data_dir)
    models = _models(t).select("provider", F.col("model_type").alias("category"), F.col("model_id").alias("item"))
    samples = t.molecular_sample.select("provider", F.lower(F.trim("sample_origin")).alias("category"), F.trim("sample_id").alias("item"))
    count = F.count(F.lit(1)).alias("count")

    def counted(items: DataFrame, measure: str) -> DataFrame:
        """Distinct items per category, and per provider over all categories."""
        per = items.distinct().groupBy("provider", "category").agg(count)
        total = items.select("provider", "item").distinct().groupBy("provider").agg(count)
        return per.unionByName(total.withColumn("category", F.lit("total"))).withColumn("measure", F.lit(measure))

    facts = None
    for kind in ("mutation", "cna", "expression"):
        rows = t[kind].select("provider", *ROW_ID).distinct().groupBy("provider").agg(count).withColumn("category", F.lit(kind))
        facts = rows if facts is None else facts.unionByName(rows)
    facts = facts.unionByName(facts.groupBy("provider").agg(F.sum("count").alias("count")).withColumn("category", F.lit("total")))
    counts = counted(models, "models").unionByName(counted(samples, "samples")).unionByName(facts.withColumn("measure", F.lit("data_points")))
    everything = counts.where(F.col("category") == "total").groupBy("measure", "category").agg(F.sum("count").alias("count"))
    return counts.unionByName(everything.withColumn("provider", F.lit("total"))).select("measure", "provider", "category", "count")


def first_release_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest release holding each model, for the sharing sheet's submission date."""
    t = Tables(spark, data_dir)
    rows = t.pdx_model.select("provider", F.trim("model_id").alias("model_id"), "release",
                              F.lit("pdx_model").alias("sheet")).unionByName(
        t.cell_model.select("provider", F.trim("model_id").alias("model_id"), "release",
                            F.lit("cell_model").alias("sheet")))
    rk = release_key(F.col("release"))
    agg = rows.groupBy("provider", "model_id").agg(
        F.min_by("release", rk).alias("first_release"),
        F.max_by("release", rk).alias("last_release"),
        F.count_distinct("release").alias("releases"),
        F.max(F.when(F.col("sheet") == "pdx_model", 1).otherwise(0)).alias("_pdx"),
    )
    return agg.select(
        "provider", "model_id", "first_release", "last_release", F.col("releases").cast("long"),
        F.when(F.col("_pdx") == 1, F.lit("pdx_model")).otherwise(F.lit("cell_model")).alias("model_sheet"),
        F.lit("available").alias("model_availability"),
    )


def model_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passages and sample origins of each model's current registry rows."""
    t = Tables(spark, data_dir)
    reg = current_sheet(t.molecular_sample, "molecular_sample")
    agg = reg.groupBy("provider", F.trim("model_id").alias("model_id")).agg(
        F.array_sort(F.collect_set(F.when(is_filled("passage"), F.trim("passage")))).alias("passages"),
        F.array_sort(F.collect_set(F.lower(F.trim("sample_origin")))).alias("origins"),
        F.count_distinct("sample_id").alias("samples"),
    )
    return agg.select("provider", "model_id", "passages", "origins",
                      F.array_join("passages", ",").alias("passage_text"), F.col("samples").cast("long"))


_NUMERIC_PASSAGE = r"^[Pp]?(\d+)(?:\.0)?$"


def latest_passage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's registered sample at the highest numeric passage (non-numeric passages rank last)."""
    t = Tables(spark, data_dir)
    reg = current_sheet(t.molecular_sample, "molecular_sample")
    p = F.trim("passage")
    reg = reg.withColumn("passage_value", F.when(p.rlike(_NUMERIC_PASSAGE),
                                                 F.regexp_extract(p, _NUMERIC_PASSAGE, 1).try_cast("long")))
    reg = reg.withColumn("model_id", F.trim("model_id"))
    best = keep_first(reg, ["provider", "model_id"],
                      [F.col("passage_value").desc_nulls_last(), F.col("sample_id").asc(),
                       F.col("platform_id").asc()])
    return best.select("provider", "model_id", "sample_id", "platform_id", "passage", "passage_value")


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patient_sample rows whose (provider, release, sample_id) key has several rows in one release."""
    t = Tables(spark, data_dir)
    rows = distinct_rows(t.patient_sample, ["provider", "release", "sample_id", "patient_id", "model_id"])
    rows = rows.withColumn("sample_id", F.trim("sample_id"))
    w = Window.partitionBy("provider", "release", "sample_id")
    dup = rows.withColumn("copies", F.count(F.lit(1)).over(w)).where(F.col("copies") > 1)
    return dup.select("provider", "release", "sample_id", "source_file", "line_no", "patient_id", "model_id",
                      F.col("copies").cast("long"))


def new_registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry keys of the latest release that no earlier release registered."""
    t = Tables(spark, data_dir)
    reg = t.molecular_sample.select("provider", F.trim("sample_id").alias("sample_id"), "platform_id",
                                    F.trim("model_id").alias("model_id"), "release", *ROW_ID)
    reg = reg.withColumn("_rk", release_key(F.col("release")))
    latest = reg.agg(F.max("_rk").alias("m")).first()["m"]
    latest_lit = F.array(*[F.lit(x) for x in latest])
    keys = ["provider", "sample_id", "platform_id"]
    in_latest = keep_first(reg.where(F.col("_rk") == latest_lit), keys, file_order())
    earlier = reg.where(F.col("_rk") < latest_lit).select(*keys)
    return in_latest.join(earlier, keys, "left_anti").select(*keys, "model_id")


def replace_validation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's validation rows replaced wholesale by those of the latest release that mentions it."""
    t = Tables(spark, data_dir)
    cols = ["provider", "model_id", "validation_technique", "description", "passages_tested", "release"]
    rows = distinct_rows(t.model_validation, cols).withColumn("model_id", F.trim("model_id"))
    rows = rows.withColumn("_rk", release_key(F.col("release")))
    w = Window.partitionBy("provider", "model_id")
    latest = rows.withColumn("_max", F.max("_rk").over(w)).where(F.col("_rk") == F.col("_max"))
    return latest.select(*cols, "source_file", "line_no")


def publication_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """PubMed ids cited by current model rows, with the sorted models citing each."""
    t = Tables(spark, data_dir)
    pdx = current_sheet(t.pdx_model, "pdx_model").select("provider", "model_id", "publications")
    cell = current_sheet(t.cell_model, "cell_model").select("provider", "model_id", "publications")
    items = pdx.unionByName(cell).select(
        "provider", "model_id", F.explode(F.split("publications", "[;,]")).alias("item"))
    pmid = F.trim(F.regexp_replace(F.trim("item"), r"^(?i)pmid:", ""))
    ids = items.select("provider", "model_id", pmid.alias("pmid")).where(F.col("pmid").rlike(r"^\d+$"))
    agg = ids.groupBy("pmid").agg(
        F.array_sort(F.collect_set(F.concat_ws("/", "provider", "model_id"))).alias("models"),
        F.count_distinct("provider").alias("providers"),
    )
    return agg.select("pmid", "models", F.size("models").alias("n_models"), F.col("providers").cast("long"))


_BRACKETED = r"\([^)]*\)"


def str_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """STR profiles written in current cell model comments, one row per model and locus."""
    t = Tables(spark, data_dir)
    cur = current_sheet(t.cell_model, "cell_model").where(F.col("comments").contains("STR Profile:"))
    profile = F.substring_index(F.col("comments"), "STR Profile:", -1)
    items = cur.select("provider", "model_id", F.posexplode(F.split(profile, ";")).alias("pos", "item"))
    items = items.where(F.col("item").contains(":"))
    locus = F.trim(F.regexp_replace(F.substring_index("item", ":", 1), _BRACKETED, ""))
    alleles = F.trim(F.regexp_replace(F.expr("substr(item, instr(item, ':') + 1)"), _BRACKETED, ""))
    parsed = items.select("provider", "model_id", "pos", locus.alias("locus"), alleles.alias("alleles"))
    first = keep_first(parsed, ["provider", "model_id", "locus"], [F.col("pos").asc()])
    return first.select("provider", "model_id", "locus", "alleles")


def model_type_of_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current model type of every catalogued model (PDX, Organoid, Cell Line or Other)."""
    return _models(Tables(spark, data_dir)).select("provider", "model_id", "model_sheet", "model_type")


__all__ = [
    "field_completeness", "value_profile", "denormalised_catalogue", "reconcile_models", "models_with_all_data",
    "data_type_overlap", "data_type_coverage", "provider_data_inventory", "release_counts",
    "first_release_per_model", "model_passages", "latest_passage_sample", "duplicate_key_rows",
    "new_registry_keys", "replace_validation_groups", "publication_index", "str_profile_table",
    "model_type_label", "model_type", "platform_types",
]


def release_changes(spark: SparkSession, data_dir: str, sheets: Sequence[str] = ("patient", "patient_sample", "pdx_model", "cell_model")) -> DataFrame:
    """What each release changed in the clinical and model sheets: one row per key and field with its old and new value.

    A delivery is compared with the latest earlier release that holds the same key. Values are trimmed, and blank ones
    are null.
    """
    t = Tables(spark, data_dir)
    log = None
    for sheet in sheets:
        key = SHEET_KEYS[sheet][0]
        fields = [c for c in t[sheet].columns if c not in ("provider", "release", key, *ROW_ID)]
        value = lambda c: F.nullif(F.trim(F.col(c).cast("string")), F.lit(""))
        rows = t[sheet].select("provider", F.trim(key).alias("key"), "release", *ROW_ID, F.struct(*[value(c).alias(c) for c in fields]).alias("new"))
        rows = keep_first(rows.where(F.col("key") != ""), ["provider", "key", "release"], file_order())
        earlier = Window.partitionBy("provider", "key").orderBy(release_key(F.col("release")))
        rows = rows.withColumns({"old": F.lag("new").over(earlier), "previous_release": F.lag("release").over(earlier)}).where(F.col("old").isNotNull())
        pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in fields])
        changed = F.explode(F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"])))
        part = rows.select(F.lit(sheet).alias("sheet"), "provider", "key", "release", "previous_release", changed.alias("c")).select(
            "sheet", "provider", "key", "release", "previous_release", "c.*")
        log = part if log is None else log.unionByName(part)
    return log
