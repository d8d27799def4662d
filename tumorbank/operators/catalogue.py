"""Catalogue operators: current sheets, the per-model view, data types and the metadata completeness score.

All operators take an optional ``scope``: extra key columns (such as ``as_of`` for release history) that are
carried through every key, so the same plan computes one catalogue or many snapshots at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumorbank.functions.values import filled_weight_sum, release_key
from tumorbank.functions.vocab import PDX, data_type, model_type, model_type_label
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.rows import current_rows, file_order, keep_first
from tumorbank.sources.tables import SHEET_KEYS, Tables


def current_sheet(df: DataFrame, sheet: str, scope: Sequence[str] = ()) -> DataFrame:
    """Current rows of a sheet: one per (provider, scope, key), key parts trimmed."""
    return current_rows(df, ["provider", *scope, *SHEET_KEYS[sheet]])


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def release_key_literal(label: str) -> str:
    """SQL literal of :func:`release_key` for a known label (the same parsing, done once on the driver)."""
    text = label.strip()
    if text[:1] in ("v", "V"):
        text = text[1:]
    parts = []
    for p in text.split("."):
        try:
            parts.append(str(int(p.strip())) if p.strip().lstrip("+-").isdigit() else "-1")
        except ValueError:
            parts.append("-1")
    return "array(" + ", ".join(parts) + ")"


def current_as_of(df: DataFrame, sheet: str, releases: Sequence[str]) -> DataFrame:
    """Current rows of a sheet as the catalogue stood at each release, as column ``as_of``: per key and
    release the latest delivery at or before it, first in file order. Key parts are trimmed.

    Each key's deliveries are ordered once: the first row of every delivered release is kept and given the
    next release that delivers the key, and is then repeated only for the releases it stays current for. The
    sort sees every delivered row once, not once per later release.
    """
    keys = ["provider", *SHEET_KEYS[sheet]]
    d = df
    for k in SHEET_KEYS[sheet]:
        d = d.withColumn(k, F.trim(F.col(k)))
    d = d.withColumn("_rk", release_key(F.col("release")))
    w = Window.partitionBy(*keys).orderBy(F.col("_rk"), *file_order())
    d = d.withColumn("_prev", F.lag("_rk").over(w)).where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_rk")))
    d = d.withColumn("_next", F.lead("_rk").over(Window.partitionBy(*keys).orderBy("_rk")))
    labels = F.expr("array(" + ", ".join(
        f"named_struct('label', {_sql_text(r)}, 'k', {release_key_literal(r)})" for r in releases) + ")")
    valid = F.filter(labels, lambda r: (r["k"] >= F.col("_rk")) & (F.col("_next").isNull() | (r["k"] < F.col("_next"))))
    out = d.select("*", F.explode(valid).alias("_as_of"))
    return out.withColumn("as_of", F.col("_as_of.label")).drop("_rk", "_prev", "_next", "_as_of")


def catalogued_models(pdx_cur: DataFrame, cell_cur: DataFrame, scope: Sequence[str] = (),
                      pdx_cols: Sequence[str] = (), cell_cols: Sequence[str] = ()) -> DataFrame:
    """One row per catalogued model (provider, scope, model_id) with its sheet, type and chosen columns.

    Model columns are prefixed ``md_``. A model delivered in both sheets is taken from ``pdx_model``.
    """
    keys = ["provider", *scope, "model_id"]
    pdx = pdx_cur.select(
        *keys,
        F.lit("pdx_model").alias("model_sheet"),
        F.lit(PDX).alias("model_type"),
        *[F.col(c).alias(f"md_{c}") for c in pdx_cols],
    )
    cell = cell_cur.select(
        *keys,
        F.lit("cell_model").alias("model_sheet"),
        model_type(model_type_label(F.col("type"))).alias("model_type"),
        *[F.col(c).alias(f"md_{c}") for c in cell_cols],
    )
    both = pdx.unionByName(cell, allowMissingColumns=True)
    return keep_first(both, keys, [F.col("model_sheet").desc()])


def first_sample_per_model(samples_cur: DataFrame, scope: Sequence[str] = (),
                           cols: Sequence[str] = ()) -> DataFrame:
    """First current patient_sample row (file order) naming each model; columns prefixed ``ps_``."""
    s = samples_cur.where(F.col("model_id").isNotNull()).withColumn("model_id", F.trim("model_id"))
    s = s.where(F.col("model_id") != "")
    first = keep_first(s, ["provider", *scope, "model_id"], file_order())
    return first.select(
        "provider", *scope, "model_id",
        F.col("sample_id").alias("ps_sample_id"),
        F.trim("patient_id").alias("ps_patient_id"),
        *[F.col(c).alias(f"ps_{c}") for c in cols],
    )


def first_validation_per_model(val_cur: DataFrame, scope: Sequence[str] = (),
                               cols: Sequence[str] = ()) -> DataFrame:
    """First current model_validation row (file order) of each model; columns prefixed ``mv_``."""
    first = keep_first(val_cur, ["provider", *scope, "model_id"], file_order())
    return first.select("provider", *scope, "model_id", *[F.col(c).alias(f"mv_{c}") for c in cols])


def platform_types(platform: DataFrame) -> DataFrame:
    """(provider, platform_id, data_type) for platforms of the four catalogue data types, size-checked broadcast."""
    p = platform.select(
        "provider",
        F.trim("platform_id").alias("platform_id"),
        data_type(F.col("molecular_characterisation_type")).alias("data_type"),
    ).where(F.col("data_type").isNotNull()).distinct()
    return bounded_broadcast(p)


def registry_data_types(registry_cur: DataFrame, platform: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Current registry rows with their platform's catalogue data type; rows of other or unknown types drop."""
    r = registry_cur.select(
        "provider", *scope,
        F.trim("model_id").alias("model_id"),
        "sample_id", "platform_id",
    )
    return r.join(platform_types(platform), ["provider", "platform_id"], "inner")


def model_data_types(models: DataFrame, registry_cur: DataFrame, platform: DataFrame,
                     scope: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct data types and their number for every catalogued model (empty list when none)."""
    keys = ["provider", *scope, "model_id"]
    typed = registry_data_types(registry_cur, platform, scope)
    per_model = typed.groupBy(*keys).agg(F.array_sort(F.collect_set("data_type")).alias("data_types"))
    out = models.select(*keys).join(per_model, keys, "left")
    dt = F.coalesce(F.col("data_types"), F.array().cast("array<string>"))
    return out.select(*keys, dt.alias("data_types"), F.size(dt).alias("n_types"))


# Fields counted by the completeness score, by where they come from, with their weights.
COMMON_WEIGHTS = {
    ("pt", "sex"): 1.0, ("ps", "sample_id"): 1.0, ("ps", "age_in_years_at_collection"): 1.0,
    ("ps", "diagnosis"): 1.0, ("ps", "tumour_type"): 1.0, ("ps", "primary_site"): 1.0,
    ("mv", "validation_technique"): 1.0, ("mv", "description"): 1.0,
    ("pt", "ethnicity"): 0.5, ("ps", "collection_site"): 0.5, ("ps", "stage"): 0.5, ("ps", "grade"): 0.5,
    ("ps", "treated_at_collection"): 0.5, ("ps", "treated_prior_to_collection"): 0.5,
}
PDX_WEIGHTS = {
    ("md", "host_strain_name"): 1.0, ("md", "host_strain_nomenclature"): 1.0, ("md", "engraftment_site"): 1.0,
    ("md", "engraftment_type"): 1.0, ("md", "sample_type"): 1.0, ("md", "passage_number"): 1.0,
    ("mv", "passages_tested"): 1.0, ("mv", "validation_host_strain_nomenclature"): 1.0,
    ("md", "sample_state"): 0.5,
}
IN_VITRO_WEIGHTS = {
    ("md", "model_name"): 1.0, ("md", "growth_properties"): 1.0, ("md", "growth_media"): 1.0,
    ("md", "media_id"): 1.0, ("md", "plate_coating"): 1.0, ("md", "other_plate_coating"): 1.0,
    ("md", "passage_number"): 1.0, ("md", "contaminated"): 1.0, ("mv", "morphological_features"): 1.0,
    ("mv", "tumour_status"): 1.0, ("mv", "model_purity"): 1.0,
    ("md", "model_name_aliases"): 0.5, ("md", "contamination_details"): 0.5, ("md", "supplements"): 0.5,
    ("md", "drug"): 0.5, ("md", "drug_concentration"): 0.5,
}
# Largest score of each group: its weights plus the seven data types the score was designed for.
MAX_DATA_TYPES = 7
PDX_MAX_SCORE = sum(COMMON_WEIGHTS.values()) + sum(PDX_WEIGHTS.values()) + MAX_DATA_TYPES  # 26.5
IN_VITRO_MAX_SCORE = sum(COMMON_WEIGHTS.values()) + sum(IN_VITRO_WEIGHTS.values()) + MAX_DATA_TYPES  # 31.5


def _fields(source: str, *weights: dict) -> list[str]:
    names: list[str] = []
    for w in weights:
        names += [f for (s, f) in w if s == source and f not in names]
    return names


def _weighted(weights: dict) -> Column:
    return filled_weight_sum({f"{s}_{f}": w for (s, f), w in weights.items()})


def scoring_view(t: Tables, scope: Sequence[str] = (), releases: Sequence[str] | None = None) -> DataFrame:
    """Per-model view with every field the score weighs and the model's data types.

    With ``releases``, every sheet is expanded to the snapshots ``as_of`` each release and ``scope`` must be
    ``("as_of",)``.
    """
    def current(name: str) -> DataFrame:
        return current_as_of(t[name], name, releases) if releases is not None else current_sheet(t[name], name)

    all_w = (COMMON_WEIGHTS, PDX_WEIGHTS, IN_VITRO_WEIGHTS)
    pdx_cur = current("pdx_model")
    cell_cur = current("cell_model")
    models = catalogued_models(
        pdx_cur, cell_cur, scope,
        pdx_cols=_fields("md", COMMON_WEIGHTS, PDX_WEIGHTS),
        cell_cols=_fields("md", COMMON_WEIGHTS, IN_VITRO_WEIGHTS),
    )
    sample_cols = [f for f in _fields("ps", *all_w) if f != "sample_id"]
    samples = first_sample_per_model(current("patient_sample"), scope, sample_cols)
    patients = current("patient").select(
        "provider", *scope, F.col("patient_id").alias("ps_patient_id"),
        *[F.col(f).alias(f"pt_{f}") for f in _fields("pt", *all_w)],
    )
    validations = first_validation_per_model(
        current("model_validation"), scope, _fields("mv", *all_w))
    registry = current("molecular_sample")
    keys = ["provider", *scope, "model_id"]
    # Data types per model straight from the registry; joining them to the view (instead of to a second copy of
    # the model set) keeps the model sheets to one scan and one shuffle each.
    typed = registry_data_types(registry, t.platform, scope)
    per_model = typed.groupBy(*keys).agg(F.array_sort(F.collect_set("data_type")).alias("data_types"))
    view = (
        models.join(samples, keys, "left")
        .join(patients, ["provider", *scope, "ps_patient_id"], "left")
        .join(validations, keys, "left")
        .join(per_model, keys, "left")
    )
    dt = F.coalesce(F.col("data_types"), F.array().cast("array<string>"))
    return view.withColumn("data_types", dt).withColumn("n_types", F.size(dt))


def with_scores(view: DataFrame) -> DataFrame:
    """Adds ``score`` (weighted filled fields plus number of data types) and ``mcs`` (percent of the maximum)."""
    common = _weighted(COMMON_WEIGHTS)
    pdx = _weighted(PDX_WEIGHTS)
    in_vitro = _weighted({k: w for k, w in IN_VITRO_WEIGHTS.items()})
    is_pdx = F.col("model_sheet") == "pdx_model"
    score = common + F.when(is_pdx, pdx).otherwise(in_vitro) + F.col("n_types").cast("double")
    scored = view.withColumn("score", score)
    mcs = (
        F.when(F.col("model_type") == PDX, F.floor(F.col("score") / F.lit(PDX_MAX_SCORE) * 100))
        .when(F.col("model_type").isin("Organoid", "Cell Line"),
              F.floor(F.col("score") / F.lit(IN_VITRO_MAX_SCORE) * 100))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return scored.withColumn("mcs", mcs)
