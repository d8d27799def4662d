"""Merging provider updates into the catalogue: unseen models with their rows, stacked sample listings with
assembly checks, paper supplements that update or extend samples, data-sheet records, and portal enrichments.

Each is a composition of keyed joins and set operations over whole sheets (``operators.frames``), so an update
of any size is merged with a few shuffles on the sheet keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumorbank.functions.values import is_filled, is_missing
from tumorbank.operators.frames import append_new_groups, check_rows, collect_values, new_keys, unpivot_markers
from tumorbank.operators.rows import keep_first

MODEL_SHEETS = ("pdx_model", "cell_model")
BY_MODEL = ("patient_sample", "sharing", "model_validation", "molecular_sample")


def _model_ids(sheets: Mapping[str, DataFrame]) -> DataFrame:
    parts = [sheets[s].select("provider", F.trim("model_id").alias("model_id")) for s in MODEL_SHEETS if s in sheets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def add_unseen_models(current: Mapping[str, DataFrame], update: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The catalogue sheets extended by the models an update delivers for the first time.

    A model is unseen when no model sheet of the catalogue names it for its provider. Its model rows and the
    sample, sharing, validation and registry rows naming it are appended, and so are the patients of its samples
    not yet catalogued. ``passages`` lists, per unseen model, the passages its registry rows name.
    """
    unseen = new_keys(_model_ids(update), _model_ids(current), ["provider", "model_id"])
    out: dict[str, DataFrame] = {}
    for sheet in (*MODEL_SHEETS, *BY_MODEL):
        if sheet not in update:
            continue
        rows = update[sheet].withColumn("_m", F.trim("model_id")).join(
            unseen.withColumnRenamed("model_id", "_m"), ["provider", "_m"], "left_semi").drop("_m")
        out[sheet] = current[sheet].unionByName(rows, allowMissingColumns=True) if sheet in current else rows
    if "patient" in update and "patient_sample" in update:
        samples = update["patient_sample"].withColumn("_m", F.trim("model_id")).join(
            unseen.withColumnRenamed("model_id", "_m"), ["provider", "_m"], "left_semi")
        pats = update["patient"].join(samples.select("provider", "patient_id").distinct(),
                                      ["provider", "patient_id"], "left_semi")
        out["patient"] = append_new_groups(current["patient"], pats, ["provider", "patient_id"]) \
            if "patient" in current else pats
    if "molecular_sample" in update:
        reg = update["molecular_sample"].withColumn("model_id", F.trim("model_id")).join(
            unseen, ["provider", "model_id"], "left_semi")
        out["passages"] = collect_values(reg, ["provider", "model_id"], ["passage"], mode="joined", sep=",")
    return out


def stack_listings(listings: Sequence[DataFrame], assembly: str = "GRCh38",
                   column: str = "genome_assembly") -> tuple[DataFrame, DataFrame]:
    """Sample listings stacked by column name: (rows without the assembly column, rows whose assembly is not
    ``assembly`` with the failed check)."""
    stacked = listings[0]
    for df in listings[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    bad = check_rows(stacked, {f"assembly_is_{assembly}": F.col(column) == F.lit(assembly)})
    return stacked.drop(column), bad


def with_strand(mutations: DataFrame, strand: str = "+") -> DataFrame:
    """Mutation rows with a ``strand`` column, the given one where none is delivered."""
    if "strand" in mutations.columns:
        return mutations.withColumn("strand", F.when(is_filled("strand"), F.col("strand")).otherwise(F.lit(strand)))
    return mutations.withColumn("strand", F.lit(strand))


def msi_status(text: str | Column) -> Column:
    """``MSI-H``, ``MSI-L`` or ``MSS`` named in free text (case ignored), else null."""
    t = F.upper(F.col(text) if isinstance(text, str) else text)
    found = F.regexp_extract(t, r"\b(MSI-?H|MSI-?L|MSS)\b", 1)
    return F.when(found != "", F.regexp_replace(found, r"^MSI-?", "MSI-"))


def apply_supplement(samples: DataFrame, supplement: DataFrame, keys: Sequence[str], cols: Sequence[str],
                     text: str | None = None) -> DataFrame:
    """Catalogued samples updated from a paper's supplementary table, and the table's other samples appended.

    Rows sharing ``keys`` with the catalogue get ``cols`` from the supplement where it has a value; the rest
    are new samples. With ``text``, the MSI status named in that column is added as ``msi_status``.
    """
    sup = supplement
    if text is not None:
        sup = sup.withColumn("msi_status", msi_status(text))
    present = [c for c in cols if c in sup.columns]
    s = sup.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in present]).dropDuplicates(list(keys))
    updated = samples.join(s, list(keys), "left")
    for c in present:
        src = F.col(f"_s_{c}")
        base = F.col(c) if c in samples.columns else F.lit(None).cast("string")
        updated = updated.withColumn(c, F.when(is_filled(src), src).otherwise(base))
    updated = updated.drop(*[f"_s_{c}" for c in present])
    fresh = new_keys(sup, samples, keys)
    return updated.unionByName(fresh, allowMissingColumns=True)


def records_to_models(records: DataFrame, fields: Mapping[str, str], key: str = "model_id") -> DataFrame:
    """Data-sheet records (doc_id, label, value) as one row per model: each wanted label (``fields``: label →
    column) becomes a column, the first document naming a model wins."""
    wanted = records.where(F.col("label").isin(*fields)).replace(dict(fields), subset=["label"])
    cols = sorted(set(fields.values()))
    wide = wanted.groupBy("doc_id").pivot("label", cols).agg(F.first("value", ignorenulls=True))
    return keep_first(wide.where(is_filled(key)), [key], [F.col("doc_id").asc()])


def enrich_from_portal(markers: DataFrame, marker_columns: Mapping[str, str], treatments: DataFrame,
                       catalogue_treatments: DataFrame, patients: DataFrame, portal_patients: DataFrame,
                       patch: Sequence[str] = ("sex", "history", "ethnicity")) -> dict[str, DataFrame]:
    """Catalogue additions from a portal export.

    ``markers`` (provider, model_id, kind, marker columns) gives biomarker rows for the patient (``kind``
    ``patient``, sample ``<model>_p``) and xenograft (``<model>_x``) samples; ``treatments`` of patients the
    catalogue has no treatment for are added; missing ``patch`` fields of catalogued patients are filled from
    the portal's patients matched by (provider, patient_id).
    """
    suffix = F.when(F.lower(F.col("kind")) == "patient", F.lit("_p")).otherwise(F.lit("_x"))
    m = markers.withColumn("sample_id", F.concat(F.trim("model_id"), suffix))
    biomarkers = unpivot_markers(m, ["provider", "sample_id"], marker_columns)
    have = catalogue_treatments.select("provider", "patient_id").distinct()
    new_treatments = treatments.join(have, ["provider", "patient_id"], "left_anti")
    src = portal_patients.select("provider", "patient_id", *[F.col(c).alias(f"_p_{c}") for c in patch])
    src = src.dropDuplicates(["provider", "patient_id"])
    patched = patients.join(src, ["provider", "patient_id"], "left")
    for c in patch:
        p = F.col(f"_p_{c}")
        patched = patched.withColumn(c, F.when(is_missing(F.col(c)) & is_filled(p), p).otherwise(F.col(c)))
    patched = patched.drop(*[f"_p_{c}" for c in patch])
    return {"biomarker": biomarkers, "patient_treatment": new_treatments, "patient": patched}
