"""Corpus maintenance jobs: rewriting model ids across every sheet, and splitting a consortium's submission into
one corpus per member centre.

Both take their mapping as a DataFrame (an id map, a model-to-member map) and apply it with equi-joins on
``(provider, id)``, so the work grows with the sheets and the map, never with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.functions.values import blank
from tumorbank.operators.rows import keep_first
from tumorbank.sources.outputs import output_root, write_parquet
from tumorbank.sources.tables import Tables

# Sheets that name a model in their ``model_id`` column.
MODEL_SHEETS = ("patient_sample", "pdx_model", "cell_model", "model_validation", "molecular_sample")


def rewrite_sample_prefixes(registry: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace, in ``sample_id``, a leading mapped model id followed by ``_`` by its new id.

    Each trimmed sample id is expanded into its prefixes ending before a ``_``; the longest prefix that the map
    holds for the row's provider wins. The expansion turns a prefix test against every mapped id into one
    equi-join on ``(provider, prefix)``.
    """
    sid = F.trim(F.col("sample_id"))
    keys = registry.select("provider", sid.alias("_sid")).distinct()
    cut = F.expr("filter(sequence(2, greatest(length(_sid), 2)), i -> substr(_sid, i, 1) = '_')")
    cand = keys.select("provider", "_sid", F.explode(cut).alias("_i"))
    cand = cand.select("provider", "_sid", F.expr("substr(_sid, 1, _i - 1)").alias("old_id"), "_i")
    hits = cand.join(id_map, ["provider", "old_id"], "inner")
    best = keep_first(hits, ["provider", "_sid"], [F.col("_i").desc()])
    best = best.select("provider", "_sid",
                       F.concat(F.col("new_id"), F.expr("substr(_sid, _i)")).alias("_new_sid"))
    out = registry.withColumn("_sid", sid).join(best, ["provider", "_sid"], "left")
    return out.withColumn("sample_id", F.coalesce(F.col("_new_sid"), F.col("sample_id"))).drop("_sid", "_new_sid")


def rekey_sheet(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """The sheet with every ``model_id`` equal (trimmed) to a mapped id of its provider replaced by the new id,
    plus ``_old_id`` (the trimmed original) and ``_new_id`` (null when unmapped) for reporting."""
    m = id_map.select("provider", F.col("old_id").alias("_old_id"), F.col("new_id").alias("_new_id"))
    out = df.withColumn("_old_id", F.trim(F.col("model_id"))).join(m, ["provider", "_old_id"], "left")
    return out.withColumn("model_id", F.coalesce(F.col("_new_id"), F.col("model_id")))


def normalise_id_map(id_map: DataFrame) -> DataFrame:
    """(provider, old_id, new_id) with ids trimmed, blank old ids dropped and one row per (provider, old_id)."""
    m = id_map.select("provider", F.trim("old_id").alias("old_id"), F.trim("new_id").alias("new_id"))
    m = m.where(~blank(F.col("old_id")))
    return keep_first(m, ["provider", "old_id"], [F.col("new_id").asc()])


def rekey_model_ids(spark: SparkSession, data_dir: str, id_map: DataFrame, out_dir: str | None = None,
                    sheets: Sequence[str] = MODEL_SHEETS) -> DataFrame:
    """Rewrite model ids across every sheet through ``id_map`` (provider, old_id, new_id) and list the ids.

    Each sheet is written to ``<out>/<sheet>`` with its ``model_id`` rewritten; the registry's sample ids that
    start with a mapped id followed by ``_`` get the new prefix. Ids compare case-sensitively, after trimming.

    Returns one row per sheet, provider and distinct original id that the map rewrote (``rewritten``) or that
    names no model of the provider's ``pdx_model`` or ``cell_model`` sheet (``unknown``, new_id null), with the
    number of rows of that sheet carrying it.
    """
    root = output_root(spark, out_dir, "rekeyed")
    t = Tables(spark, data_dir)
    m = normalise_id_map(id_map)
    known = (t.pdx_model.select("provider", F.trim("model_id").alias("_old_id"))
             .unionByName(t.cell_model.select("provider", F.trim("model_id").alias("_old_id")))
             .distinct().withColumn("_known", F.lit(True)))
    reports = []
    for sheet in sheets:
        rows = rekey_sheet(t[sheet], m)
        written = rows.drop("_old_id", "_new_id")
        if sheet == "molecular_sample":
            written = rewrite_sample_prefixes(written, m)
        write_parquet(written, f"{root}/{sheet}")
        per_id = rows.where(~blank(F.col("_old_id"))).groupBy("provider", "_old_id").agg(
            F.first("_new_id", ignorenulls=True).alias("new_id"), F.count(F.lit(1)).alias("rows"))
        per_id = per_id.join(known, ["provider", "_old_id"], "left")
        status = F.when(F.col("new_id").isNotNull(), F.lit("rewritten")).when(
            F.col("_known").isNull(), F.lit("unknown"))
        reports.append(per_id.select(F.lit(sheet).alias("sheet"), "provider", F.col("_old_id").alias("old_id"),
                                     "new_id", "rows", status.alias("status")).where(F.col("status").isNotNull()))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Sheets reached from a model through its own model_id, and the sheets reached through them.
_BY_MODEL = ("patient_sample", "pdx_model", "cell_model", "model_validation", "molecular_sample")
_BY_PATIENT = ("patient", "patient_treatment")
_BY_REGISTRY = ("mutation", "cna", "expression")


def split_project_to_providers(spark: SparkSession, data_dir: str, members: DataFrame,
                               out_dir: str | None = None) -> DataFrame:
    """Split consortium submissions into one corpus per member centre.

    ``members`` maps (provider, model_id, member): the consortium, one of its models and the centre that holds
    it. The model set cascades: sheets naming a model follow it; patients and their treatments follow the
    models grown from their samples (a patient whose models sit at two centres goes to both); registry-keyed
    facts follow their (sample, platform) registry row. Each sheet is written once under ``<out>/<sheet>``,
    partitioned by ``member`` with ``provider`` set to the member and ``consortium`` kept; rows that reach no
    member stay with their consortium under a null member, for curation.

    Returns rows per sheet, consortium and member, read back from what was written.
    """
    root = output_root(spark, out_dir, "split")
    t = Tables(spark, data_dir)
    m = members.select("provider", F.trim("model_id").alias("_mid"), F.col("member")).dropDuplicates(
        ["provider", "_mid", "member"])
    samples = t.patient_sample.select("provider", F.trim("patient_id").alias("_pid"),
                                      F.trim("model_id").alias("_mid"))
    patients = samples.join(m, ["provider", "_mid"]).select("provider", "_pid", "member").distinct()
    registry = t.molecular_sample.select("provider", F.trim("sample_id").alias("_sid"),
                                         F.trim("platform_id").alias("_plat"), F.trim("model_id").alias("_mid"))
    reg_members = registry.join(m, ["provider", "_mid"]).select("provider", "_sid", "_plat", "member").distinct()

    def routed(sheet: str) -> DataFrame:
        df = t[sheet]
        if sheet in _BY_MODEL:
            return df.withColumn("_mid", F.trim("model_id")).join(m, ["provider", "_mid"], "left").drop("_mid")
        if sheet in _BY_PATIENT:
            return df.withColumn("_pid", F.trim("patient_id")).join(patients, ["provider", "_pid"], "left").drop(
                "_pid")
        keyed = df.withColumn("_sid", F.trim("sample_id")).withColumn("_plat", F.trim("platform_id"))
        return keyed.join(reg_members, ["provider", "_sid", "_plat"], "left").drop("_sid", "_plat")

    reports = []
    for sheet in (*_BY_MODEL, *_BY_PATIENT, *_BY_REGISTRY):
        path = f"{root}/{sheet}"
        rows = routed(sheet).withColumn("consortium", F.col("provider")).withColumn(
            "provider", F.coalesce(F.col("member"), F.col("provider")))
        write_parquet(rows, path, ["member"])
        written = spark.read.parquet(path)
        reports.append(written.groupBy("consortium", "member").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(sheet).alias("sheet"), "consortium", "member", "rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
