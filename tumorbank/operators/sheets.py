"""Sheet operators: splitting a wide provider table into template sheets, eligibility filters, numeric repair,
diagnosis mapping, cascaded id matching, registry pruning, clinical event matching, contact reports and dose
summaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumorbank.functions.values import clean, is_filled
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.ids import match_contained_ids
from tumorbank.operators.rows import keep_first
from tumorbank.sources.templates import TEMPLATE_FIELDS


def split_to_sheets(wide: DataFrame, sheets: Mapping[str, Mapping[str, str]], route: Column | None = None,
                    fill: str | None = None) -> dict[str, DataFrame]:
    """Fan a wide table out to template sheets: for each sheet, its template fields taken from the named wide
    columns (others ``fill``), distinct rows. With ``route`` (an expression naming ``pdx_model`` or
    ``cell_model`` per row), each model row goes to the sheet it names only."""
    out = {}
    for sheet, columns in sheets.items():
        rows = wide
        if route is not None and sheet in ("pdx_model", "cell_model"):
            rows = rows.where(route == F.lit(sheet))
        cols = [F.col(columns[f]).alias(f) if f in columns else F.lit(fill).cast("string").alias(f)
                for f in TEMPLATE_FIELDS[sheet]]
        extra = [c for c in ("provider",) if c in wide.columns]
        out[sheet] = rows.select(*extra, *cols).distinct()
    return out


def filter_eligible(df: DataFrame, in_lists: Mapping[str, Sequence[str]] = (), not_null: Sequence[str] = (),
                    contains: Mapping[str, str] = (), matches: Mapping[str, str] = ()) -> DataFrame:
    """Rows meeting every rule: value in a list (case ignored), filled, containing a substring, matching a
    regular expression."""
    cond = F.lit(True)
    for c, values in dict(in_lists).items():
        cond = cond & F.lower(F.trim(F.col(c))).isin(*[v.lower() for v in values])
    for c in not_null:
        cond = cond & is_filled(F.col(c))
    for c, sub in dict(contains).items():
        cond = cond & F.col(c).contains(sub)
    for c, pattern in dict(matches).items():
        cond = cond & F.col(c).rlike(pattern)
    return df.where(F.coalesce(cond, F.lit(False)))


def repair_integer(c: str | Column) -> Column:
    """A whole number written as text or float (``123``, ``123.0``) as text ``123``; anything else null."""
    col = F.col(c) if isinstance(c, str) else c
    v = F.trim(col.cast("string")).try_cast("double")
    return F.when(v.isNotNull() & (v == F.floor(v)), F.floor(v).cast("long").cast("string"))


def map_diagnosis(samples: DataFrame, mappings: DataFrame, systems: DataFrame | None = None) -> DataFrame:
    """Samples with the ontology label of their diagnosis and, with ``systems``, its cancer system (``-`` when
    the label has none).

    ``mappings`` holds (provider, diagnosis, tumour_type, primary_site, label); matching is on the lower-cased,
    trimmed values. ``systems`` maps (label, cancer_system).
    """
    keys = ["provider", "diagnosis", "tumour_type", "primary_site"]
    m = mappings.select(*[F.lower(F.trim(F.col(k))).alias(f"_{k}") for k in keys], F.col("label").alias(
        "mapped_label")).dropDuplicates([f"_{k}" for k in keys])
    s = samples.select("*", *[F.lower(F.trim(F.col(k))).alias(f"_{k}") for k in keys])
    out = s.join(bounded_broadcast(m), [f"_{k}" for k in keys], "left").drop(*[f"_{k}" for k in keys])
    if systems is not None:
        sy = systems.select(F.col("label").alias("mapped_label"), "cancer_system").dropDuplicates(["mapped_label"])
        out = out.join(bounded_broadcast(sy), "mapped_label", "left").withColumn(
            "cancer_system", F.when(F.col("mapped_label").isNotNull(), F.coalesce("cancer_system", F.lit("-"))))
    return out


def id_candidates(raw: Column, one_part: Sequence[str] = ()) -> Column:
    """Candidate ids of a raw id, most specific first: itself, its first two ``_`` parts, its first two ``-`` parts.

    Ids that start with one of ``one_part`` are known by their first ``_`` part alone.
    """
    under = F.split(raw, "_")
    short = F.lit(False)
    for prefix in one_part:
        short = short | raw.startswith(prefix)
    return F.array(raw, F.array_join(F.slice(under, 1, F.when(short, 1).otherwise(2)), "_"), F.array_join(F.slice(F.split(raw, "-"), 1, 2), "-"))


def match_ids_cascade(raw: DataFrame, known: DataFrame, one_part: Sequence[str] = ()) -> DataFrame:
    """Map each (provider, raw_id) to a known (provider, sample_id): the first candidate of
    :func:`id_candidates` that is known (``exact``, ``underscore`` or ``dash``), else the longest known id the
    raw id contains (``contained``), else nothing (``none``)."""
    kn = known.select("provider", "sample_id").distinct()
    cand = raw.select("provider", "raw_id", F.posexplode(id_candidates(F.col("raw_id"), one_part)).alias("_rank", "sample_id"))
    hits = cand.join(kn, ["provider", "sample_id"])
    best = keep_first(hits, ["provider", "raw_id"], [F.col("_rank").asc()])
    how = F.element_at(F.array(F.lit("exact"), F.lit("underscore"), F.lit("dash")), (F.col("_rank") + 1).cast("int"))
    direct = best.select("provider", "raw_id", "sample_id", how.alias("match"))
    rest = raw.select("provider", "raw_id").distinct().join(direct.select("provider", "raw_id"),
                                                           ["provider", "raw_id"], "left_anti")
    contained = match_contained_ids(rest, kn).select("provider", "raw_id", "sample_id", "match")
    return direct.unionByName(contained)


def prune_registry(registry: DataFrame, platforms: DataFrame, absent: DataFrame) -> DataFrame:
    """Registry rows without those reported to have no data, matched on (provider, sample_id, data type,
    instrument) through each row's platform.

    ``platforms`` holds (provider, platform_id, data_type, instrument_model); ``absent`` (provider, sample_id,
    data_type, instrument_model).
    """
    p = platforms.select("provider", "platform_id", F.lower(F.trim("data_type")).alias("_type"),
                         F.lower(F.trim("instrument_model")).alias("_instr")).dropDuplicates(["provider",
                                                                                              "platform_id"])
    typed = registry.join(p, ["provider", "platform_id"], "left")
    a = absent.select("provider", "sample_id", F.lower(F.trim("data_type")).alias("_type"),
                      F.lower(F.trim("instrument_model")).alias("_instr")).distinct()
    return typed.join(a, ["provider", "sample_id", "_type", "_instr"], "left_anti").drop("_type", "_instr")


def match_events(clinical: DataFrame, models: DataFrame, keys: Sequence[str] = ("provider", "patient_id", "age"))\
        -> DataFrame:
    """Clinical events joined to the models of the same patient at the same age (both sides trimmed)."""
    c = clinical.select("*", *[clean(F.col(k)).alias(f"_{k}") for k in keys])
    m = models.select(*[clean(F.col(k)).alias(f"_{k}") for k in keys],
                      *[F.col(x) for x in models.columns if x not in keys])
    return c.join(m, [f"_{k}" for k in keys], "inner").drop(*[f"_{k}" for k in keys])


def multi_contact_providers(sharing: DataFrame, contact: str = "email", link_prefix: str = "") -> DataFrame:
    """Providers whose models name several contacts: per provider and contact, the sorted models and a search
    link listing them (``link_prefix`` followed by the comma-joined model ids).

    The models are first grouped per (provider, contact); the per-provider count of contacts is then taken over
    that small result, so no provider's models are ever gathered in one place beyond one contact's list.
    """
    per_contact = sharing.where(is_filled(F.col(contact))).groupBy("provider", F.trim(F.col(contact)).alias(
        "contact")).agg(F.array_sort(F.collect_set(F.trim("model_id"))).alias("models"))
    contacts = per_contact.groupBy("provider").agg(F.count(F.lit(1)).alias("contacts")).where(F.col("contacts") > 1)
    out = per_contact.join(contacts, "provider")
    return out.select("provider", "contact", "models", F.size("models").alias("n_models"),
                      F.concat(F.lit(link_prefix), F.array_join("models", ",")).alias("search_link"), "contacts")


# Route spellings folded into ``oral``.
ORAL_ROUTES = ("oral", "po", "p.o.", "per os", "orally", "oral gavage", "gavage")


def dose_summary(dosing: DataFrame) -> DataFrame:
    """Per drug: dosing rows, mean dose, routes and counts of each response.

    Doses given in ml drop; a cell with several comma-separated doses counts as their mean, and a cell without a
    number as 0. Routes spelled as oral variants fold to ``oral``.
    """
    d = dosing.where(~F.lower(F.coalesce(F.col("treatment_dose"), F.lit(""))).contains("ml"))
    nums = F.transform(F.split(F.coalesce(F.col("treatment_dose"), F.lit("")), ","),
                       lambda x: F.regexp_extract(x, r"(\d+(?:\.\d+)?)", 1).try_cast("double"))
    nums = F.filter(nums, lambda x: x.isNotNull())
    mean = F.when(F.size(nums) > 0, F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x) / F.size(nums)).otherwise(
        F.lit(0.0))
    route = F.lower(F.trim(F.col("administration_route")))
    route = F.when(route.isin(*ORAL_ROUTES), F.lit("oral")).otherwise(route)
    rows = d.select(F.trim("treatment_name").alias("drug"), mean.alias("_dose"), route.alias("_route"),
                    F.lower(F.trim("treatment_response")).alias("_response"))
    per_drug = rows.groupBy("drug").agg(F.count(F.lit(1)).alias("rows"), F.avg("_dose").alias("mean_dose"),
                                        F.array_sort(F.collect_set("_route")).alias("routes"))
    responses = rows.where(F.col("_response").isNotNull()).groupBy("drug", "_response").agg(
        F.count(F.lit(1)).alias("_n")).groupBy("drug").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_response", "_n")))).alias("responses"))
    return per_drug.join(responses, "drug", "left")
