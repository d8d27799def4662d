"""Treatment operators: regimen components, drug classes and regimen types and names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumorbank.functions.values import is_missing
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.ids import substrings
from tumorbank.operators.rows import keep_first


def components(c: str | Column) -> Column:
    """Drug components of a ``+``-joined regimen, trimmed, lower-cased, in order; blank and missing parts dropped."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.transform(F.split(c, r"\+"), lambda x: F.trim(x))
    kept = F.filter(parts, lambda x: ~is_missing(x))
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(F.transform(kept, lambda x: F.lower(x)))


# Treatment classes in priority order: a drug matched by several rules takes the earliest class.
CLASS_PRIORITY = ("Unmappable", "Radiation therapy", "Hormone therapy", "Targeted therapy", "Chemotherapy",
                  "Immunotherapy", "Transplant", "Surgery")

# Default rules: drug-name stems of the international nonproprietary naming scheme and plain keywords, with
# the class each indicates. ``kind`` is ``suffix`` (the name ends with it) or ``keyword`` (contains it).
DEFAULT_DRUG_RULES = [
    ("keyword", "radiation", "Radiation therapy"), ("keyword", "radiotherapy", "Radiation therapy"),
    ("keyword", "irradiation", "Radiation therapy"),
    ("suffix", "lutamide", "Hormone therapy"), ("suffix", "strozole", "Hormone therapy"),
    ("suffix", "relix", "Hormone therapy"), ("suffix", "relin", "Hormone therapy"),
    ("suffix", "oxifen", "Hormone therapy"), ("suffix", "estrant", "Hormone therapy"),
    ("suffix", "nib", "Targeted therapy"), ("suffix", "stib", "Targeted therapy"),
    ("suffix", "ciclib", "Targeted therapy"), ("suffix", "parib", "Targeted therapy"),
    ("suffix", "lisib", "Targeted therapy"), ("suffix", "rafenib", "Targeted therapy"),
    ("suffix", "zomib", "Targeted therapy"), ("suffix", "limus", "Targeted therapy"),
    ("suffix", "dronate", "Targeted therapy"),
    ("suffix", "rubicin", "Chemotherapy"), ("suffix", "platin", "Chemotherapy"), ("suffix", "taxel", "Chemotherapy"),
    ("suffix", "citabine", "Chemotherapy"), ("suffix", "mustine", "Chemotherapy"),
    ("suffix", "trexate", "Chemotherapy"), ("suffix", "fosfamide", "Chemotherapy"),
    ("suffix", "tecan", "Chemotherapy"), ("suffix", "poside", "Chemotherapy"), ("suffix", "uracil", "Chemotherapy"),
    # Antibodies against receptors and growth factors rather than immune checkpoints.
    *(("keyword", name, "Targeted therapy") for name in ("trastuzumab", "pertuzumab", "cetuximab", "panitumumab", "necitumumab", "bevacizumab",
                                                         "ramucirumab", "olaratumab", "denosumab")),
    ("suffix", "mab", "Immunotherapy"), ("suffix", "cept", "Immunotherapy"),
    ("keyword", "transplant", "Transplant"), ("keyword", "surgery", "Surgery"), ("keyword", "resection", "Surgery"),
]


def drug_rules(spark, rules=None) -> DataFrame:
    rows = rules if rules is not None else DEFAULT_DRUG_RULES
    df = spark.createDataFrame(rows, "kind string, pattern string, class string")
    prio = F.array_position(F.array(*[F.lit(c) for c in CLASS_PRIORITY]), F.col("class"))
    return df.withColumn("priority", prio)


def classify_drugs(drugs: DataFrame, rules: DataFrame) -> DataFrame:
    """Class of each lower-cased ``drug``: the highest-priority matching rule; ``Not classified`` otherwise.

    Drugs are expanded into substrings and suffixes of the lengths that patterns have, so matching is an equi-join with
    the rules rather than a test of every pair.
    """
    lengths = F.array(*[F.lit(n) for (n,) in sorted(rules.select(F.length("pattern")).distinct().collect())])
    name = F.col("drug")
    suffixes = F.transform(F.filter(lengths, lambda n: n <= F.length(name)), lambda n: F.right(name, n))
    found = lambda kind, patterns: drugs.select("drug", F.lit(kind).alias("kind"), F.explode(patterns).alias("pattern"))
    candidates = found("suffix", suffixes).unionByName(found("keyword", substrings(name, lengths)))
    hits = candidates.join(bounded_broadcast(rules, 100_000), ["kind", "pattern"])
    best = keep_first(hits, ["drug"], [F.col("priority").asc(), F.length("pattern").desc()])
    return drugs.join(best.select("drug", "class"), "drug", "left").select("drug", F.coalesce("class", F.lit("Not classified")).alias("treatment_class"))


# Words in the text of a drug's ontology term that tell its class; a whole text must equal the keyword where ``whole`` is set.
TERM_KEYWORDS = [
    ("kinase inhibitor", "Targeted therapy", False), ("targeted therapy", "Targeted therapy", False), ("hormone", "Hormone therapy", False),
    ("aromatase inhibitor", "Hormone therapy", False), ("immunotherapy", "Immunotherapy", False), ("checkpoint inhibitor", "Immunotherapy", False),
    ("chemotherapy", "Chemotherapy", True), ("antineoplastic agent", "Chemotherapy", True), ("radiation", "Radiation therapy", False),
]
# Where a drug's texts hold keywords of several classes, the earliest class here counts.
KEYWORD_PRIORITY = ("Targeted therapy", "Hormone therapy", "Immunotherapy", "Chemotherapy", "Radiation therapy")


def classify_by_lists(drugs: DataFrame, lists: DataFrame, terms: DataFrame, keywords: DataFrame) -> DataFrame:
    """Class of each lower-cased ``drug`` by curated lists, else by the texts of its ontology term: (drug, treatment_class, decided_by).

    ``lists`` has (name, class), ``terms`` has (name, text) with any number of texts a name, and ``keywords`` has (keyword, class, whole). Case and
    outer spaces don't count. A drug on several lists takes the earliest class of ``CLASS_PRIORITY``, one with several keywords that of
    ``KEYWORD_PRIORITY``; classes outside of those come last, by name. Drugs that neither decides are left out.
    """
    def place(order: Sequence[str]) -> Column:
        at = F.array_position(F.array(*map(F.lit, order)), F.col("class"))
        return F.struct(F.when(at > 0, at).otherwise(F.lit(len(order) + 1)), F.col("class"))

    name, text = F.lower(F.trim("name")).alias("drug"), F.lower(F.trim("text")).alias("text")
    listed = lists.where(F.col("class").isNotNull()).groupBy(name).agg(F.min_by("class", place(CLASS_PRIORITY)).alias("listed"))
    known = keywords.select(F.lower(F.trim("keyword")).alias("keyword"), "class", F.coalesce("whole", F.lit(False)).alias("whole")).where("keyword <> '' and class is not null")
    lengths = F.array(*[F.lit(n) for (n,) in sorted(known.where("not whole").select(F.length("keyword")).distinct().collect())]).cast("array<int>")
    texts = terms.select(name, text).where(F.col("text").isNotNull()).join(drugs.select("drug"), "drug", "left_semi")
    parts = texts.select("drug", F.lit(True).alias("whole"), F.col("text").alias("keyword")).unionByName(
        texts.select("drug", F.lit(False).alias("whole"), F.explode(substrings(F.col("text"), lengths)).alias("keyword")))
    told = parts.join(bounded_broadcast(known, 100_000), ["keyword", "whole"]).groupBy("drug").agg(F.min_by("class", place(KEYWORD_PRIORITY)).alias("told"))
    found = drugs.select("drug").join(bounded_broadcast(listed), "drug", "left").join(told, "drug", "left")
    by = F.when(F.col("listed").isNotNull(), F.lit("list")).otherwise(F.lit("term"))
    return found.select("drug", F.coalesce("listed", "told").alias("treatment_class"), by.alias("decided_by")).where(F.col("treatment_class").isNotNull())


def regimen_types(regimens: DataFrame, drug_types: DataFrame) -> DataFrame:
    """Type of each regimen from the types of its known components, in order; collapsed when all agree."""
    exploded = regimens.select("treatment_name", F.posexplode(components("treatment_name")).alias("pos", "drug"))
    typed = exploded.join(bounded_broadcast(drug_types.select(F.lower("drug").alias("drug"), "type")), "drug", "left")
    agg = typed.groupBy("treatment_name").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("type").isNotNull(), F.struct("pos", "type")))),
                    lambda s: s["type"]).alias("types"),
        F.count(F.lit(1)).alias("components"),
    )
    t = F.col("types")
    treatment_type = (F.when(F.size(t) == 0, F.lit("Not provided"))
                      .when(F.size(F.array_distinct(t)) == 1, t[0])
                      .otherwise(F.array_join(t, "+")))
    out = regimens.join(agg, "treatment_name", "left")
    return out.select("treatment_name", F.coalesce(treatment_type, F.lit("Not provided")).alias("treatment_type"),
                      F.coalesce(F.size(t), F.lit(0)).cast("int").alias("known"),
                      F.coalesce("components", F.lit(0)).cast("int").alias("components"))


def regimen_names(regimens: DataFrame, labels: DataFrame) -> DataFrame:
    """Components rewritten to their labels (unknown ones kept), rejoined with ``+``; FEC regimens named as such."""
    exploded = regimens.select("treatment_name", F.posexplode(F.split("treatment_name", r"\+")).alias("pos", "part"))
    exploded = exploded.withColumn("part", F.trim("part")).where(~is_missing("part"))
    named = exploded.join(bounded_broadcast(labels.select(F.lower("drug").alias("_k"), "label")),
                          F.lower(exploded["part"]) == F.col("_k"), "left")
    agg = named.groupBy("treatment_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("label", "part").alias("n")))),
                    lambda s: s["n"]).alias("names"))
    name = F.when(F.col("treatment_name").contains("FEC ("), F.lit("FEC regimen")).otherwise(
        F.array_join("names", " + "))
    return regimens.join(agg, "treatment_name", "left").select("treatment_name", name.alias("regimen_name"))


def resolve_drugs(drugs: DataFrame, mappings: DataFrame, aliases: DataFrame, terms: DataFrame,
                  skip: DataFrame) -> DataFrame:
    """Ontology label and term of each drug: (drug, label, term, resolved_by).

    Names on the ``skip`` list (name) resolve to nothing (``skipped``); then the curated ``mappings`` (name,
    term, label) on the lower-cased name (``mapping``); else the name is rewritten through ``aliases`` (alias,
    name) and matched to a term's ``label`` case-insensitively (``ontology``); else ``none``. All lookups are
    equi-joins on the lower-cased name against size-checked broadcast tables.
    """
    d = drugs.select("drug", F.lower(F.trim("drug")).alias("_k"))
    sk = bounded_broadcast(skip.select(F.lower(F.trim("name")).alias("_k")).distinct().withColumn("_skip",
                                                                                                  F.lit(True)))
    mp = bounded_broadcast(keep_first(mappings.select(F.lower(F.trim("name")).alias("_k"), "term", "label"),
                                      ["_k"], [F.col("term").asc()]).select(
        "_k", F.col("term").alias("_m_term"), F.col("label").alias("_m_label")))
    al = bounded_broadcast(keep_first(aliases.select(F.lower(F.trim("alias")).alias("_k"),
                                                     F.lower(F.trim("name")).alias("_alias")),
                                      ["_k"], [F.col("_alias").asc()]))
    tm = bounded_broadcast(keep_first(terms.select(F.lower(F.trim("label")).alias("_lk"), "term", "label"),
                                      ["_lk"], [F.col("term").asc()]).select(
        "_lk", F.col("term").alias("_t_term"), F.col("label").alias("_t_label")))
    j = d.join(sk, "_k", "left").join(mp, "_k", "left").join(al, "_k", "left")
    j = j.withColumn("_lk", F.coalesce("_alias", "_k")).join(tm, "_lk", "left")
    skipped = F.col("_skip").isNotNull()
    by_map = ~skipped & F.col("_m_term").isNotNull()
    by_term = ~skipped & ~by_map & F.col("_t_term").isNotNull()
    return j.select(
        "drug",
        F.when(by_map, F.col("_m_label")).when(by_term, F.col("_t_label")).alias("label"),
        F.when(by_map, F.col("_m_term")).when(by_term, F.col("_t_term")).alias("term"),
        F.when(skipped, F.lit("skipped")).when(by_map, F.lit("mapping")).when(by_term, F.lit("ontology"))
        .otherwise(F.lit("none")).alias("resolved_by"))
