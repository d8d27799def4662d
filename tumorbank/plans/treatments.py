"""Treatment jobs: the drug vocabulary curators map, drug classes, regimen types and names, patient timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.functions.dates import parse_month_date
from tumorbank.functions.values import blank, is_missing
from tumorbank.operators import treatments as ops
from tumorbank.operators.catalogue import current_sheet
from tumorbank.operators.nearest import nearest_in_time
from tumorbank.operators.rows import ROW_ID, distinct_rows, keep_first
from tumorbank.operators.spelling import nearest_names
from tumorbank.sources.tables import Tables


def drug_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drug components of all regimens with their regimen, row and provider counts."""
    t = Tables(spark, data_dir).patient_treatment
    rows = t.select("provider", F.trim("treatment_name").alias("treatment_name"),
                    F.explode(F.array_distinct(ops.components("treatment_name"))).alias("drug"))
    return rows.groupBy("drug").agg(
        F.count_distinct("treatment_name").alias("regimens"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("provider").alias("providers"),
    )


def _vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir).patient_treatment
    return t.select(F.explode(ops.components("treatment_name")).alias("drug")).distinct()


def classify_drugs(spark: SparkSession, data_dir: str, lists: DataFrame | None = None, terms: DataFrame | None = None, keywords: DataFrame | None = None) -> DataFrame:
    """Treatment class of every drug in the regimens, and what decided it: a curated ``list``, its ontology ``term`` or its ``name``.

    ``lists``, ``terms`` and ``keywords`` are those of :func:`~tumorbank.operators.treatments.classify_by_lists`. Drugs that they don't decide, or
    all if none are given, are classed by the stems of their names.
    """
    drugs = _vocabulary(spark, data_dir)
    by_name = ops.classify_drugs(drugs, ops.drug_rules(spark))
    if lists is None and terms is None:
        return by_name.withColumn("decided_by", F.lit("name"))
    lists = spark.createDataFrame([], "name string, class string") if lists is None else lists
    terms = spark.createDataFrame([], "name string, text string") if terms is None else terms
    keywords = spark.createDataFrame(ops.TERM_KEYWORDS, "keyword string, class string, whole boolean") if keywords is None else keywords
    decided = ops.classify_by_lists(drugs, lists, terms, keywords)
    return decided.unionByName(by_name.join(decided, "drug", "left_anti").withColumn("decided_by", F.lit("name")))


def regimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-missing regimens, trimmed."""
    t = Tables(spark, data_dir).patient_treatment
    return t.where(~is_missing("treatment_name")).select(F.trim("treatment_name").alias("treatment_name")).distinct()


def regimen_type(spark: SparkSession, data_dir: str, drug_types: DataFrame | None = None) -> DataFrame:
    """Type of each regimen from its components' drug types (by default the classes of :func:`classify_drugs`)."""
    if drug_types is None:
        drug_types = classify_drugs(spark, data_dir).where(F.col("treatment_class") != "Not classified").select(
            "drug", F.col("treatment_class").alias("type"))
    return ops.regimen_types(regimens(spark, data_dir), drug_types)


def drug_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred label of each drug: its most frequent delivered spelling, ties by the smaller text."""
    t = Tables(spark, data_dir).patient_treatment
    parts = t.select(F.explode(F.split("treatment_name", r"\+")).alias("p")).select(F.trim("p").alias("p"))
    parts = parts.where(~is_missing("p"))
    counts = parts.groupBy(F.lower("p").alias("drug"), F.col("p").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return keep_first(counts, ["drug"], [F.col("n").desc(), F.col("label").asc()]).select("drug", "label")


def regimen_name(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Each regimen with its components rewritten to their preferred labels."""
    if labels is None:
        labels = drug_labels(spark, data_dir)
    return ops.regimen_names(regimens(spark, data_dir), labels)


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample collections and treatments on a day axis from each patient's earliest dated event.

    A duration too long for an end day gives none.
    """
    t = Tables(spark, data_dir)
    s = distinct_rows(t.patient_sample, ["provider", "patient_id", "sample_id", "collection_date"]).select(
        "provider", F.trim("patient_id").alias("patient_id"), F.lit("collection").alias("event"),
        F.trim("sample_id").alias("name"), parse_month_date(F.col("collection_date")).alias("_date"),
        F.lit(0).alias("_days"), "source_file", "line_no").where(F.col("_date").isNotNull())
    d = F.lower(F.trim("treatment_duration"))
    lead = F.regexp_extract(d, r"^(\d+)", 1)
    tr = distinct_rows(t.patient_treatment, ["provider", "patient_id", "treatment_name", "treatment_starting_date",
                                             "treatment_duration"])
    tr = tr.where(~is_missing("treatment_duration") & ~d.contains("ongoing") & ~d.contains("+"))
    tr = tr.select("provider", F.trim("patient_id").alias("patient_id"), F.lit("treatment").alias("event"),
                   F.trim("treatment_name").alias("name"),
                   parse_month_date(F.col("treatment_starting_date")).alias("_date"),
                   F.when(lead != "", lead.try_cast("int").cast("long") * 30).otherwise(F.lit(30)).alias("_days"),
                   "source_file", "line_no").where(F.col("_date").isNotNull())
    events = s.unionByName(tr)
    day0 = events.groupBy("provider", "patient_id").agg(
        F.min("_date").alias("_day0"), F.count_if(F.col("event") == "collection").alias("_samples"))
    day0 = day0.where(F.col("_samples") > 0)
    j = events.join(day0, ["provider", "patient_id"], "inner")
    start = F.datediff("_date", "_day0")
    return j.select("provider", "patient_id", "event", "name", start.cast("int").alias("start_day"),
                    (start + F.col("_days")).try_cast("int").alias("end_day"), "source_file", "line_no")


def nearest_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each treatment with the patient's sample collected closest to its start, and the days from collection to start.

    Treatments without a readable start, and those of patients without a dated sample, stay without a sample.
    """
    t = Tables(spark, data_dir)
    patient = F.when(~blank("patient_id"), F.trim("patient_id")).alias("patient")
    samples = current_sheet(t.patient_sample.where(~blank("sample_id")), "patient_sample").select(
        "provider", patient, parse_month_date("collection_date").alias("date"), "sample_id")
    given = distinct_rows(t.patient_treatment, ["provider", "patient_id", "treatment_starting_date"]).select(
        *ROW_ID, "provider", F.trim("patient_id").alias("patient_id"), patient, parse_month_date("treatment_starting_date").alias("date"))
    found = nearest_in_time(given, samples, ["provider", "patient"], "date", "sample_id")
    return found.select(*ROW_ID, "provider", "patient_id", "nearest.sample_id", F.datediff("date", "nearest.date").alias("days"))


def correct_drug_names(given: DataFrame, trials: DataFrame, most: int = 2) -> DataFrame:
    """The known drug behind each drug name in ``given``, at most ``most`` typing errors away.

    ``given`` and ``trials`` have regimens in ``treatment_name``. Known are the drugs of trials whose ``treatment_type`` isn't
    control. Names without a match stay, with no candidates.
    """
    rows = given.select(F.explode(F.array_distinct(ops.components("treatment_name"))).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    tested = trials.where(~F.coalesce(F.lower(F.trim("treatment_type")) == "control", F.lit(False)))
    known = tested.select(F.explode(ops.components("treatment_name")).alias("name")).distinct()
    return rows.join(nearest_names(rows.select("name"), known, most), "name", "left").select(
        F.col("name").alias("drug"), F.col("known_name").alias("known_drug"), "distance", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "rows")


# Responses of a drug trial that are counted by name.
RESPONSES = ("complete response", "partial response", "stable disease", "progressive disease")


def dose_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug given to models: trials, mean dose in mg/kg, and how often each response occurred.

    Doses given as volumes are left out. The dose of a trial is the mean of the amounts it names, 0 if none. Drugs
    given together count as one.
    """
    trials = Tables(spark, data_dir).drug_dosing.distinct().where(~F.coalesce(F.lower("treatment_dose").contains("ml"), F.lit(False)))
    amounts = F.transform(F.split("treatment_dose", "[,+]"), lambda x: F.regexp_replace(x, r"(?i)mg/kg|\s", ""))
    amounts = F.transform(F.filter(amounts, lambda x: x.rlike(r"^\d+(\.\d+)?$")), lambda x: x.cast("double"))
    total = F.aggregate(amounts, F.lit(0.0), lambda a, b: a + b)
    response = F.lower(F.trim("treatment_response"))
    named = [F.count_if(response == r).alias(r.replace(" ", "_")) for r in RESPONSES]
    other = F.count_if(~F.coalesce(response.isin(*RESPONSES), F.lit(False))).alias("other_response")
    trials = trials.withColumn("_amounts", F.coalesce(amounts, F.array().cast("array<double>")))
    dose = F.coalesce(F.try_divide(total, F.size("_amounts")), F.lit(0.0)).cast("decimal(28,12)")
    drug = F.regexp_replace(F.lower(F.trim("treatment_name")), r"\s*\+\s*", "+")
    return trials.groupBy(drug.alias("drug")).agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(F.size("_amounts") > 0).alias("dosed"), F.avg(dose).cast("double").alias("mean_dose"), *named, other)
