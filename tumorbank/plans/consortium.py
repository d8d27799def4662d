"""Converting a consortium's submission (patients, clinical events, treatments and models, a table each) into template sheets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumorbank.functions.text import sample_id_of_model, staging_system, tnm_stage
from tumorbank.functions.values import clean, is_filled
from tumorbank.functions.vocab import normalise_grade
from tumorbank.operators.frames import unpivot_markers
from tumorbank.operators.rows import keep_first
from tumorbank.operators.sheets import match_events
from tumorbank.plans.delivery import conform
from tumorbank.sources.outputs import output_root, write_parquet

MARKER_GENES = {"ER Status": "ESR1", "PR Status": "PGR", "HER2 Status": "ERBB2"}
MARKER_PLATFORM = "cytogenetics_immunohistochemistry"


def tumour_type(setting: str) -> Column:
    """``primary``, ``metastatic`` or ``recurrent`` from an event's setting, such as ``Distant Metastasis``; other settings stay as they are."""
    text = F.lower(setting)
    return F.when(text.contains("metasta"), F.lit("metastatic")).when(text.contains("recurren"), F.lit("recurrent")).when(
        text.contains("primary"), F.lit("primary")).otherwise(clean(setting))


def consortium_sheets(patients: DataFrame, events: DataFrame, treatments: DataFrame, models: DataFrame) -> dict[str, DataFrame]:
    """The six sheets that the four tables fill: patient, patient_sample, pdx_model, sharing, cytogenetics and patient_treatment.

    All tables have ``provider`` and ``line_no``. A model's tumour was taken at the clinical event of the same patient at the same age, the first
    such line if there are several; models without one have no sample. Of repeated patients and models the first line counts, and rows with a
    blank id drop. A treatment names a model only if its patient has no other.
    """
    def first(table: DataFrame, column: str) -> DataFrame:
        rows = table.withColumn(column, F.trim(column)).where(is_filled(column))
        return keep_first(rows, ["provider", column], [F.col("line_no").asc()])

    def sheet(rows: DataFrame, name: str, **fields: str | Column) -> DataFrame:
        return conform(rows, name, {field: clean(value) if isinstance(value, str) else value for field, value in fields.items()})

    models = first(models, "Model ID")
    taken = models.select("provider", F.col("Patient ID").alias("patient_id"), F.col("Age at Collection").alias("age"), F.col("Model ID").alias("model_id"), "Disease Group", "Specimen Site")
    matched = match_events(events.withColumnsRenamed({"Patient ID": "patient_id", "Event Age": "age"}), taken)
    samples = keep_first(matched, ["provider", "model_id"], [F.col("line_no").asc()]).withColumn("sample_id", sample_id_of_model("model_id"))
    only = models.groupBy("provider", clean("Patient ID").alias("patient_id")).agg(F.min("Model ID").alias("model_id"), F.count(F.lit(1)).alias("models"))
    treated = treatments.where(is_filled("Patient ID") & is_filled("Treatment")).withColumn("patient_id", F.trim("Patient ID"))
    treated = treated.join(only.where("models = 1").drop("models"), ["provider", "patient_id"], "left")
    smoking = F.when(is_filled("History of Smoking"), F.concat(F.lit("Smoking history: "), F.lower(F.trim("History of Smoking"))))
    parts = ("pT", "pN", "pM")
    markers = unpivot_markers(samples, ["provider", "sample_id"], MARKER_GENES, name="symbol", status="marker_status")
    return {
        "patient": sheet(first(patients, "Patient ID"), "patient", patient_id="Patient ID", sex="Gender", history=smoking, ethnicity="Ethnicity"),
        "patient_sample": sheet(samples, "patient_sample", patient_id="patient_id", sample_id="sample_id", age_in_years_at_collection="age", diagnosis="Disease Group",
                                tumour_type=tumour_type("Event Setting"), primary_site="Disease Group", collection_site="Specimen Site", stage=tnm_stage(*parts),
                                staging_system=staging_system(*parts), grade=normalise_grade("Tumor Grade"), treatment_naive_at_collection="Treatment Naive", model_id="model_id"),
        "pdx_model": sheet(models, "pdx_model", model_id="Model ID", host_strain_name="Host Strain", engraftment_site="Engraftment Site", sample_type="Engraftment Material",
                           sample_state="Specimen Condition"),
        "sharing": sheet(models, "sharing", model_id="Model ID", accessibility="Public Status"),
        "cytogenetics": markers.withColumns({"essential_or_additional_marker": F.lit(None).cast("string"), "platform_id": F.lit(MARKER_PLATFORM)}),
        "patient_treatment": sheet(treated, "patient_treatment", patient_id="patient_id", treatment_name="Treatment", model_id="model_id"),
    }


def convert_consortium(submission: Mapping[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Write the sheets of a submission (``patients``, ``events``, ``treatments`` and ``models``) below ``out_dir`` and count their rows per provider."""
    spark = submission["models"].sparkSession
    root, reports = output_root(spark, out_dir, "consortium"), []
    for name, rows in consortium_sheets(**submission).items():
        write_parquet(rows, f"{root}/{name}")
        reports.append(spark.read.parquet(f"{root}/{name}").groupBy(F.lit(name).alias("sheet"), "provider").agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, reports)
