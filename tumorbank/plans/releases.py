"""Assembling a catalogue release: models with their samples, patients, treatments and molecular data, free of broken references."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.functions.values import blank
from tumorbank.operators.catalogue import current_sheet
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.rows import distinct_rows
from tumorbank.sources.outputs import output_root
from tumorbank.sources.tables import FACT_TABLES, SHEET_KEYS, Tables

RELEASED = "released"


@dataclass
class Reference:
    """A provider's ids that rows must name in ``columns``, and the ``fault`` of rows that don't."""

    columns: Sequence[str]
    known: DataFrame
    fault: str


def ids_of(tables: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """The distinct trimmed ids that any of the tables has in ``columns``, per provider; rows with a blank one are left out.

    They are broadcast to the tables that refer to them if they are few enough, which is counted once here.
    """
    whole = reduce(Column.__and__, [~blank(c) for c in columns])
    found = [table.where(whole).select("provider", *[F.trim(c).alias(c) for c in columns]) for table in tables]
    return bounded_broadcast(reduce(DataFrame.unionByName, found).distinct())


def with_outcome(rows: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """Add ``outcome``: the fault of the first reference that a row breaks, else ``released``."""
    columns, outcome = rows.columns, F.lit(RELEASED)
    for i, reference in reversed(list(enumerate(references))):
        keys = [f"_{i}_{c}" for c in reference.columns]
        known = reference.known.select(F.col("provider").alias(f"_{i}"), *[F.col(c).alias(key) for c, key in zip(reference.columns, keys)])
        same = [F.trim(c) == F.col(key) for c, key in zip(reference.columns, keys)]
        rows = rows.join(known, reduce(Column.__and__, same, F.col("provider") == F.col(f"_{i}")), "left")
        outcome = F.when(F.col(f"_{i}").isNull(), F.lit(reference.fault)).otherwise(outcome)
    return rows.select(*columns, outcome.alias("outcome"))


def build_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a release in which every reference holds, and return how many rows of each table and provider it took.

    A model is released if a current sample names it and a known patient, and a model sheet describes it. Everything else follows from
    that: patients, treatments, validations, dosing, registered samples on known platforms, and the molecular data of those samples.
    ``<out_dir>/<table>/outcome=released`` is the release; the other ``outcome=`` folders hold the rows left out, named for the reason. Ids
    match within a provider after trimming. Sheets count one current row per key, other tables each delivered row once.
    """
    root, t = output_root(spark, out_dir, "release"), Tables(spark, data_dir)
    reports: dict[str, DataFrame] = {}

    def candidates(table: str) -> DataFrame:
        if table not in SHEET_KEYS:
            return distinct_rows(t[table])
        whole = reduce(Column.__and__, [~blank(key) for key in SHEET_KEYS[table]])
        return current_sheet(t[table].where(whole), table)

    def release(table: str, references: Sequence[Reference]) -> DataFrame:
        """Write the candidates of a table by outcome and return those released."""
        sorted_out = with_outcome(candidates(table), references)
        sorted_out.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/{table}")
        written = spark.read.schema(sorted_out.schema).parquet(f"{root}/{table}")
        kept = F.count_if(F.col("outcome") == RELEASED)
        reports[table] = written.groupBy(F.lit(table).alias("sheet"), "provider").agg(F.count(F.lit(1)).alias("candidates"), kept.alias("kept"))
        return written.where(F.col("outcome") == RELEASED)

    described = ids_of([t.pdx_model, t.cell_model], ["model_id"])
    samples = release("patient_sample", [Reference(["patient_id"], ids_of([t.patient], ["patient_id"]), "unknown patient"),
                                         Reference(["model_id"], described, "unknown model")])
    patient = [Reference(["patient_id"], ids_of([samples], ["patient_id"]), "patient without released sample")]
    model = [Reference(["model_id"], ids_of([samples], ["model_id"]), "model not released")]
    platform = Reference(["platform_id"], ids_of([t.platform], ["platform_id"]), "unknown platform")
    followers: Mapping[str, Sequence[Reference]] = {
        "patient": patient, "patient_treatment": patient, "pdx_model": model, "cell_model": model, "model_validation": model, "drug_dosing": model}
    for table, references in followers.items():
        release(table, references)
    registry = ids_of([release("molecular_sample", [*model, platform])], ["sample_id", "platform_id"])
    for table in FACT_TABLES:
        release(table, [Reference(["sample_id", "platform_id"], registry, "sample not released")])
    return reduce(DataFrame.unionByName, reports.values())
