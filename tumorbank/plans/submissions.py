"""Checking what providers submitted: ids that lead nowhere, and assays on the wrong genome assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.functions.values import blank
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.rows import distinct_rows
from tumorbank.sources.outputs import output_root, write_parquet
from tumorbank.sources.tables import Tables

# For each checked table, its columns with the tables and the columns there that must hold the same values.
REFERENCES = {
    "patient_sample": {"patient_id": (["patient"], ["patient_id"]), "model_id": (["pdx_model", "cell_model"], ["model_id"])},
    "patient_treatment": {"patient_id": (["patient"], ["patient_id"])},
    "model_validation": {"model_id": (["pdx_model", "cell_model"], ["model_id"])},
    "drug_dosing": {"model_id": (["pdx_model", "cell_model"], ["model_id"])},
    "molecular_sample": {"model_id": (["pdx_model", "cell_model"], ["model_id"]), "platform_id": (["platform"], ["platform_id"])},
    "mutation": {"sample_id": (["molecular_sample"], ["sample_id", "platform_id"])},
    "cna": {"sample_id": (["molecular_sample"], ["sample_id", "platform_id"])},
    "expression": {"sample_id": (["molecular_sample"], ["sample_id", "platform_id"])},
}
ASSEMBLY = "GRCh38"


def _broken_references(t: Tables, table: str) -> DataFrame:
    """Distinct rows of a table with the ``rules`` that each breaks. A reference is looked up for the same provider, trimmed."""
    rules = REFERENCES[table]
    used = dict.fromkeys(column for _, columns in rules.values() for column in columns)
    rows = distinct_rows(t[table], ["provider", *used])
    broken = []
    for i, (column, (targets, columns)) in enumerate(rules.items()):
        keys = [F.when(~blank(c), F.trim(c)).alias(f"_key{j}") for j, c in enumerate(columns)]
        known = t[targets[0]].select("provider", *keys)
        for other in targets[1:]:
            known = known.unionByName(t[other].select("provider", *keys))
        known = bounded_broadcast(known.dropna().distinct()).withColumn(f"_known{i}", F.lit(True))
        rows = rows.withColumns({f"_key{j}": key for j, key in enumerate(keys)}).join(known, ["provider", *[f"_key{j}" for j in range(len(keys))]], "left")
        rows = rows.drop(*[f"_key{j}" for j in range(len(keys))])
        broken.append(F.when(F.col(f"_known{i}").isNull(), F.lit(f"{table}.{column}")))
    return rows.withColumn("rules", F.array_compact(F.array(*broken))).drop(*[f"_known{i}" for i in range(len(rules))])


def check_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of each provider in the checked tables, and how many break each rule.

    A rule is named after the table and column it checks. Missing ids break it too. ``<out_dir>/<table>`` lists the faulty rows with all rules
    that they break. Repeated rows count once.
    """
    root, t = output_root(spark, out_dir, "faults"), Tables(spark, data_dir)
    wrong = F.when(~F.coalesce(F.trim("genome_assembly") == ASSEMBLY, F.lit(False)), F.lit("platform.genome_assembly"))
    checked = {table: _broken_references(t, table) for table in REFERENCES}
    checked["platform"] = t.platform.distinct().withColumn("rules", F.array_compact(F.array(wrong)))
    reports = []
    for table, rows in checked.items():
        write_parquet(rows.where(F.size("rules") > 0), f"{root}/{table}")
        names = [f"{table}.{column}" for column in REFERENCES.get(table, ["genome_assembly"])]
        totals = (t.platform.distinct() if table == "platform" else distinct_rows(t[table], ["provider"])).groupBy("provider").agg(F.count(F.lit(1)).alias("rows"))
        faults = spark.read.parquet(f"{root}/{table}").select("provider", F.explode("rules").alias("rule")).groupBy("provider", "rule").agg(F.count(F.lit(1)).alias("violations"))
        every = totals.select("provider", "rows", F.explode(F.array(*map(F.lit, names))).alias("rule"))
        reports.append(every.join(faults, ["provider", "rule"], "left").select("rule", "provider", "rows", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
