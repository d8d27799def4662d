"""Jobs on small hand-made tables where ids, orders and sizes are awkward."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tumorbank.plans import catalogue, genomics
from tumorbank.sources.tables import Tables
from tumorbank.streaming.fact_append import incremental_fact_append
from tumorbank.streaming.store import read_store


def copy_tables(spark, source, target, **changed):
    """Write the tables named by ``changed`` after applying their function, and link none of the others."""
    for name, change in changed.items():
        change(spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_grand_totals_sum_providers_that_share_ids(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    twice = lambda df: df.unionByName(df.withColumn("provider", F.concat("provider", F.lit(" (copy)"))).withColumn("source_file", F.concat("source_file", F.lit(".copy"))))
    names = ("pdx_model", "cell_model", "molecular_sample", "mutation", "cna", "expression")
    folder = copy_tables(spark, source, tmp_path, **{n: twice for n in names})
    once = {(r.measure, r.provider, r.category): r["count"] for r in catalogue.release_counts(spark, source).collect()}
    doubled = {(r.measure, r.provider, r.category): r["count"] for r in catalogue.release_counts(spark, folder).collect()}
    for measure in ("models", "samples", "data_points"):
        total = doubled[measure, "total", "total"]
        assert total == 2 * once[measure, "total", "total"]
        assert total == sum(n for (m, p, c), n in doubled.items() if m == measure and c == "total" and p != "total")


def test_cohort_needs_every_sample(spark, tmp_path):
    row = "provider string, {} source_file string, line_no long"
    write = lambda name, rows, schema: spark.createDataFrame(rows, row.format(schema)).write.parquet(f"{tmp_path}/{name}.parquet")
    write("patient_sample", [("P", "M1", "Glioma ", "f", 1), ("P", "M2", "glioma", "f", 2), ("P", "M3", "Sarcoma", "f", 3)], "model_id string, diagnosis string,")
    write("molecular_sample", [("P", m, s, "x", "v6.1", "f", i) for i, (m, s) in enumerate([("M1", "a"), ("M2", "b"), ("M3", "c")])],
          "model_id string, sample_id string, platform_id string, release string,")
    write("expression", [("P", "a", "x", "G1", 1.0, "e", 1), ("P", "c", "x", "G1", 2.0, "e", 2), ("P", "c", "x", "G2", None, "e", 3)],
          "sample_id string, platform_id string, symbol string, rnaseq_fpkm double,")
    assert genomics.cohort_expression(spark, str(tmp_path), "GLIOMA").collect() == []
    assert [tuple(r) for r in genomics.cohort_expression(spark, str(tmp_path)).collect()] == [("G1", "P", "c", 2.0)]


def test_tpm_does_not_depend_on_partitions(spark, tmp_path):
    rng = random.Random(1)
    rows = [("P", "s", "x", f"G{i}", rng.random() * 10 ** rng.randint(-6, 5), "e", i) for i in range(3000)]
    schema = "provider string, sample_id string, platform_id string, symbol string, rnaseq_fpkm double, source_file string, line_no long"
    found = []
    for parts in (1, 7):
        spark.createDataFrame(rows, schema).repartition(parts, "symbol").write.parquet(f"{tmp_path}/{parts}/expression.parquet")
        found.append({r.line_no: r.tpm for r in genomics.fpkm_to_tpm(spark, f"{tmp_path}/{parts}").collect()})
    assert found[0] == found[1]


def test_a_restarted_load_equals_a_clean_one(spark, data_root, tmp_path):
    mutations = Tables(spark, os.path.join(data_root, "sf0.001")).mutation.limit(600).toPandas()
    landed = tmp_path / "in" / "mutation.parquet"
    landed.mkdir(parents=True)
    mutations[:300].to_parquet(landed / "a.parquet")
    incremental_fact_append(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
    mutations[200:].to_parquet(landed / "b.parquet")  # lands a third of the first file again
    restarted = incremental_fact_append(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
    again = incremental_fact_append(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
    clean = incremental_fact_append(spark, str(tmp_path / "in"), str(tmp_path / "clean")).collect()
    assert sorted(restarted) == sorted(again) == sorted(clean)
    rows = read_store(spark, str(tmp_path / "work" / "store"))
    assert rows.count() == rows.select("source_file", "line_no").distinct().count()


def test_fact_queries_hash_instead_of_sorting(spark, data_root):
    for job in (genomics.normalise_locus, genomics.repair_protein_changes, genomics.filter_standard_chromosomes, genomics.rescale_tpm):
        plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan
