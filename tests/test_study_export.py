"""Exported study directories: whole files that name each other rightly, and what an import gets back."""

from __future__ import annotations

import os
from pathlib import Path

from tumorbank.operators import frames
from tumorbank.plans import study


def test_descriptions_are_whole_and_every_provider_has_a_study(spark, tmp_path):
    schema = "provider string, sample_id string, diagnosis string, release string, source_file string, line_no long"
    spark.createDataFrame([("A", "s", None, "v6.1", "f", 1), ("B", "s", "Glioma", "v6.1", "f", 2)], schema).write.parquet(f"{tmp_path}/patient_sample.parquet")
    platforms = [("A", f"p{i}", "mutation", f"strategy number {i:03}", "instrument") for i in range(80)]
    spark.createDataFrame(platforms, "provider string, platform_id string, molecular_characterisation_type string, library_strategy string, instrument_model string").write.parquet(
        f"{tmp_path}/platform.parquet")
    found = {(r.provider, r.file, r.key): r.value for r in study.study_metadata(spark, str(tmp_path)).collect()}
    assert found["A", "meta_study.txt", "type_of_cancer"] == "mixed" and found["B", "meta_study.txt", "type_of_cancer"] == "glioma"
    description = found["A", "meta_mutations_extended.txt", "profile_description"]
    assert len(description) > 1100 and all(f"number {i:03}" in description for i in range(80))


def test_tags_pivot_and_rows_sort(spark):
    rows = spark.createDataFrame([("b", 2), ("A", 1), ("a", 3)], "name string, n int")
    assert [r.n for r in frames.sort_rows(rows, ["name", "n"]).collect()] == [1, 3, 2]
