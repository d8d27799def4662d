"""A release holds what it should, and nothing that refers to a row outside of it."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, duck
from tumorbank.plans.releases import build_release
from tumorbank.plans.releases_sql import BUILD_RELEASE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_release_counts_its_rows_and_holds_together(spark, data_root, tmp_path, folder):
    source, first, second = os.path.join(data_root, folder), f"{tmp_path}/first", f"{tmp_path}/second"
    report = build_release(spark, source, first)
    assert_same(report, duck(source), BUILD_RELEASE_SQL)
    found = report.collect()
    tables = {r.sheet for r in found}
    assert len(tables) == 11 and 0 < sum(r.kept for r in found) < sum(r.candidates for r in found)
    for table in tables:  # the release as the delivery of another one
        given = spark.read.parquet(f"{source}/{table}.parquet")
        spark.read.schema(given.schema).parquet(f"{first}/{table}/outcome=released").write.parquet(f"{tmp_path}/released/{table}.parquet")
    spark.read.parquet(f"{source}/platform.parquet").write.parquet(f"{tmp_path}/released/platform.parquet")
    again = build_release(spark, f"{tmp_path}/released", second).collect()
    assert {(r.sheet, r.provider, r.kept, r.kept) for r in found if r.kept} == {tuple(r) for r in again}


def test_rows_left_out_are_filed_by_reason(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    report = build_release(spark, source, str(tmp_path)).collect()
    samples = spark.read.parquet(f"{tmp_path}/patient_sample").groupBy("outcome").count().collect()
    assert {r.outcome for r in samples} <= {"released", "unknown patient", "unknown model"}
    assert sum(r["count"] for r in samples) == sum(r.candidates for r in report if r.sheet == "patient_sample")
    known = {(r.provider, r.model_id) for t in ("pdx_model", "cell_model") for r in spark.read.parquet(f"{source}/{t}.parquet").collect()}
    lost = spark.read.parquet(f"{tmp_path}/patient_sample/outcome=unknown model").collect()
    assert lost and not any((r.provider, r.model_id) in known for r in lost)
