"""Model id rewriting and consortium splitting on a small catalogue written for the test."""

from __future__ import annotations

import os

from tumorbank.plans import corpus


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))


def _catalogue(spark, root):
    _write(spark, root, "patient", [("P", "P1", "F"), ("P", "P2", "M"), ("P", "P3", "M")],
           "provider string, patient_id string, sex string")
    _write(spark, root, "patient_sample", [
        ("P", "P1", "S1", "M1"), ("P", "P1", "S2", " M1 "), ("P", "P1", "S3", "M2"), ("P", "P2", "S4", "m1"),
        ("P", "P2", "S5", "M9"), ("P", "P3", "S6", None),
    ], "provider string, patient_id string, sample_id string, model_id string")
    _write(spark, root, "pdx_model", [("P", "M1"), ("Q", "M1")], "provider string, model_id string")
    _write(spark, root, "cell_model", [("P", "M2")], "provider string, model_id string")
    _write(spark, root, "model_validation", [("P", "M1", "STR"), ("P", "M1", "IHC")],
           "provider string, model_id string, validation_technique string")
    _write(spark, root, "molecular_sample", [
        ("P", "M1", "M1_X1", "pl"), ("P", "M1", "M1_X1_b", "pl"), ("P", "M1", "M10_X", "pl"),
        ("P", "M2", "M2_Y", "pl"), ("P", "M7", "M7_Z", "pl"),
    ], "provider string, model_id string, sample_id string, platform_id string")
    _write(spark, root, "patient_treatment", [("P", "P1", "drug"), ("P", "P2", "other")],
           "provider string, patient_id string, treatment_name string")
    for kind in ("mutation", "cna", "expression"):
        _write(spark, root, kind, [("P", "M1_X1", "pl"), ("P", "M2_Y", "pl"), ("P", "M2_Y", "pl"),
                                   ("P", "unregistered", "pl")],
               "provider string, sample_id string, platform_id string")


def test_rekey_model_ids(spark, tmp_path):
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    _catalogue(spark, data)
    id_map = spark.createDataFrame([("P", "M1", "N1"), ("P", "M2 ", "N2"), ("Q", "M1", "Q1"), ("P", "M5", "N5")],
                                   "provider string, old_id string, new_id string")
    got = sorted(tuple(r) for r in corpus.rekey_model_ids(spark, data, id_map, out).collect())
    assert got == sorted([
        ("patient_sample", "P", "M1", "N1", 2, "rewritten"), ("patient_sample", "P", "M2", "N2", 1, "rewritten"),
        ("patient_sample", "P", "m1", None, 1, "unknown"), ("patient_sample", "P", "M9", None, 1, "unknown"),
        ("pdx_model", "P", "M1", "N1", 1, "rewritten"), ("pdx_model", "Q", "M1", "Q1", 1, "rewritten"),
        ("cell_model", "P", "M2", "N2", 1, "rewritten"),
        ("model_validation", "P", "M1", "N1", 2, "rewritten"),
        ("molecular_sample", "P", "M1", "N1", 3, "rewritten"), ("molecular_sample", "P", "M2", "N2", 1, "rewritten"),
        ("molecular_sample", "P", "M7", None, 1, "unknown"),
    ])
    reg = sorted((r["model_id"], r["sample_id"]) for r in spark.read.parquet(f"{out}/molecular_sample").collect())
    assert reg == [("M7", "M7_Z"), ("N1", "M10_X"), ("N1", "N1_X1"), ("N1", "N1_X1_b"), ("N2", "N2_Y")]
    ps = sorted((r["sample_id"], r["model_id"]) for r in spark.read.parquet(f"{out}/patient_sample").collect())
    assert ps == [("S1", "N1"), ("S2", "N1"), ("S3", "N2"), ("S4", "m1"), ("S5", "M9"), ("S6", None)]


def test_split_project_to_providers(spark, tmp_path):
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    _catalogue(spark, data)
    members = spark.createDataFrame([("P", "M1", "P-A"), ("P", "M2", "P-B")],
                                    "provider string, model_id string, member string")
    rep = {(r["sheet"], r["member"]): r["rows"]
           for r in corpus.split_project_to_providers(spark, data, members, out).collect() if r["consortium"] == "P"}
    assert rep[("patient_sample", "P-A")] == 2 and rep[("patient_sample", "P-B")] == 1
    assert rep[("patient_sample", None)] == 3
    assert rep[("patient", "P-A")] == 1 and rep[("patient", "P-B")] == 1 and rep[("patient", None)] == 2
    assert rep[("patient_treatment", "P-A")] == 1 and rep[("patient_treatment", "P-B")] == 1
    assert rep[("mutation", "P-A")] == 1 and rep[("mutation", "P-B")] == 2 and rep[("mutation", None)] == 1
    assert rep[("molecular_sample", "P-A")] == 3 and rep[("molecular_sample", None)] == 1
    written = spark.read.parquet(f"{out}/patient")
    assert sorted((r["provider"], r["consortium"], r["patient_id"]) for r in written.where("member IS NOT NULL")
                  .collect()) == [("P-A", "P", "P1"), ("P-B", "P", "P1")]
    assert sorted(r["patient_id"] for r in written.where("member IS NULL").collect()) == ["P2", "P3"]
