"""Sheet operators on small hand-built rows, including odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tumorbank.operators import sheets


def test_split_to_sheets_routes_models(spark):
    wide = spark.createDataFrame([("P", "M1", "S1", "P1", "PDX", "NSG"), ("P", "M2", "S2", "P1", "organoid", None),
                                  ("P", "M2", "S2", "P1", "organoid", None)],
                                 "provider string, model string, sample string, patient string, kind string, "
                                 "host string")
    route = F.when(F.col("kind") == "PDX", "pdx_model").otherwise("cell_model")
    out = sheets.split_to_sheets(wide, {
        "patient": {"patient_id": "patient"},
        "pdx_model": {"model_id": "model", "host_strain_name": "host"},
        "cell_model": {"model_id": "model", "type": "kind"},
    }, route=route, fill="Not provided")
    assert [tuple(r) for r in out["patient"].collect()][0][:2] == ("P", "P1") and out["patient"].count() == 1
    assert [(r["model_id"], r["host_strain_name"], r["sample_type"]) for r in out["pdx_model"].collect()] == [
        ("M1", "NSG", "Not provided")]
    assert [(r["model_id"], r["type"]) for r in out["cell_model"].collect()] == [("M2", "organoid")]


def test_filter_eligible_and_repair(spark):
    df = spark.createDataFrame([("Tumour", "Bank", "chr1", "12.0"), ("normal", "Bank", "chr2", "3.5"),
                                ("Metastasis", None, "chr3", "x"), ("UNKNOWN", "Lab", "chrUn", None)],
                               "status string, supplier string, chrom string, n string")
    kept = sheets.filter_eligible(df, in_lists={"status": ["Tumour", "Metastasis", "Unknown"]},
                                  not_null=["supplier"], matches={"chrom": r"^chr(\d+|X|Y)$"})
    assert [r["status"] for r in kept.collect()] == ["Tumour"]
    got = [r[0] for r in df.select(sheets.repair_integer("n")).collect()]
    assert got == ["12", None, None, None]


def test_map_diagnosis(spark):
    samples = spark.createDataFrame([("P", "Colon Adenocarcinoma ", "Primary", "Colon"), ("P", "x", "y", "z")],
                                    "provider string, diagnosis string, tumour_type string, primary_site string")
    mappings = spark.createDataFrame([("p", "colon adenocarcinoma", "primary", "colon", "Colon Adenocarcinoma")],
                                     "provider string, diagnosis string, tumour_type string, primary_site string, "
                                     "label string")
    systems = spark.createDataFrame([("Other", "Other system")], "label string, cancer_system string")
    got = {r["diagnosis"]: (r["mapped_label"], r["cancer_system"])
           for r in sheets.map_diagnosis(samples, mappings, systems).collect()}
    assert got == {"Colon Adenocarcinoma ": ("Colon Adenocarcinoma", "-"), "x": (None, None)}


def test_match_ids_cascade(spark):
    known = spark.createDataFrame([("P", "S1_X"), ("P", "A-B"), ("P", "BT7"), ("P", "S10"), ("P", "S1")],
                                  "provider string, sample_id string")
    raw = spark.createDataFrame([("P", "S1_X"), ("P", "S1_X_rna"), ("P", "A-B-C"), ("P", "BT7_x_y"), ("P", "zS10z"),
                                 ("P", "none")], "provider string, raw_id string")
    got = {r["raw_id"]: (r["sample_id"], r["match"]) for r in sheets.match_ids_cascade(raw, known, ["BT"]).collect()}
    assert got == {"S1_X": ("S1_X", "exact"), "S1_X_rna": ("S1_X", "underscore"), "A-B-C": ("A-B", "dash"),
                   "BT7_x_y": ("BT7", "underscore"), "zS10z": ("S10", "contained"), "none": (None, "none")}


def test_prune_registry_and_events(spark):
    reg = spark.createDataFrame([("P", "S1", "p1"), ("P", "S1", "p2"), ("P", "S2", "p1")],
                                "provider string, sample_id string, platform_id string")
    plats = spark.createDataFrame([("P", "p1", "mutation", "HiSeq"), ("P", "p2", "expression", "HiSeq")],
                                  "provider string, platform_id string, data_type string, instrument_model string")
    absent = spark.createDataFrame([("P", "S1", "Mutation", "hiseq")],
                                   "provider string, sample_id string, data_type string, instrument_model string")
    kept = sorted((r["sample_id"], r["platform_id"]) for r in sheets.prune_registry(reg, plats, absent).collect())
    assert kept == [("S1", "p2"), ("S2", "p1")]
    clinical = spark.createDataFrame([("P", "P1 ", "45", "surgery"), ("P", "P2", "50", "x")],
                                     "provider string, patient_id string, age string, event string")
    models = spark.createDataFrame([("P", "P1", "45", "M1"), ("P", "P1", "46", "M2")],
                                   "provider string, patient_id string, age string, model_id string")
    got = [(r["event"], r["model_id"]) for r in sheets.match_events(clinical, models).collect()]
    assert got == [("surgery", "M1")]
