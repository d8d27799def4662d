"""Merging provider updates on small hand-built sheets, including odd rows."""

from __future__ import annotations

from tumorbank.plans import updates


def test_add_unseen_models(spark):
    cur = {
        "pdx_model": spark.createDataFrame([("P", "M1")], "provider string, model_id string"),
        "patient_sample": spark.createDataFrame([("P", "PT1", "S1", "M1")],
                                                "provider string, patient_id string, sample_id string, model_id string"),
        "patient": spark.createDataFrame([("P", "PT1")], "provider string, patient_id string"),
    }
    upd = {
        "pdx_model": spark.createDataFrame([("P", "M1 "), ("P", "M2")], "provider string, model_id string"),
        "cell_model": spark.createDataFrame([("Q", "M1")], "provider string, model_id string"),
        "patient_sample": spark.createDataFrame([("P", "PT1", "S1", "M1"), ("P", "PT1", "S2", "M2"),
                                                 ("Q", "PT9", "S9", "M1")],
                                                "provider string, patient_id string, sample_id string, model_id string"),
        "patient": spark.createDataFrame([("P", "PT1"), ("Q", "PT9")], "provider string, patient_id string"),
        "molecular_sample": spark.createDataFrame([("P", "M2", "S2_x", "3"), ("P", "M2", "S2_y", "P5"),
                                                   ("P", "M1", "S1_x", "1")],
                                                  "provider string, model_id string, sample_id string, passage string"),
    }
    out = updates.add_unseen_models(cur, upd)
    assert sorted(tuple(r) for r in out["pdx_model"].collect()) == [("P", "M1"), ("P", "M2")]
    assert sorted(tuple(r) for r in out["cell_model"].collect()) == [("Q", "M1")]
    assert sorted(r["sample_id"] for r in out["patient_sample"].collect()) == ["S1", "S2", "S9"]
    assert sorted(tuple(r) for r in out["patient"].collect()) == [("P", "PT1"), ("Q", "PT9")]
    assert [(r["model_id"], r["passage"]) for r in out["passages"].collect()] == [("M2", "3,P5")]


def test_listings_strand_msi_and_supplement(spark):
    a = spark.createDataFrame([("S1", "GRCh38")], "sample_id string, genome_assembly string")
    b = spark.createDataFrame([("S2", "hg19", "x")], "sample_id string, genome_assembly string, extra string")
    rows, bad = updates.stack_listings([a, b])
    assert rows.columns == ["sample_id", "extra"] and [r["sample_id"] for r in bad.collect()] == ["S2"]
    muts = spark.createDataFrame([("A", None), ("B", "-")], "id string, strand string")
    assert [r["strand"] for r in updates.with_strand(muts).orderBy("id").collect()] == ["+", "-"]
    samples = spark.createDataFrame([("P", "S1", "Colon", None), ("P", "S2", "Lung", "G1")],
                                    "provider string, sample_id string, diagnosis string, grade string")
    sup = spark.createDataFrame([("P", "S1", "", "G3", "tumour is msi-h"), ("P", "S3", "Skin", None, "MSS")],
                                "provider string, sample_id string, diagnosis string, grade string, note string")
    got = {r["sample_id"]: (r["diagnosis"], r["grade"], r["msi_status"]) for r in updates.apply_supplement(
        samples, sup, ["provider", "sample_id"], ["diagnosis", "grade", "msi_status"], text="note").collect()}
    assert got == {"S1": ("Colon", "G3", "MSI-H"), "S2": ("Lung", "G1", None), "S3": ("Skin", None, "MSS")}


def test_records_and_portal_enrichment(spark):
    recs = spark.createDataFrame([("d1", "Cell line name", "CL-1"), ("d1", "Diagnosis", "NB"),
                                  ("d2", "Cell line name", "CL-1"), ("d2", "Diagnosis", "other"),
                                  ("d3", "Diagnosis", "x")], "doc_id string, label string, value string")
    wide = updates.records_to_models(recs, {"Cell line name": "model_id", "Diagnosis": "diagnosis"})
    assert [(r["model_id"], r["diagnosis"]) for r in wide.collect()] == [("CL-1", "NB")]
    markers = spark.createDataFrame([("P", "M1", "patient", "pos", None), ("P", "M1", "xenograft", "", "neg")],
                                    "provider string, model_id string, kind string, er string, her2 string")
    treat = spark.createDataFrame([("P", "PT1", "drugA"), ("P", "PT2", "drugB")],
                                  "provider string, patient_id string, treatment_name string")
    have = spark.createDataFrame([("P", "PT1", "drugC")], "provider string, patient_id string, treatment_name string")
    pats = spark.createDataFrame([("P", "PT1", None, "h", "Unknown"), ("P", "PT2", "F", None, "x")],
                                 "provider string, patient_id string, sex string, history string, ethnicity string")
    portal = spark.createDataFrame([("P", "PT1", "M", "other", "Asian"), ("P", "PT2", "M", "hist", None)],
                                   "provider string, patient_id string, sex string, history string, ethnicity string")
    out = updates.enrich_from_portal(markers, {"er": "ESR1", "her2": "ERBB2"}, treat, have, pats, portal)
    bm = sorted(tuple(r) for r in out["biomarker"].collect())
    assert bm == [("P", "M1_p", "ERBB2", "Not provided"), ("P", "M1_p", "ESR1", "pos"),
                  ("P", "M1_x", "ERBB2", "neg"), ("P", "M1_x", "ESR1", "Not provided")]
    assert [r["patient_id"] for r in out["patient_treatment"].collect()] == ["PT2"]
    got = {r["patient_id"]: (r["sex"], r["history"], r["ethnicity"]) for r in out["patient"].collect()}
    assert got == {"PT1": ("M", "h", "Asian"), "PT2": ("F", "hist", "x")}
