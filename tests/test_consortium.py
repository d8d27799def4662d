"""A consortium's submission as template sheets. All rows are made up for this test."""

from __future__ import annotations

from tumorbank.plans.consortium import consortium_sheets, convert_consortium


def _table(spark, columns, rows):
    names = [c.strip() for c in columns.split(",")]
    return spark.createDataFrame([("P", i, *row) for i, row in enumerate(rows)], ", ".join(["provider string", "line_no long", *[f"`{c}` string" for c in names]]))


def test_four_tables_fill_six_sheets(spark, tmp_path):
    submission = {
        "patients": _table(spark, "Patient ID, Gender, History of Smoking, Ethnicity", [("a ", "F", "Never", "x"), ("a", "M", None, None), ("b", None, "", " "), (None, "F", "Former", "x")]),
        "events": _table(spark, "Patient ID, Event Age, Event Setting, pT, pN, pM, Tumor Grade, Treatment Naive, ER Status, PR Status, HER2 Status", [
            ("a", "50", "Distant Metastasis", "T1", None, "M0", "Grade 2", "Yes", "positive", "", None), ("a", "50", "Primary", "T2", "N0", "M1", "", "", "", "", ""),
            ("a", "51", "Second Recurrence", None, None, None, None, None, None, "negative", None), ("b", None, "Primary", None, None, None, None, None, None, None, None)]),
        "treatments": _table(spark, "Patient ID, Treatment", [("a", "Drug"), ("b ", "Drug + other"), ("c", "Drug"), ("b", None), (None, "Drug")]),
        "models": _table(spark, "Patient ID, Model ID, Age at Collection, Disease Group, Specimen Site, Host Strain, Engraftment Site, Engraftment Material, Specimen Condition, Public Status", [
            ("a", "m1", " 50", "Breast", "Liver", "NSG", "flank", "tissue", "fresh", "public"), ("a", "m2", "51", "Breast", None, None, None, None, None, None),
            ("b", "m3 ", None, "Lung", None, None, None, None, None, "private"), ("b", "m3", "40", None, None, None, None, None, None, None), ("b", " ", "40", None, None, None, None, None, None, None)]),
    }
    sheets = {name: rows.collect() for name, rows in consortium_sheets(**submission).items()}
    assert {(r.patient_id, r.sex, r.history, r.ethnicity) for r in sheets["patient"]} == {("a", "F", "Smoking history: never", "x"), ("b", None, None, None)}
    samples = {r.model_id: (r.sample_id, r.patient_id, r.age_in_years_at_collection, r.tumour_type, r.stage, r.staging_system, r.grade, r.collection_site) for r in sheets["patient_sample"]}
    assert samples == {"m1": ("m1_sample", "a", "50", "metastatic", "T1,M0", "TNM", "G2", "Liver"), "m2": ("m2_sample", "a", "51", "recurrent", None, None, None, None)}
    assert {(r.model_id, r.host_strain_name, r.sample_state) for r in sheets["pdx_model"]} == {("m1", "NSG", "fresh"), ("m2", None, None), ("m3", None, None)}
    assert {(r.model_id, r.accessibility) for r in sheets["sharing"]} == {("m1", "public"), ("m2", None), ("m3", "private")}
    assert {(r.sample_id, r.symbol, r.marker_status) for r in sheets["cytogenetics"]} == {
        ("m1_sample", "ESR1", "positive"), ("m1_sample", "PGR", "Not provided"), ("m1_sample", "ERBB2", "Not provided"),
        ("m2_sample", "ESR1", "Not provided"), ("m2_sample", "PGR", "negative"), ("m2_sample", "ERBB2", "Not provided")}
    assert {(r.patient_id, r.treatment_name, r.model_id) for r in sheets["patient_treatment"]} == {("a", "Drug", None), ("b", "Drug + other", "m3"), ("c", "Drug", None)}
    report = {(r.sheet, r.provider): r.rows for r in convert_consortium(submission, str(tmp_path)).collect()}
    assert report == {(name, "P"): len(rows) for name, rows in sheets.items()}
