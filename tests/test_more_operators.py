"""Drug resolution, RSEM loading, alteration splitting, data-sheet pairing, file manifests and the repository
adapter on small hand-built rows (made up for the test)."""

from __future__ import annotations

import json

from tumorbank.operators import annotation, pages, treatments


def test_resolve_drugs(spark):
    drugs = spark.createDataFrame([("Cisplatin",), ("5-FU",), ("placebo",), ("mystery",), ("Taxol",)], "drug string")
    mappings = spark.createDataFrame([("cisplatin", "T:1", "Cisplatin")], "name string, term string, label string")
    aliases = spark.createDataFrame([("5-fu", "fluorouracil"), ("taxol", "paclitaxel")], "alias string, name string")
    terms = spark.createDataFrame([("T:2", "Fluorouracil"), ("T:3", "Paclitaxel"), ("T:4", "Placebo")],
                                  "term string, label string")
    skip = spark.createDataFrame([("Placebo",)], "name string")
    got = {r["drug"]: (r["label"], r["term"], r["resolved_by"])
           for r in treatments.resolve_drugs(drugs, mappings, aliases, terms, skip).collect()}
    assert got == {"Cisplatin": ("Cisplatin", "T:1", "mapping"), "5-FU": ("Fluorouracil", "T:2", "ontology"),
                   "placebo": (None, None, "skipped"), "mystery": (None, None, "none"),
                   "Taxol": ("Paclitaxel", "T:3", "ontology")}


def test_rsem_to_expression(spark):
    results = spark.createDataFrame([("/x/a.genes.results", "ENSG1.5", "1.0", "2.0", "3"),
                                     ("/x/b.genes.results", "ENSG2", "4.0", "5.0", "6"),
                                     ("/x/c.genes.results", "ENSG3", "7", "8", "9")],
                                    "source_file string, gene_id string, TPM string, FPKM string, "
                                    "expected_count string")
    manifest = spark.createDataFrame([("a.genes.results", "P", "M1", "S1", "rna"),
                                      ("b.genes.results", "P", "M2", "S2", "rna"),
                                      ("c.genes.results", "P", "M9", "S9", "rna")],
                                     "file_name string, provider string, model_id string, sample_id string, "
                                     "platform_id string")
    models = spark.createDataFrame([("P", "M1"), ("P", "M2")], "provider string, model_id string")
    existing = spark.createDataFrame([("P", "S2")], "provider string, sample_id string")
    got = [(r["sample_id"], r["ensembl_gene_id"], r["rnaseq_tpm"])
           for r in annotation.rsem_to_expression(results, manifest, models, existing).collect()]
    assert got == [("S1", "ENSG1", 1.0)]


def test_split_alterations(spark):
    rows = spark.createDataFrame([("P", "M1", "S1", "KRAS", "Amplification", "G12D"), ("P", "M1", "S1", "TP53", "-", "R175H"),
                                  ("P", "M2", "S2", "MYC", "Gain", "-"), ("P", "M3", "S3", "X", None, " ")],
                                 "provider string, model_id string, sample_id string, symbol string, "
                                 "copy_number_status string, amino_acid_change string")
    cna, mut, reg = annotation.split_alterations(rows)
    assert sorted(r["symbol"] for r in cna.collect()) == ["KRAS", "MYC"]
    assert sorted(r["symbol"] for r in mut.collect()) == ["KRAS", "TP53"]
    assert sorted((r["sample_id"], r["kind"]) for r in reg.collect()) == [("S1", "cna"), ("S1", "mutation"),
                                                                          ("S2", "cna")]


def test_pair_labels(spark):
    lines = spark.createDataFrame([
        ("d1", 1, "Data sheet"), ("d1", 2, "Cell line name:"), ("d1", 3, "Diagnosis"), ("d1", 4, "CCL-1"),
        ("d1", 5, "Neuroblastoma"), ("d1", 6, "See PMID: 1234567 and PMID 7654321"), ("d2", 1, "Diagnosis"),
    ], "doc_id string, line_no int, line string")
    overrides = spark.createDataFrame([("d2", "Diagnosis", "Osteosarcoma")], "doc_id string, label string, value string")
    got = sorted((r["doc_id"], r["label"], r["value"]) for r in pages.pair_labels(
        lines, ["Cell line name", "Diagnosis"], skip=["data sheet", "see pmid"], overrides=overrides).collect())
    assert got == [("d1", "Cell line name", "CCL-1"), ("d1", "Diagnosis", "Neuroblastoma"),
                   ("d1", "pubmed", "1234567"), ("d1", "pubmed", "7654321"), ("d2", "Diagnosis", "Osteosarcoma")]


def test_multi_contact_providers_and_dose_summary(spark):
    from tumorbank.operators import sheets

    sharing = spark.createDataFrame([("P", "M2", "a@x"), ("P", "M1", "a@x"), ("P", "M3", "b@x"), ("Q", "M9", "c@x"),
                                     ("P", "M4", None)], "provider string, model_id string, email string")
    got = sorted((r["provider"], r["contact"], r["models"], r["search_link"], r["contacts"])
                 for r in sheets.multi_contact_providers(sharing, link_prefix="find?ids=").collect())
    assert got == [("P", "a@x", ["M1", "M2"], "find?ids=M1,M2", 2), ("P", "b@x", ["M3"], "find?ids=M3", 2)]
    dosing = spark.createDataFrame([
        ("Cisplatin", "5 mg/kg, 7 mg/kg", "PO", "Progressive Disease"),
        ("Cisplatin", "10 ml", "iv", "stable disease"),
        ("Cisplatin", "unknown", "p.o.", "progressive disease"),
        ("Taxol", "20", "IV", None),
    ], "treatment_name string, treatment_dose string, administration_route string, treatment_response string")
    out = {r["drug"]: r for r in sheets.dose_summary(dosing).collect()}
    assert out["Cisplatin"]["rows"] == 2 and out["Cisplatin"]["mean_dose"] == 3.0
    assert out["Cisplatin"]["routes"] == ["oral"] and out["Cisplatin"]["responses"] == {"progressive disease": 2}
    assert out["Taxol"]["responses"] is None and out["Taxol"]["routes"] == ["iv"]


def test_locate_protein_changes(spark):
    muts = spark.createDataFrame([("m1", "BRAF", "p.V600E"), ("m2", "HER2", "S310F"), ("m3", "KRAS", "G13D"),
                                  ("m4", None, "G12D")], "id string, symbol string, amino_acid_change string")
    variants = spark.createDataFrame([("BRAF", "V600E", "7", 140753336, "c.1799T>A"),
                                      ("ERBB2", "p.S310F", "17", 39711955, "c.929C>T")],
                                     "symbol string, protein_change string, chromosome string, position long, "
                                     "coding_change string")
    aliases = spark.createDataFrame([("HER2", "NEU", 1), ("HER2", "ERBB2", 2)], "symbol string, alias string, rank int")
    got = {r["id"]: (r["located_chromosome"], r["located_position"], r["located_ref"], r["located_alt"],
                     r["located_by"]) for r in annotation.locate_protein_changes(muts, variants, aliases).collect()}
    assert got == {"m1": ("7", 140753336, "T", "A", "symbol"), "m2": ("17", 39711955, "C", "T", "alias 2"),
                   "m3": (None, None, None, None, None), "m4": (None, None, None, None, None)}
