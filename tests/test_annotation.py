"""Gene annotation operators on small hand-built gene, cytoband and variant tables, including odd rows."""

from __future__ import annotations

import math

from tumorbank.operators import annotation as ops


def _genes(spark):
    return spark.createDataFrame([
        (7157, "TP53", "P53|LFS1", "17", "-", 7661779, 7687538),
        (3845, "KRAS", "KRAS2|RASK2", "12", "-", 25205246, 25250929),
        (1, "A1BG", "SHARED", "19", "-", None, None),
        (2, "A2M", "SHARED|S863-7", "12", "-", 9067664, 9116229),
    ], "ncbi_gene_id long, symbol string, synonyms string, chromosome string, strand string, "
       "start_position long, end_position long")


def test_lift_by_entrez(spark):
    rows = spark.createDataFrame([("tp53 ", None), ("RASK2", None), ("SHARED", None), ("X", 2), ("nothing", None)],
                                 "symbol string, ncbi_gene_id long")
    got = {r["symbol"]: (r["ncbi_gene_id"], r["lifted_by"], r["gene_start"])
           for r in ops.lift_by_entrez(rows, _genes(spark)).collect()}
    assert got == {"tp53 ": (7157, "symbol", 7661779), "RASK2": (3845, "synonym", 25205246),
                   "SHARED": (None, "none", None), "X": (2, "delivered", 9067664), "nothing": (None, "none", None)}


def _bands(spark):
    return spark.createDataFrame([("chr7", 0, 100, "q31.1"), ("chr7", 100, 200, "q31.2"), ("chr7", 200, 300, "q32.1"),
                                  ("chr7", 300, 400, "q32.1"), ("chrX", 0, 50, "p11.2")],
                                 "chromosome string, start_pos long, end_pos long, cytoband string")


def test_lift_by_cytoband(spark):
    rows = spark.createDataFrame([("a", "7q31.1-q31.2"), ("b", "7q31.2"), ("c", "7q31.1-q32.1"), ("d", "Xp11.2"),
                                  ("e", None), ("f", "7p15")], "id string, map_location string")
    got = {r["id"]: (r["band_start"], r["band_end"]) for r in ops.lift_by_cytoband(rows, _bands(spark)).collect()}
    assert got == {"a": (0, 200), "b": (100, 200), "c": (None, None), "d": (0, 50), "e": (None, None),
                   "f": (None, None)}


def test_gene_locations(spark):
    genes = spark.createDataFrame([(1, "G1", "7", "7q31.2", "ENSG1"), (2, "G2", "7", "7q31.1", None),
                                   (3, "G1", "7", None, "ENSG3"), (4, "G4", "7", "7q32.1", None)],
                                  "ncbi_gene_id long, symbol string, chromosome string, map_location string, "
                                  "ensembl_gene_id string")
    coords = spark.createDataFrame([("ENSG1", 5, 9, "-"), ("ENSG3", 1, 2, "+")],
                                   "ensembl_gene_id string, start long, end long, strand string")
    got = {r["symbol"]: (r["ncbi_gene_id"], r["start"], r["end"], r["strand"])
           for r in ops.gene_locations(genes, coords, _bands(spark)).collect()}
    assert got == {"G1": (1, 5, 9, "-"), "G2": (2, 0, 100, "+")}


def test_merge_reannotation(spark):
    v = spark.createDataFrame([(10, "1", 5, "A", "G", "old", "x"), (11, "1", 6, "C", "T", "keep", "y")],
                              "read_depth long, chromosome string, seq_start_position long, ref_allele string, "
                              "alt_allele string, consequence string, symbol string")
    a = spark.createDataFrame([(10, "1", 5, "A", "G", "new", "x")],
                              "read_depth long, chromosome string, seq_start_position long, ref_allele string, "
                              "alt_allele string, consequence string, symbol string")
    got = {r["seq_start_position"]: (r["consequence"], r["consequence_delivered"], r["changed"])
           for r in ops.merge_reannotation(v, a, ["consequence", "symbol"]).collect()}
    assert got == {5: ("new", "old", ["consequence"]), 6: ("keep", "keep", [])}


def test_matrix_to_facts(spark):
    m = spark.createDataFrame([("TP53", "1", None), ("KRAS", "-1", "NA")], "gene string, S1 string, S2 string")
    got = {(r["symbol"], r["sample_id"]): r for r in ops.matrix_to_facts(m, "gene", "cna", "p").collect()}
    assert set(got) == {("TP53", "S1"), ("KRAS", "S1"), ("KRAS", "S2")}
    assert got[("TP53", "S1")]["fold_change"] == 2.0
    assert math.isclose(got[("TP53", "S1")]["log10r_cna"], 0.30103, rel_tol=1e-5)
    assert got[("KRAS", "S2")]["log2r_cna"] is None


def test_failed_variants(spark):
    log = spark.createDataFrame([("WARNING: chr10 100 100 A/G failed",), ("chr2 5 6 AC/- bad",),
                                 ("chr10 100 100 A/G failed again",), ("X 7 7 G/T",), ("no variant here",)],
                                "value string")
    got = [(r["chromosome"], r["start"], r["ref"], r["alt"]) for r in ops.failed_variants(log).collect()]
    assert got == [("2", 5, "AC", "-"), ("10", 100, "A", "G"), ("X", 7, "G", "T")]
