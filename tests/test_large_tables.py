"""Steps whose cost must follow the rows, not the pairs or empty cells that they stand for."""

from __future__ import annotations

from tumorbank.operators.genes import overlapping_genes
from tumorbank.operators.rows import count_lines
from tumorbank.plans import study


def test_lines_are_counted_once_in_few_rows(spark):
    rows = spark.createDataFrame([("s", "f", i) for i in range(130)] * 2 + [("s", "g", 5), ("t", "f", 700), ("t", "f", None), ("t", "f", None)], "sample string, source_file string, line_no long")
    found = count_lines(rows, ["sample"])
    assert {r["sample"]: r["rows"] for r in found.collect()} == {"s": 131, "t": 2}


def test_points_keep_one_row_however_many_genes_they_meet(spark):
    genes = spark.createDataFrame([(i, f"G{i}", "chr1", 1_000_100 - i % 7, 3_000_000) for i in range(50)] + [(90, "far", "1", 9_000_000, 9_000_100), (91, "open", "1", 1, None)],
                                  "ncbi_gene_id long, approved_symbol string, chromosome string, start_position long, end_position long")
    points = spark.createDataFrame([("1", 1_000_000), ("1", 3_000_101), ("chr1", 2_000_000), (None, 5), ("1", None)], "chromosome string, at long")
    found = overlapping_genes(points, genes, "chromosome", "at")
    assert found.count() == 5
    got = {(r["chromosome"], r["at"]): [g["ncbi_gene_id"] for g in r["genes"]] for r in found.collect()}
    order = sorted(range(50), key=lambda i: (-(i % 7), i))
    assert got == {("1", 1_000_000): order, ("chr1", 2_000_000): order, ("1", 3_000_101): [], (None, 5): [], ("1", None): []}


def test_empty_matrix_cells_are_filled_as_stretches(spark):
    rows = [("p", "A", 1, "s1", 0.5), ("p", "A", 1, "s4", 2.0), ("p", "B", 2, "s0", 1.0), ("p", "C", 3, "s2", 3.0), ("p", "C", 3, "s3", 4.0), ("q", "A", 1, "s9", 5.0)]
    lines, heads = study.matrix_file(spark.createDataFrame(rows, "provider string, hugo_symbol string, entrez_gene_id long, sample_id string, value double"))
    assert sorted(map(tuple, lines.collect())) == [("p", "A\t1\tNA\t0.5\tNA\tNA\t2.0"), ("p", "B\t2\t1.0\tNA\tNA\tNA\tNA"), ("p", "C\t3\tNA\tNA\t3.0\t4.0\tNA"), ("q", "A\t1\t5.0")]
    assert dict(map(tuple, heads.collect()))["p"] == "Hugo_Symbol\tEntrez_Gene_Id\ts0\ts1\ts2\ts3\ts4\n"
    assert "try_element_at" not in lines._jdf.queryExecution().optimizedPlan().toString()
