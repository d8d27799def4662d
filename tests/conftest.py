"""Shared fixtures: one local Spark session and the test tables named by TEST_DATA_DIR."""

from __future__ import annotations

import math
import os

import pytest

TABLES = ["patient", "patient_sample", "pdx_model", "cell_model", "model_validation", "molecular_sample",
          "platform", "gene_names", "mutation", "cna", "expression", "patient_treatment", "documents",
          "gene_listing", "cytoband", "annotator_log", "drug_dosing"]


@pytest.fixture(scope="session")
def spark():
    from tumorbank.session import local_session

    session = local_session("tumorbank-tests", cores="4", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)


def assert_same(spark_df, con, sql, cols=None):
    cols = cols or spark_df.columns
    a = rows_of_spark(spark_df, cols)
    b = rows_of_duck(con, sql, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = sorted(sa - sb, key=repr)[:5]
        only_duck = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}")
