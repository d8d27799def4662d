"""Each job against a DuckDB statement of what it returns, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, duck
from tumorbank.plans import oracles

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracles.CHECKED))
def test_matches_oracle(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    fn, sql = oracles.CHECKED[name]
    assert_same(fn(spark, data_dir), duck(data_dir), sql)
