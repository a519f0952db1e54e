"""Each query against its DuckDB statement on the small tables and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from conftest import DATA_ROOT
from oracle import diff, duck_rows, duck_types, spark_rows, spark_types
from registry import oracle_cases

CASES = oracle_cases()
FOLDERS = [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(DATA_ROOT, d))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    run, sql = CASES[name]
    base = os.path.join(DATA_ROOT, folder)
    df = run(spark, base)
    assert spark_types(df) == duck_types(base, sql)
    got = spark_rows(df)
    want = duck_rows(base, sql)
    assert got == want, diff(got, want)
