"""Every job with a SQL statement returns what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from dabba import jobs, sql_specs
from tests.compare import assert_same
from tests.conftest import data_root

SPECS = sql_specs.all_specs()


@pytest.mark.parametrize("name", sorted(SPECS))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, SPECS[name])


ODD_DIR = os.path.join(data_root(), "odd")


@pytest.mark.skipif(not os.path.isdir(ODD_DIR), reason="no odd-row tables")
@pytest.mark.parametrize("name", sorted(SPECS))
def test_job_matches_sql_on_odd_rows(spark, name):
    df = getattr(jobs, name)(spark, ODD_DIR)
    assert_same(df, ODD_DIR, SPECS[name])
