"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_over, reference_sql
from lapsekit import catalog

SQL = reference_sql()
NAMES = sorted(SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_sf001(spark, sf001, name):
    report = diff(getattr(catalog, name)(spark, sf001), duckdb_over(sf001), SQL[name])
    assert report is None, report


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    report = diff(getattr(catalog, name)(spark, odd), duckdb_over(odd), SQL[name])
    assert report is None, report
