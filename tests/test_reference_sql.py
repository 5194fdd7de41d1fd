"""Every report with reference SQL equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans.reference import reference_sql, reference_sql_names
from tests.compare import diff, duck

NAMES = reference_sql_names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    assert diff(getattr(jobs, name)(spark, folder), con, reference_sql(name)) is None
