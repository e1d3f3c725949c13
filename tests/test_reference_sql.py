"""Every job against its DuckDB reference statement on the stored tables."""

import pytest

from candlestack.plans import jobs, reference_sql
from tests.comparison import duckdb_frame, mismatches

NAMES = sorted(reference_sql.BY_QUERY)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    actual = getattr(jobs, name)(spark, tables).toPandas()
    expected = duckdb_frame(tables, reference_sql.BY_QUERY[name])
    assert mismatches(actual, expected) == []


def test_custom_start_hour_matches_reference(spark, data_root):
    tables = f"{data_root}/sf0.01"
    actual = jobs.sessions_custom_start(spark, tables, start_hour=3).toPandas()
    expected = duckdb_frame(tables, reference_sql.SESSION_METRICS_FROM_0300)
    assert mismatches(actual, expected) == []
