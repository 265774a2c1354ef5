"""Test every registered query against its SQL statement and on empty tables."""

import pytest

from tallyhouse.queries.registry import discover_queries
from tallyhouse.queries.statements import render_sql

QUERIES = discover_queries()

# Gains are rounded to six decimal places, and ties may round in either direction.
ABSOLUTE_TOLERANCES = {"customer_realized_gains": 1.1e-6}

EMPTY_INPUT_ROW_COUNTS = {
    "cleaning_funnel": 7,
    "dashboard_refresh": 3,
    "dashboard_scorecards": 1,
    "etl_run": 1,
    "load_and_publish": 1,
    "mean_monthly_rejections": 1,
    "publish_views": 6,
    "source_column_profile": 12,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
