"""Compare the column names, types and rows of every SQL-expressible query with its reference SQL."""

import pytest

from tallyroute.catalog import discover_queries
from tallyroute.plans import expected_sql as plans_sql
from tallyroute.plans import step_expected_sql as steps_sql
from tallyroute.quality import expected_sql as quality_sql
from tallyroute.reports import expected_sql as reports_sql
from tallyroute.streaming import expected_sql as streaming_sql
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (plans_sql, steps_sql, quality_sql, reports_sql, streaming_sql)
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample, name):
    assert_matches_sql(QUERIES[name](spark, sample), sample, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward, as_if_large, name
):
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "create_layer_tables",
        "plan_pending_loads",
        "refresh_warehouse",
        "split_late_rows",
    ],
)
def test_malformed_cursors_are_treated_as_missing(spark, unreadable_cursors, name):
    assert_matches_sql(
        QUERIES[name](spark, unreadable_cursors), unreadable_cursors, STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "create_layer_tables",
        "export_feed_pages",
        "gate_fact_batch",
        "linked_order_groups",
        "plan_pending_loads",
        "refresh_warehouse",
        "replay_daily_loads",
        "restart_star_load",
        "settlement_rollup",
        "split_late_rows",
        "stream_courier_ledger",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), empty, STATEMENTS[name])
