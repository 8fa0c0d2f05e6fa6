"""Compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest

from tallyroute import Warehouse
from tallyroute.reports import expected_sql, queries
from tallyroute.reports.settlement import draw_audit_sample
from tallyroute.schemas import FCT_DELIVERIES
from tests.building import make_staged_delivery
from tests.comparing import to_multiset, fetch_sql_rows


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward) -> str:
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.approx_monthly_reach, expected_sql.EXACT_MONTHLY_REACH),
        (queries.approx_rolling_addresses, expected_sql.EXACT_ROLLING_ADDRESSES),
    ],
    ids=["monthly", "rolling"],
)
def test_distinct_counts_are_within_four_percent(spark, folder, query, statement):
    estimated = sorted(query(spark, folder).collect())
    exact = sorted(fetch_sql_rows(folder, statement))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.04)


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark, export):
    data_dir = export(
        stg_deliveries=[make_staged_delivery("", address="", courier_id=None)]
    )
    assert {
        tuple(row)[1:]
        for row in queries.approx_monthly_reach(spark, data_dir).collect()
    } == {(1, 1, 0, 1)}


def test_monthly_reach_is_zero_for_empty_input(spark, empty):
    assert queries.approx_monthly_reach(spark, empty).collect() == [("all", 0, 0, 0, 0)]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = fetch_sql_rows(folder, expected_sql.SORTED_MONTHLY_AMOUNTS)
    amounts_by_month = {(year, month): amounts for year, month, amounts in exact}
    rows = queries.approx_order_quantiles(spark, folder).collect()
    assert len(rows) == 6 * len(amounts_by_month)
    for year, month, percentile, count, amount in rows:
        amounts = amounts_by_month[year, month]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = count / 200 + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_known_order_screening_has_no_false_negatives(spark, folder):
    screened = sorted(queries.screen_known_orders(spark, folder).collect())
    exact = sorted(fetch_sql_rows(folder, expected_sql.EXACTLY_KNOWN_ORDERS))
    assert [row[:2] for row in screened] == [row[:2] for row in exact]
    confusion_matrix = to_multiset(
        (is_known, row.maybe_known) for row, (*_, is_known) in zip(screened, exact)
    )
    assert set(confusion_matrix) <= {(True, True), (False, True), (False, False)}
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 5


def test_audit_sample_covers_all_strata_and_is_uniform_and_deterministic(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    strata = {
        tuple(key): orders
        for *key, orders in fetch_sql_rows(
            data_dir, expected_sql.ORDERS_PER_COURIER_MONTH
        )
    }
    sample = queries.sample_orders_for_audit(spark, data_dir).collect()
    samples_by_stratum = defaultdict(list)
    for row in sample:
        samples_by_stratum[row[:3]].append(row)
    for key, orders in strata.items():
        assert (
            sorted(row.draw_no for row in samples_by_stratum[key])
            == [1, 2, 3][: len(orders)]
        )
        assert len({row.order_id_dwh for row in samples_by_stratum[key]}) == len(
            samples_by_stratum[key]
        )
        assert sum(row.weight for row in samples_by_stratum[key]) == pytest.approx(
            len(orders)
        )
    relative_ranks = [
        (strata[row[:3]].index(row.order_id_dwh) + 0.5) / row.group_orders
        for row in sample
    ]
    assert mean(relative_ranks) == pytest.approx(0.5, abs=0.02)
    repartitioned_df = (
        Warehouse(spark, data_dir).read(FCT_DELIVERIES).repartition(3, "address")
    )
    assert to_multiset(draw_audit_sample(repartitioned_df).collect()) == to_multiset(
        sample
    )
