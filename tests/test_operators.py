"""Compare the generic operators with brute-force results on skewed data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, desc, desc_nulls_last, spark_partition_id

from tallyroute.operators.apportion import apportion
from tallyroute.operators.bloom import build_bloom_filter, probe_bloom_filter
from tallyroute.operators.components import find_linked_groups
from tallyroute.operators.constraints import ConstraintError, assert_no_violations
from tallyroute.operators.joins import fits_broadcast, null_safe_join, lookup_join
from tallyroute.operators.numbering import number_rows, number_unkeyed_rows
from tallyroute.operators.paging import SortKey, get_page
from tallyroute.operators.upsert import upsert
from tallyroute.operators.windows import (
    SlicedWindow,
    group_sum,
    next_row,
    previous_row,
    running_sum,
)
from tallyroute.runtime import create_literal_df, temporary_settings
from tests.comparing import to_multiset
from tests.conftest import LARGE_DATA_SETTINGS


def make_bigint_df(spark, rows, *columns):
    return create_literal_df(spark, rows, dict.fromkeys(columns, "bigint"))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 500 END AS key"
    )


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_join_matches_unsalted_join(
    spark, skewed, as_if_large, how, match_nulls
):
    lookup_df = spark.range(-1, 300).selectExpr(
        "int(nullif(id, -1)) AS key", "id * 10 AS value"
    )
    expected_df = (
        null_safe_join(skewed, lookup_df, ["key"], how)
        if match_nulls
        else skewed.join(lookup_df, "key", how)
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, match_nulls=match_nulls)
    assert to_multiset(salted_df.select(expected_df.columns).collect()) == to_multiset(
        expected_df.collect()
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS value")
    assert not fits_broadcast(lookup_df)
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) > 3000
    assert max_partition_size(lookup_join(skewed, lookup_df, ["key"])) < 1900


def test_sliced_window_splits_hot_key(skewed, as_if_large):
    sliced_df = SlicedWindow(["key"], ["id"]).slice(skewed)
    assert (
        max(
            row["count"] for row in sliced_df.groupBy("key", "_slice").count().collect()
        )
        < 1900
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 1, 1, 2]), st.none() | st.integers(-9, 9)),
        max_size=40,
    )
)
def test_sliced_window_matches_python_reference(spark, pairs):
    rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    expected = []
    for key in {key for key, _ in pairs}:
        group = [row for row in rows if row[0] == key]
        values = [value for *_, value in group]
        total = (
            sum(filter(None, values))
            if any(value is not None for value in values)
            else None
        )
        padded_structs = [None, *((value,) for value in values), None]
        running_totals = accumulate(value or 0 for value in values)
        expected += [
            (*row, *window_values, total)
            for row, *window_values in zip(
                group, running_totals, padded_structs, padded_structs[2:]
            )
        ]
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        actual_df = SlicedWindow(["key"], ["place"]).compute(
            make_bigint_df(spark, rows, "key", "place", "value"),
            running=running_sum("value"),
            before=previous_row("value"),
            after=next_row("value"),
            total=group_sum("value"),
        )
        assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_rows_are_numbered_in_order_across_partitions(skewed, as_if_large):
    sorted_df = skewed.orderBy("key", desc("id"))
    numbered_rows = number_rows(sorted_df, "place", first=7).orderBy("place").collect()
    assert [(row.id, row.place) for row in numbered_rows] == [
        (row.id, n) for n, row in enumerate(sorted_df.collect(), 7)
    ]


def test_only_null_key_rows_are_numbered(skewed):
    numbered_rows = number_unkeyed_rows(skewed, "key", "place").collect()
    assert sorted(row.place for row in numbered_rows if row.key is None) == list(
        range(1, 1001)
    )
    assert {row.place for row in numbered_rows if row.key is not None} == {None}


@pytest.mark.parametrize("offset", [0, 950, 1001, 4990, 5980, 7000])
def test_pagination_at_small_and_large_offsets(skewed, as_if_large, offset):
    sort_order = [desc_nulls_last("key"), asc("id")]
    indexed_ids = list(
        enumerate(row.id for row in skewed.orderBy(*sort_order).collect())
    )
    page_df = get_page(
        skewed, [SortKey("key", descending=True), SortKey("id")], offset, 50, "place"
    )
    page_rows = page_df.collect()
    assert not page_df.inputFiles()
    assert (
        sorted((row.place, row.id) for row in page_rows)
        == indexed_ids[offset : offset + 50]
    )


@pytest.mark.parametrize(
    "units, weights",
    [(100, [1, 1, 1]), (7, [0, 0]), (10**14 - 1, [10**14 - 1, 10**13 + 7, 0, 3])],
)
def test_apportion_matches_exact_largest_remainder_allocation(spark, units, weights):
    effective_weights = weights if any(weights) else [1] * len(weights)
    exact_shares = [
        Fraction(units * weight, sum(effective_weights)) for weight in effective_weights
    ]
    expected = [int(share) for share in exact_shares]
    for i in sorted(range(len(exact_shares)), key=lambda i: -(exact_shares[i] % 1))[
        : units - sum(expected)
    ]:
        expected[i] += 1
    weights_df = make_bigint_df(
        spark, [(None, *row) for row in enumerate(weights)], "key", "id", "weight"
    )
    budget_df = make_bigint_df(
        spark,
        [(None, units, sum(weights), len(weights))],
        "key",
        "units",
        "total_weight",
        "row_count",
    )
    assert [
        row.part
        for row in apportion(weights_df, budget_df, ["key"], "id")
        .orderBy("id")
        .collect()
    ] == expected


def test_connected_components_handle_long_chains_and_hubs(spark, as_if_large):
    chain = random.Random(1).sample(range(1000, 2000), 200)
    edges = [
        (member, link + step) for link, member in enumerate(chain) for step in (0, 1)
    ]
    edges += [(member, -1) for member in range(300)] * 2 + [
        (5, -2),
        (5000, -3),
        (5000, -4),
    ]
    component_rows = find_linked_groups(
        make_bigint_df(spark, edges, "member", "link")
    ).collect()
    assert {row.member: tuple(row)[1:] for row in component_rows} == {
        **dict.fromkeys(chain, (min(chain), 200, 201)),
        **dict.fromkeys(range(300), (0, 300, 2)),
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(40_000).selectExpr("id", "concat('order-', id) AS key")
    probed_df = probe_bloom_filter(
        ids_df, "key", build_bloom_filter(ids_df.where("id < 20000"), "key"), "hit"
    )
    hits = Counter(row.id < 20_000 for row in probed_df.where("hit").collect())
    assert hits[True] == 20_000
    assert hits[False] < 200


def test_upsert_overwrites_with_null_and_preserves_other_columns(spark):
    target_df = make_bigint_df(
        spark,
        [(1, None, 5), (2, 20, 5), (3, 30, None), (4, 40, 5)],
        "id",
        "key",
        "value",
    )
    updates_df = make_bigint_df(
        spark, [(None, 6), (20, None), (30, None), (50, None)], "key", "value"
    )
    assert to_multiset(upsert(target_df, updates_df, ["key"]).collect()) == to_multiset(
        [
            (1, None, 6, "updated"),
            (2, 20, None, "updated"),
            (3, 30, None, "unchanged"),
            (4, 40, 5, "unchanged"),
            (None, 50, None, "inserted"),
        ]
    )


def test_error_reports_only_violated_constraints(spark):
    with pytest.raises(ConstraintError) as exc_info:
        assert_no_violations(
            "some.table", {"kept": spark.range(0), "broken": spark.range(3)}
        )
    assert exc_info.value.violations == {"broken": 3}
