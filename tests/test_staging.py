"""Tests for decoding and staging feed pages. The malformed pages are synthetic."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tallyroute.plans import expected_sql, queries
from tallyroute.plans.loads import commit_loads
from tallyroute.plans.staging import stage_courier_pages, stage_delivery_pages
from tallyroute.schemas import COURIER_PAGES, DELIVERY_PAGES, QUARANTINE, STG_DELIVERIES
from tallyroute.sources.feeds import DELIVERY_FEED
from tallyroute.sources.pages import decode_pages
from tallyroute.warehouse.cursors import STAGE_COURIERS, STAGE_DELIVERIES
from tests.building import RUN_DATE, cursor, page, record
from tests.comparing import assert_matches_sql, fetch_sql_rows

# (field name, raw JSON value, expected parsed value or rejection reason)
FIELD_CASES = [
    ("sum", "1024.005", Decimal("1024.01")),
    ("sum", '"-310.125"', Decimal("-310.13")),
    ("sum", "0.004999999999999999999", Decimal("0.00")),
    ("sum", "1.5e3", Decimal("1500.00")),
    ("sum", "999999999999.994", Decimal("999999999999.99")),
    ("sum", "999999999999.995", "overflow:sum"),
    ("sum", '"12,50"', "bad_number:sum"),
    ("sum", "true", "bad_number:sum"),
    ("rate", '"-1"', -1),
    ("rate", "4.5", "bad_number:rate"),
    ("rate", "2147483648", "bad_number:rate"),
    ("order_ts", '"2024-03-10 02:30:00.5"', datetime(2024, 3, 10, 2, 30, 0, 500_000)),
    ("order_ts", '"2023-02-29 10:00:00"', "bad_time:order_ts"),
    ("order_ts", '"2024-03-10 10:00:60"', "bad_time:order_ts"),
    ("order_ts", '"2024-03-10 10:00:00Z"', "bad_time:order_ts"),
    ("order_id", json.dumps("\U0001f6b2" * 30), "\U0001f6b2" * 30),
    ("order_id", json.dumps("x" * 31), "too_long:order_id"),
    ("order_id", '"first", "order_id": "last"', "last"),
]


def test_fields_are_parsed_with_strict_validation_and_exact_precision(warehouse_of):
    pages = [page(f'[{{"{field}": {raw_json}}}]') for field, raw_json, _ in FIELD_CASES]
    decoded_df = decode_pages(
        warehouse_of(delivery_pages=pages).read(DELIVERY_PAGES), DELIVERY_FEED
    )
    rows = decoded_df.withColumnRenamed("order_sum", "sum").orderBy("page_id").collect()
    assert [
        (field, raw_json, row.reason or row[field])
        for row, (field, raw_json, _) in zip(rows, FIELD_CASES)
    ] == FIELD_CASES


@pytest.mark.parametrize("data", ["sample", "awkward", "unreadable_cursors"])
@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.stage_couriers, expected_sql.NEWLY_STAGED_COURIERS, "stg_couriers"),
        (
            queries.stage_deliveries,
            expected_sql.NEWLY_STAGED_DELIVERIES,
            "stg_deliveries",
        ),
    ],
    ids=["couriers", "deliveries"],
)
def test_staged_rows_match_sql_and_get_increasing_ids(
    spark, request, as_if_large, data, query, statement, table
):
    data_dir = request.getfixturevalue(data)
    staged_df = query(spark, data_dir)
    assert_matches_sql(staged_df.drop("id"), data_dir, statement)
    ids = [
        *fetch_sql_rows(data_dir, f"SELECT max(id) FROM {table}")[0],
        *(row.id for row in sorted(staged_df.collect())),
    ]
    assert len(ids) > 1 and ids == sorted(set(ids))


def test_rejected_records_and_pages_are_quarantined_exactly_once(warehouse_of):
    pages = [
        page(
            [
                record("a"),
                None,
                record("b", rate="five"),
                record("c", "2024-03-31 00:00:00"),
            ]
        ),
        page('{"error": "busy"}', offset=4),
        page("refused", offset=4, status=400),
        page([record("d")], offset=50),
    ]
    warehouse = warehouse_of(delivery_pages=pages)
    first_load = stage_delivery_pages(
        warehouse, warehouse.read(DELIVERY_PAGES), RUN_DATE
    )
    assert (first_load.added, first_load.left_out) == (
        1,
        {"outside_window": 1, "rejected": 5},
    )

    reopened = warehouse.reopen()
    commit_loads(
        reopened,
        stage_delivery_pages(reopened, reopened.read(DELIVERY_PAGES), RUN_DATE),
    )
    assert [
        (row.order_id, row.load_date) for row in reopened.read(STG_DELIVERIES).collect()
    ] == [("a", RUN_DATE)]
    assert reopened.reopen().saved_cursor(STAGE_DELIVERIES) == datetime(2024, 3, 25, 12)
    quarantined_rows = reopened.read(QUARANTINE).collect()
    assert Counter(row.reason for row in quarantined_rows) == {
        "not_an_object": 1,
        "bad_number:rate": 1,
        "outside_window": 1,
        "unusable_page": 2,
        "after_end_marker": 1,
    }
    assert any("five" in row.record for row in quarantined_rows)


def test_courier_staging_resumes_mid_page_and_assigns_ids_above_dimension_cursor(
    warehouse_of,
):
    roster = [{"_id": f"c{i}"} for i in range(5)]
    warehouse = warehouse_of(
        courier_pages=[
            page(roster[:3]),
            page(roster[3:], offset=3),
            page([], offset=5),
        ],
        srv_wf_settings=[
            cursor("stg_couriers", "2", "last_courier_id"),
            cursor("dds_dm_couriers", "90", "last_load_id"),
        ],
    )
    first_load = stage_courier_pages(warehouse, warehouse.read(COURIER_PAGES), RUN_DATE)
    commit_loads(warehouse, first_load)
    assert sorted((row.id, row.courier_id) for row in first_load.rows.collect()) == [
        (91, "c2"),
        (92, "c3"),
        (93, "c4"),
    ]

    second_load = stage_courier_pages(
        warehouse, warehouse.read(COURIER_PAGES), RUN_DATE
    )
    commit_loads(warehouse, second_load)
    assert (second_load.added, warehouse.reopen().saved_cursor(STAGE_COURIERS)) == (
        0,
        5,
    )


def test_decode_requires_single_json_array_and_tolerates_duplicate_keys(warehouse_of):
    duplicate_key_json = '{"order_id": "a \\" 1e5", "x": 1, "x": 2}'
    bodies = [
        '[{"order_id":"a"}],"next":50',
        '[{"order_id":"a"}],[]',
        '[{"order_id":"a"}]]',
        f"[{duplicate_key_json}, 01]",
        f'[{duplicate_key_json}, 7, "{{}}", {{"order_id": "b", "sum": 999999999999.994999}}]',
    ]
    decoded_df = decode_pages(
        warehouse_of(delivery_pages=list(map(page, bodies))).read(DELIVERY_PAGES),
        DELIVERY_FEED,
    )
    assert [
        (row.reason, row.order_id, row.order_sum)
        for row in decoded_df.orderBy("page_id", "pos").collect()
    ] == [
        *[("unusable_page", None, None)] * 4,
        (None, 'a " 1e5', None),
        *[("not_an_object", None, None)] * 2,
        (None, "b", Decimal("999999999999.99")),
    ]
