"""Tests for repeated fetches, recovery from interrupted runs, and settlement of late-arriving orders."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallyroute import Warehouse
from tallyroute.plans import expected_sql, queries
from tallyroute.plans.late import load_late_facts
from tallyroute.plans.quarantine import read_quarantine, summarize_rejections
from tallyroute.plans.rebuild import rebuild
from tallyroute.plans.refresh import refresh, stage_new_pages
from tallyroute.plans.settle import publish_unsettled, settle
from tallyroute.plans.setup import create_tables
from tallyroute.schemas import (
    COURIER_LEDGER,
    FCT_DELIVERIES,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_SETTINGS,
)
from tallyroute.streaming.runs import backfill_stream
from tallyroute.streaming.star import feed_star
from tallyroute.warehouse.cursors import READ_DELIVERY_PAGES
from tests.building import (
    RUN_DATE,
    cursor,
    make_fact,
    page,
    record,
    make_staged_delivery,
    make_staged_courier,
)
from tests.comparing import assert_matches_sql, fetch_sql_rows

NOVEMBER = "2023-11-05 10:00:00"


def test_end_marker_applies_to_pages_landed_in_later_runs(spark, export):
    pages = [
        page([record("a")]),
        page([], offset=1),
        page([record("today", "2024-03-31 08:00:00")], fetch=2),
    ]
    warehouse = Warehouse.scratch(spark)
    for landed_pages in (
        pages,
        [*pages, page([record("b", "2024-03-26 12:00:00")], offset=50)],
    ):
        refresh(
            warehouse,
            RUN_DATE,
            landed=Warehouse(spark, export(delivery_pages=landed_pages)),
        )
        assert [
            row.courier_reward_sum for row in warehouse.read(COURIER_LEDGER).collect()
        ] == [Decimal("209.50")]


def test_future_timestamp_and_failure_before_cursor_commit_create_no_duplicates(
    spark, export, warehouse_of, stop_at
):
    warehouse = warehouse_of()
    pages = [
        page(
            [
                record("a"),
                record("typo", "2042-03-25 12:00:00"),
                record("today", "2024-03-31 08:00:00"),
            ]
        )
    ]
    stop_at(STG_SETTINGS, published=False)
    with pytest.raises(InterruptedError):
        stage_new_pages(
            warehouse, Warehouse(spark, export(delivery_pages=pages)), RUN_DATE
        )
    landed = Warehouse(
        spark, export(delivery_pages=[*pages, page([record("b")], fetch=2)])
    )
    for run_date in (RUN_DATE, date(2024, 4, 1), date(2024, 4, 2)):
        stage_new_pages(warehouse.reopen(), landed, run_date)

    reopened = warehouse.reopen()
    assert reopened.saved_cursor(READ_DELIVERY_PAGES) == 2
    assert [
        row.order_id for row in reopened.read(STG_DELIVERIES).orderBy("id").collect()
    ] == ["a", "b", "today"]
    assert sorted(row.order_id for row in read_quarantine(reopened).collect()) == [
        "today",
        "typo",
    ]


def test_interrupted_rebuild_completes_on_retry(spark, warehouse_of, stop_at):
    source = warehouse_of(
        stg_deliveries=[make_staged_delivery("a"), make_staged_delivery("b")],
        stg_couriers=[make_staged_courier("ann")],
    )
    warehouse = Warehouse.scratch(spark)
    staging_dfs = (source.read(STG_DELIVERIES), source.read(STG_COURIERS))
    warehouse.table(COURIER_LEDGER).create()
    stop_at(COURIER_LEDGER, published=False)
    with pytest.raises(InterruptedError):
        rebuild(warehouse.reopen(), *staging_dfs)
    assert warehouse.reopen().read(FCT_DELIVERIES).count() == 2
    rebuild(warehouse.reopen(), *staging_dfs)
    assert [
        row.orders_count for row in warehouse.reopen().read(COURIER_LEDGER).collect()
    ] == [2]


@pytest.mark.parametrize("job", ["late load", "rebuild", "stream"])
def test_unknown_dimension_key_blocks_fact_append(warehouse_of, monkeypatch, job):
    source = warehouse_of(stg_deliveries=[make_staged_delivery("a", NOVEMBER)])
    warehouse = Warehouse.scratch(source.spark)
    create_tables(warehouse, source, [STG_DELIVERIES])
    create_tables(warehouse)
    invalid_keys_df = warehouse.spark.sql(
        "SELECT 'ann' AS courier_id, 99L AS courier_id_dwh"
    )
    monkeypatch.setattr(
        "tallyroute.plans.dimensions.key_map", lambda *_: invalid_keys_df
    )
    deliveries_df = warehouse.read(STG_DELIVERIES)
    jobs = {
        "late load": lambda: load_late_facts(warehouse, RUN_DATE),
        "rebuild": lambda: rebuild(
            warehouse, deliveries_df, warehouse.read(STG_COURIERS)
        ),
        "stream": lambda: backfill_stream(
            [deliveries_df], "id", lambda stream: feed_star(warehouse, stream), runs=1
        ),
    }
    with pytest.raises(Exception, match="unknown courier_id_dwh: 1"):
        jobs[job]()
    assert warehouse.reopen().read(FCT_DELIVERIES).isEmpty()


def test_settle_filters_out_paid_orders_before_shuffle_joins(
    spark, warehouse_of, as_if_large, monkeypatch
):
    """Of 400 paid orders, one is missing from dm_orders and one is duplicated under a key that no fact references."""
    paid_deliveries = [
        make_staged_delivery(f"paid-{i}", NOVEMBER, address=f"Hill, {i}")
        for i in range(1, 401)
    ]
    orders = [
        {"order_id_dwh": i, "order_id_source": f"paid-{i}"} for i in range(2, 401)
    ]
    warehouse = warehouse_of(
        delivery_pages=[
            page([record("refused", NOVEMBER), record("skipped", NOVEMBER)])
        ],
        stg_deliveries=[
            *paid_deliveries,
            make_staged_delivery("skipped", NOVEMBER),
            make_staged_delivery(None, NOVEMBER),
        ],
        srv_wf_settings=[cursor("dds_fct_deliveries", "2024-03-01 00:00:00")],
        dm_orders=[*orders, {"order_id_dwh": 0, "order_id_source": "paid-2"}],
        dm_couriers=[{"courier_id_source": "ann", "name": "Ann"}],
        fct_deliveries=[
            make_fact(1, NOVEMBER, delivery_ts=NOVEMBER, address=row["address"])
            for row in paid_deliveries
        ],
    )
    dataframe_cls = type(spark.range(0))
    join_input_counts = []
    original_join = dataframe_cls.join

    def counting_join(left, right, *args):
        is_broadcast_filter = "bits" in right.columns
        if not is_broadcast_filter:
            staged_inputs = (
                df for df in (left, right) if {"order_id", "address"} <= set(df.columns)
            )
            join_input_counts.extend([df.count() for df in staged_inputs])
        return original_join(left, right, *args)

    monkeypatch.setattr(dataframe_cls, "join", counting_join)
    refresh_result, settled_df = settle(warehouse, RUN_DATE)
    assert refresh_result.late_rows == 2
    assert [(row.late_orders, row.orders_count) for row in settled_df.collect()] == [
        (2, 402)
    ]
    assert 0 < max(join_input_counts) < 40


def test_late_orders_in_closed_month_are_paid_once_after_interruption(
    warehouse_of, stop_at
):
    """Cover three November orders: a fact with no order dimension row, a staged row and a quarantined record."""
    paid_delivery = make_staged_delivery("paid", NOVEMBER)
    settlement_period = {"settlement_year": 2023, "settlement_month": 11}
    warehouse = warehouse_of(
        delivery_pages=[
            page([record("refused", "2023-11-07 10:00:00")] * 2 + [record("new")])
        ],
        stg_deliveries=[
            paid_delivery,
            make_staged_delivery(
                "skipped", "2023-11-06 10:00:00", load_date="2023-12-01"
            ),
        ],
        srv_wf_settings=[cursor("dds_fct_deliveries", "2024-03-01 00:00:00")],
        dm_couriers=[{"courier_id_source": "ann", "name": "Ann"}],
        fct_deliveries=[
            make_fact(
                1,
                NOVEMBER,
                delivery_ts=NOVEMBER,
                address=paid_delivery["address"],
                tip_sum=10,
            )
        ],
        dm_courier_ledger=[
            {
                "courier_id": courier_id,
                "courier_reward_sum": reward,
                **settlement_period,
            }
            for courier_id, reward in ((1, 100), (1, 209.5), (None, 5))
        ],
    )
    stop_at(STG_SETTINGS, published=True)
    with pytest.raises(InterruptedError):
        settle(warehouse, RUN_DATE)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tallyroute.plans.settle.publish_unsettled", lambda *_: None)
        settle(warehouse.reopen(), RUN_DATE)

    [row] = settle(warehouse.reopen(), RUN_DATE)[1].collect()
    assert (
        row.late_orders,
        row.orders_count,
        row.reward_before,
        row.courier_reward_sum,
    ) == (2, 3, 209.5, 628.5)
    reopened = warehouse.reopen()
    assert publish_unsettled(reopened).isEmpty()
    ledger_rows = reopened.read(COURIER_LEDGER).collect()
    assert (
        sorted(row.courier_reward_sum for row in ledger_rows) == [5, 209.5, 628.5]
        and len({row.id for row in ledger_rows}) == 3
    )
    assert (
        Counter(row.order_id for row in reopened.read(STG_DELIVERIES).collect())[
            "refused"
        ]
        == 1
    )


def test_rejection_summary_counts_duplicates_but_sums_amounts_once(warehouse_of):
    old_record = record("old", NOVEMBER)
    conflicting_records = [record("torn"), record("torn", rate=1, sum=5)]
    warehouse = warehouse_of(
        delivery_pages=[
            page(
                [
                    old_record,
                    old_record,
                    *conflicting_records,
                    record("bad", rate="x"),
                    7,
                ]
            ),
            page("no", 6, 400),
            page([old_record, old_record], 50),
        ],
        courier_pages=[page("<html>")],
        stg_deliveries=[
            make_staged_delivery(
                "late", NOVEMBER, load_date="2023-11-06", tip_sum=None
            ),
            make_staged_delivery(None),
        ],
    )
    for _ in range(2):
        refresh(warehouse, RUN_DATE)
    assert sorted(summarize_rejections(warehouse).collect()) == [
        ("load_fact_deliveries", "conflicting_order", 2, 1005, 20),
        ("load_fact_deliveries", "late", 1, 1000, 0),
        ("load_fact_deliveries", "null_order", 1, 1000, 10),
        ("stage_couriers", "unusable_page", 1, None, None),
        ("stage_deliveries", "after_end", 1, None, None),
        ("stage_deliveries", "bad_value", 1, None, None),
        ("stage_deliveries", "outside_window", 2, 1000, 10),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_quarantine_summary_matches_sql_and_counts_all_late_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    summary_df = queries.summarize_quarantine(spark, data_dir).select(
        "job", "reason", "refused"
    )
    assert_matches_sql(
        summary_df.where("job LIKE 'stage%'"), data_dir, expected_sql.STAGING_REFUSALS
    )
    all_staged_sql = f"(FROM stg_deliveries UNION ALL BY NAME FROM ({expected_sql.NEWLY_STAGED_DELIVERIES}))"
    status_sql = expected_sql.SPLIT_LATE_ROWS.replace(
        "FROM stg_deliveries", f"FROM {all_staged_sql}"
    )
    [(late_count,)] = fetch_sql_rows(
        data_dir, f"SELECT count(*) FROM ({status_sql}) WHERE status = 'late'"
    )
    assert summary_df.where("reason = 'late'").first().refused == late_count


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_recovered_records_match_sql_and_get_increasing_ids(
    spark, request, as_if_large, data
):
    data_dir = request.getfixturevalue(data)
    recovered_df = queries.stage_late_records(spark, data_dir)
    assert_matches_sql(
        recovered_df.drop("id"), data_dir, expected_sql.RECOVERED_LATE_RECORDS
    )
    ids = [
        *fetch_sql_rows(data_dir, "SELECT max(id) FROM stg_deliveries")[0],
        *(row.id for row in sorted(recovered_df.collect())),
    ]
    assert len(ids) > 1 and ids == sorted(set(ids))


def test_settle_returns_one_row_per_affected_courier_month(spark, awkward, as_if_large):
    rows = queries.settle_late_orders(spark, awkward).collect()
    assert (
        len(rows)
        == len({(row.kept_key, row.courier_id_source, *row[3:5]) for row in rows})
        > 0
    )
    assert all(0 < row.late_orders <= row.orders_count for row in rows)
