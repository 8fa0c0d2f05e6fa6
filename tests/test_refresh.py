"""End-to-end tests for the daily refresh: incremental loads, idempotency and recovery from interrupted writes."""

from collections import Counter
from datetime import date

import pytest

from tallyroute import Warehouse
from tallyroute.cli import main
from tallyroute.operators.constraints import ConstraintError
from tallyroute.plans.refresh import refresh, stage_new_pages
from tallyroute.schemas import (
    COURIER_LEDGER,
    DDS_SETTINGS,
    DELIVERY_PAGES,
    DM_ORDERS,
    FCT_DELIVERIES,
    QUARANTINE,
    STG_DELIVERIES,
    STG_SETTINGS,
)
from tallyroute.warehouse.cursors import LOAD_FACTS, WORKFLOWS
from tests.building import RUN_DATE, page, record

ROSTER = [{"_id": "ann", "name": "Ann"}, {"_id": "bob", "name": "Bob"}]
PAGES = {
    "courier_pages": [page(ROSTER)],
    "delivery_pages": [
        page(
            [
                record("a"),
                record("a"),
                record("b", courier_id="bob"),
                record("torn"),
                record("torn", rate=1),
            ]
        ),
        page([record("c", "2024-03-26 08:00:00.5")], offset=5),
    ],
}
EXPECTED_LEDGER = [("Ann", 3, 2, 2000), ("Bob", 3, 1, 1000)]


def collect_ledger(warehouse) -> list[tuple]:
    rows = warehouse.reopen().read(COURIER_LEDGER).collect()
    return sorted(
        (row.courier_name, row.settlement_month, row.orders_count, row.orders_total_sum)
        for row in rows
    )


def test_refresh_is_idempotent(warehouse_of):
    warehouse = warehouse_of(**PAGES)
    results = [refresh(warehouse.reopen(), RUN_DATE) for _ in range(2)]
    assert [
        (result.loads[LOAD_FACTS.key].added, result.late_rows) for result in results
    ] == [(3, 0), (0, 0)]
    assert collect_ledger(warehouse) == EXPECTED_LEDGER


def test_refresh_recovers_from_interrupted_writes_without_loss_or_duplicates(
    warehouse_of, stop_at
):
    warehouse = warehouse_of(**PAGES)
    failure_points = [
        (STG_DELIVERIES, True),
        (STG_SETTINGS, False),
        (DM_ORDERS, False),
        (FCT_DELIVERIES, True),
        (COURIER_LEDGER, False),
        (DDS_SETTINGS, False),
    ]
    for spec, published in failure_points:
        stop_at(spec, published=published)
        with pytest.raises(InterruptedError):
            refresh(warehouse.reopen(), RUN_DATE)
    refresh(warehouse.reopen(), RUN_DATE)

    reopened = warehouse.reopen()
    assert collect_ledger(reopened) == EXPECTED_LEDGER
    assert reopened.read(FCT_DELIVERIES).count() == 3
    assert (
        Counter(row.reason for row in reopened.read(QUARANTINE).collect())[
            "conflicting_order"
        ]
        == 2
    )
    assert all(reopened.saved_cursor(workflow) for workflow in WORKFLOWS)


def test_incremental_refresh_across_month_boundary(spark, export):
    def run_refresh(run_date: date, couriers: list, deliveries: list, **options):
        pages["courier_pages"].append(page(couriers, fetch=run_date.day))
        pages["delivery_pages"].append(page(deliveries, fetch=run_date.day))
        return refresh(
            warehouse.reopen(),
            run_date,
            landed=Warehouse(spark, export(**pages)),
            **options
        )

    warehouse = Warehouse.scratch(spark)
    pages = {"courier_pages": [], "delivery_pages": []}
    boundary_record = record(
        "a", "2024-02-29 23:00:00.5", delivery_ts="2024-03-01 00:10:00"
    )
    run_refresh(date(2024, 3, 1), ROSTER[:1], [boundary_record])
    late_record = record("late", "2024-02-29 23:00:00.25")
    second_run = run_refresh(
        date(2024, 3, 2),
        ROSTER,
        [
            late_record,
            boundary_record,
            record("b", "2024-03-01 09:00:00", courier_id="bob"),
        ],
    )
    assert second_run.late_rows == 1
    assert collect_ledger(warehouse) == [("Ann", 2, 1, 1000), ("Bob", 3, 1, 1000)]

    third_run = run_refresh(date(2024, 3, 3), ROSTER, [])
    assert (third_run.late_rows, third_run.loads["stg_deliveries"].left_out) == (
        0,
        {"outside_window": 0, "rejected": 0},
    )

    run_refresh(date(2024, 3, 4), ROSTER, [], load_late=True)
    assert collect_ledger(warehouse) == [("Ann", 2, 2, 2000), ("Bob", 3, 1, 1000)]


def test_record_from_run_date_is_staged_next_day(warehouse_of):
    pages = [page([record("a")]), page([record("b", "2024-03-31 00:00:00")], offset=1)]
    warehouse = warehouse_of(delivery_pages=pages)
    run_dates = (RUN_DATE, date(2024, 4, 1))
    staged_per_run = [
        stage_new_pages(warehouse, warehouse, run_date)[1].rows.collect()
        for run_date in run_dates
    ]
    assert [[row.order_id for row in rows] for rows in staged_per_run] == [["a"], ["b"]]


def test_strict_refresh_fails_before_loading_star_schema(warehouse_of):
    warehouse = warehouse_of(**PAGES)
    with pytest.raises(ConstraintError, match="conflicting_order: 1"):
        refresh(warehouse, RUN_DATE, strict=True)
    assert warehouse.reopen().read(FCT_DELIVERIES).isEmpty()
    assert warehouse.reopen().saved_cursor(LOAD_FACTS) is None


def test_cli_loads_maintains_and_queries_warehouse(spark, export, tmp_path, capsys):
    landing_dir = export(**PAGES)
    source_dir, rebuilt_dir, output_dir = (
        str(tmp_path / name) for name in ("first", "second", "output")
    )
    main(["refresh", source_dir, "--pages", landing_dir, "--run-date", "2024-03-31"])
    main(["upkeep", source_dir, "compact-staging"])
    main(["rebuild", rebuilt_dir, "--from", source_dir])
    assert collect_ledger(Warehouse(spark, rebuilt_dir)) == EXPECTED_LEDGER

    main(
        [
            "query",
            rebuilt_dir,
            "courier_ledger",
            "--set",
            "run_date=2024-04-15",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 2
    main(
        ["sql", source_dir, "SELECT sum(courier_reward_sum) FROM cdm_dm_courier_ledger"]
    )
    main(["list"])
    stdout = capsys.readouterr().out
    assert "628.50" in stdout and "courier_ledger: What each courier is owed" in stdout


def test_cli_streams_landed_files(spark, export, tmp_path):
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    Warehouse(spark, export(**PAGES)).read(DELIVERY_PAGES).write.parquet(landing_dir)
    for _ in range(2):
        main(["stream", warehouse_dir, "ingest", landing_dir])
    assert Warehouse(spark, warehouse_dir).read(STG_DELIVERIES).count() == 6
