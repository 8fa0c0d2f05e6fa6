"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyroute import Warehouse
from tallyroute.plans.dimensions import DELIVERIES, ORDERS, with_source_ids
from tallyroute.schemas import (
    DELIVERY_PAGES,
    FCT_DELIVERIES,
    QUARANTINE,
    STG_COURIERS,
    STG_DELIVERIES,
)
from tallyroute.streaming import couriers, expected_sql, ingest, star, totals
from tallyroute.streaming.runs import backfill_stream
from tests.building import RUN_DATE, make_fact, make_staged_delivery
from tests.comparing import assert_matches_sql, connect

# name -> (job, input tables, arrival order the job must handle, output table, SQL for the expected output)
JOBS = {
    "dedupe": (
        ingest.dedupe_deliveries,
        [STG_DELIVERIES],
        "hash(id)",
        ingest.DISTINCT_DELIVERIES,
        expected_sql.STREAM_DEDUPE_DELIVERIES,
    ),
    "hours": (
        totals.track_hourly_orders,
        [STG_DELIVERIES],
        "hash(id)",
        totals.HOURLY_ORDERS,
        expected_sql.STREAM_HOURLY_ORDERS,
    ),
    "ledger": (
        totals.track_ledger,
        [FCT_DELIVERIES],
        "-unix_date(date(order_ts))",
        totals.LIVE_LEDGER,
        expected_sql.STREAM_COURIER_LEDGER,
    ),
    "shifts": (
        couriers.track_shifts,
        [FCT_DELIVERIES],
        "unix_date(date(order_ts)) + order_id_dwh % 3 * 20",
        couriers.SHIFTS,
        expected_sql.STREAM_COURIER_SHIFTS,
    ),
    "bands": (
        couriers.track_band_changes,
        [FCT_DELIVERIES],
        "order_id_dwh",
        couriers.BAND_CHANGES,
        expected_sql.STREAM_BAND_CHANGES,
    ),
    "waiting": (
        couriers.await_couriers,
        [STG_DELIVERIES, STG_COURIERS],
        "hash(id)",
        couriers.HELD_DELIVERIES,
        expected_sql.STREAM_AWAIT_COURIERS,
    ),
}


@pytest.fixture
def stopping(stop_at):
    """Return a wrapper that fails a job's second run after it writes to the given table, then restarts the job."""

    def wrap_job(job, warehouse, spec):
        runs = []

        def run_job(*streams):
            runs.append(streams)
            if len(runs) == 2:
                stop_at(spec, published=True)
                with pytest.raises(StreamingQueryException, match="simulated stop"):
                    job(warehouse.reopen(), *streams)
            job(warehouse.reopen(), *streams)

        return run_job

    return wrap_job


def assert_table_matches(warehouse, spec, data_dir, statement):
    columns = [name for name, *_ in connect(data_dir).execute(statement).description]
    assert_matches_sql(
        warehouse.reopen().read(spec).select(columns), data_dir, statement
    )


@pytest.mark.parametrize("name", JOBS)
def test_failure_between_write_and_checkpoint_creates_no_duplicates(
    spark, awkward, stopping, name
):
    job, input_specs, arrival_order, output_spec, statement = JOBS[name]
    warehouse = Warehouse.scratch(spark, copy_of=awkward)
    backfill_stream(
        [warehouse.read(spec) for spec in input_specs],
        arrival_order,
        stopping(job, warehouse, output_spec),
        runs=4,
    )
    assert_table_matches(warehouse, output_spec, awkward, statement)


def test_band_changes_recover_from_failure_after_state_write(spark, awkward, stopping):
    warehouse = Warehouse.scratch(spark, copy_of=awkward)
    job = stopping(couriers.track_band_changes, warehouse, couriers.RATING_TOTALS)
    backfill_stream([warehouse.read(FCT_DELIVERIES)], "order_id_dwh", job, runs=3)
    assert_table_matches(
        warehouse, couriers.BAND_CHANGES, awkward, expected_sql.STREAM_BAND_CHANGES
    )


def test_hourly_totals_recover_from_failure_after_digest_write(
    spark, awkward, stopping
):
    warehouse = Warehouse.scratch(spark, copy_of=awkward)
    job = stopping(totals.track_hourly_orders, warehouse, totals.COUNTED_RECORD_DIGESTS)
    backfill_stream([warehouse.read(STG_DELIVERIES)], "hash(id)", job, runs=3)
    assert_table_matches(
        warehouse, totals.HOURLY_ORDERS, awkward, expected_sql.STREAM_HOURLY_ORDERS
    )


def test_ingest_stages_each_record_once_with_a_unique_id(spark, awkward, stopping):
    warehouse = Warehouse.scratch(spark)
    job = stopping(
        partial(ingest.ingest_pages, run_date=RUN_DATE), warehouse, STG_DELIVERIES
    )
    backfill_stream(
        [Warehouse(spark, awkward).read(DELIVERY_PAGES)], "hash(page_id)", job, runs=3
    )
    assert_table_matches(
        warehouse, STG_DELIVERIES, awkward, expected_sql.RESUMABLE_INGEST
    )
    for spec, column in ((STG_DELIVERIES, "id"), (QUARANTINE, "record")):
        values = [row[column] for row in warehouse.reopen().read(spec).collect()]
        assert values and len(set(values)) == len(values)


def test_feed_star_loads_first_valid_record_per_order_and_quarantines_the_rest(
    warehouse_of, stopping
):
    changed_delivery = make_staged_delivery("a", rate=2, delivery_id="second trip")
    rows = [
        make_staged_delivery("a", None),
        make_staged_delivery("b"),
        make_staged_delivery("a", rate=3),
        make_staged_delivery("b"),
        make_staged_delivery(None),
        changed_delivery,
    ]
    warehouse = warehouse_of(stg_deliveries=rows)
    backfill_stream(
        [warehouse.read(STG_DELIVERIES)],
        "id",
        stopping(star.feed_star, warehouse, FCT_DELIVERIES),
        runs=3,
    )
    reopened = warehouse.reopen()
    facts = with_source_ids(
        reopened, reopened.read(FCT_DELIVERIES), (ORDERS, DELIVERIES)
    ).collect()
    loaded_orders = sorted((row.order_id, row.delivery_id, row.rate) for row in facts)
    assert loaded_orders == [("a", "trip-a", 3), ("b", "trip-b", 5)]
    assert reopened.read(DELIVERIES.spec).count() == 2
    assert sorted(row.reason for row in reopened.read(QUARANTINE).collect()) == [
        "already_loaded",
        "changed_values",
        "null_order",
        "null_order_time",
    ]


def test_late_order_merges_two_shifts_across_month_boundary(warehouse_of):
    timestamps = [
        "2024-01-31 22:30:00",
        "2024-02-01 02:30:00",
        "2024-02-01 04:30:00.000001",
        "2024-02-01 00:30:00",
    ]
    warehouse = warehouse_of(fct_deliveries=[make_fact(time=ts) for ts in timestamps])
    order_counts_per_run = []

    def run_job(stream):
        couriers.track_shifts(warehouse, stream)
        order_counts_per_run.append(
            sorted(
                row.orders_count for row in warehouse.read(couriers.SHIFTS).collect()
            )
        )

    backfill_stream([warehouse.read(FCT_DELIVERIES)], "order_id_dwh", run_job, runs=2)
    assert order_counts_per_run == [[1, 1], [1, 3]]
