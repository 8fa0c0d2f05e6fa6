"""Late-arriving orders: staged behind the fact cursor, so incremental loads would never pick them up."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from tallyroute.functions.times import micros_between, timestamp_literal
from tallyroute.operators.bloom import bloom_prefilter
from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.plans.dimensions import (
    COURIERS,
    ORDERS,
    lookup_surrogate_keys,
    with_surrogate_keys,
)
from tallyroute.plans.facts import (
    append_orders,
    deduplicate_records,
    read_facts_from_min_key,
    get_loaded_order_ids,
    merge_orders,
    get_staged_rows_for_orders,
)
from tallyroute.plans.ledger import add_settlement_month
from tallyroute.runtime import materialize, materialize_with_metrics, run_concurrently
from tallyroute.schemas import (
    COURIER_MONTH_KEY,
    DELIVERY_RECORD,
    QUARANTINE,
    STG_DELIVERIES,
    TableSpec,
)
from tallyroute.warehouse.cursors import LOAD_FACTS
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch, WriteResult

LATE_ROWS = "late_rows"
# Late orders whose courier-month has not been published since they were loaded.
UNSETTLED_ORDERS = TableSpec(
    "ops", "unsettled_orders", {"order_id": "string", **COURIER_MONTH_KEY}
)


def classify_arrivals(
    warehouse: Warehouse, staged_df: DataFrame, run_date: date
) -> DataFrame:
    """Add an arrival ``status`` to each staged row and, for late rows, the lag behind the cursor.

    The status is 'loaded' if the order is in the fact table. Otherwise it is 'untimed' if ``order_ts`` is
    null, 'late' if it is at or before the cursor, and 'on_time' if it is after the cursor.
    """
    cursor = timestamp_literal(warehouse.cursor(LOAD_FACTS, run_date))
    records_df = staged_df.selectExpr("id", *DELIVERY_RECORD, "load_date")
    status_expr = f"""CASE WHEN loaded THEN 'loaded'
                      WHEN order_ts IS NULL THEN 'untimed'
                      WHEN order_ts <= {cursor} THEN 'late'
                      ELSE 'on_time' END"""
    return (
        lookup_join(
            records_df,
            get_loaded_order_ids(warehouse).selectExpr("order_id", "true AS loaded"),
            ["order_id"],
        )
        .selectExpr("* EXCEPT (loaded)", f"{status_expr} AS status")
        .withColumn(
            "micros_behind",
            when(expr("status = 'late'"), micros_between("order_ts", cursor)),
        )
    )


def report_late_rows(warehouse: Warehouse, run_date: date, snapshot: Warehouse) -> int:
    """Quarantine and count the late rows staged since the last report. The first report scans all of staging.

    ``snapshot`` is the warehouse state before the pending facts were loaded.
    """
    staging_table = warehouse.existing(STG_DELIVERIES)
    last_reported_id = warehouse.table(QUARANTINE).manifest.marks.get(LATE_ROWS)
    unreported_df = (
        staging_table.read_above({"id": int(last_reported_id)})
        if last_reported_id
        else staging_table.read()
    )
    behind_cursor_df = unreported_df.where(
        f"order_ts <= {timestamp_literal(warehouse.cursor(LOAD_FACTS, run_date))}"
    )
    late_df = _filter_unloaded_records(snapshot, behind_cursor_df).withColumn(
        "reason", lit("late")
    )
    return warehouse.quarantine(
        LATE_ROWS, late_df, Batch(LATE_ROWS, str(warehouse.largest_key(STG_DELIVERIES)))
    )


def late_rows(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return staged rows at or before the fact cursor that have an order id but no matching fact."""
    cursor = timestamp_literal(warehouse.cursor(LOAD_FACTS, run_date))
    behind_cursor_df = warehouse.read(STG_DELIVERIES).where(
        f"order_id IS NOT NULL AND order_ts <= {cursor}"
    )
    return _filter_unloaded_records(warehouse, behind_cursor_df)


def _filter_unloaded_records(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Return staged records whose order id is null or has no matching fact.

    Nearly all orders are already loaded. They are filtered out using only ids and keys, to avoid shuffling full records.
    """
    order_keys_df = materialize(
        lookup_surrogate_keys(
            warehouse, ORDERS, staged_df.select("order_id").distinct(), "left"
        )
    )
    # Orders missing from the dimension have a null key, which also survives the anti join.
    distinct_keys_df = order_keys_df.select(ORDERS.key).distinct()
    unmatched_keys_df = materialize(
        distinct_keys_df.join(
            read_facts_from_min_key(warehouse, order_keys_df), ORDERS.key, "left_anti"
        )
    )
    candidate_ids_df = materialize(
        bloom_prefilter(order_keys_df, unmatched_keys_df, ORDERS.key).select("order_id")
    )
    candidates_df = materialize(
        bloom_prefilter(
            staged_df.select("id", *DELIVERY_RECORD), candidate_ids_df, "order_id"
        )
    )
    loaded_df = bloom_prefilter(order_keys_df.dropna(), candidates_df, "order_id").join(
        unmatched_keys_df, ORDERS.key, "left_anti"
    )
    return lookup_join(
        candidates_df,
        loaded_df.select("order_id").distinct(),
        ["order_id"],
        "left_anti",
        spread_by=["id"],
    )


def merge_late_orders(warehouse: Warehouse, late_df: DataFrame) -> DataFrame:
    """Add courier keys and merge late rows to the fact grain. Conflicting orders are flagged, not dropped."""
    keyed_df = with_surrogate_keys(
        warehouse, deduplicate_records(late_df), [COURIERS], HotKeys(late_df)
    )
    return merge_orders(keyed_df.drop("courier_id"))


def load_late_facts(warehouse: Warehouse, run_date: date) -> WriteResult:
    """Append late orders to the star schema and quarantine conflicting ones, without advancing any cursor.

    Orders are recorded in UNSETTLED_ORDERS first, so their months still get published after an interrupted run.
    """
    late_df = materialize(late_rows(warehouse, run_date))
    orders_df, metrics = materialize_with_metrics(
        merge_late_orders(warehouse, late_df),
        conflicts="bit_xor(if(conflicting, xxhash64(order_id, records), 0))",
    )
    valid_df = orders_df.where("NOT conflicting")
    warehouse.table(UNSETTLED_ORDERS).append(add_settlement_month(valid_df))
    conflicts_df = orders_df.where("conflicting").selectExpr(
        "order_id", "'conflicting_order' AS reason"
    )
    # Unresolved conflicts reappear on every run, so identify the batch by their checksum.
    batch = Batch("late_orders", f"conflicts {metrics['conflicts']}")
    write_result, _ = run_concurrently(
        warehouse.spark,
        lambda: append_orders(warehouse, valid_df),
        lambda: warehouse.quarantine(
            batch.writer,
            get_staged_rows_for_orders(late_df, conflicts_df),
            batch,
            may_overlap=True,
        ),
    )
    return write_result
