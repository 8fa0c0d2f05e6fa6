"""Load staged delivery records into the fact table, which has one row per order."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyroute.operators.constraints import (
    find_duplicate_keys,
    find_null_values,
    find_orphan_rows,
    assert_no_violations,
)
from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.plans.dimensions import (
    COURIERS,
    DELIVERIES,
    DIMENSIONS,
    ORDERS,
    Dimension,
    extend_dimension,
    lookup_surrogate_keys,
    read_key_map,
    load_dimension,
)
from tallyroute.plans.loads import LoadResult, PendingBatch, take_pending
from tallyroute.runtime import materialize, materialize_with_metrics, run_concurrently
from tallyroute.schemas import (
    DELIVERY_RECORD,
    FACT_VALUES,
    FCT_DELIVERIES,
    QUARANTINE,
    TableSpec,
)
from tallyroute.warehouse.cursors import LOAD_FACTS
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch, WriteResult

KeyMaps = Mapping[Dimension, DataFrame]


def deduplicate_records(staged_df: DataFrame) -> DataFrame:
    """Deduplicate re-fetched staged records so that amounts are not double-counted."""
    return staged_df.selectExpr(*DELIVERY_RECORD).distinct()


def merge_orders(records_df: DataFrame) -> DataFrame:
    """Aggregate to one row per ``order_id``, summing ``tip_sum`` and ``order_sum`` (as ``total_sum``).

    Records that differ only in amounts are additional charges. If any other column differs, the order is
    flagged as ``conflicting`` and its attributes are unreliable. Comparing the min and max attribute
    structs detects this with partial aggregation, regardless of how many records an order has. The
    result also includes the record count (``records``) and ``latest_order_ts``.
    """
    attribute_cols = ", ".join(
        name
        for name in records_df.columns
        if name not in ("order_id", "order_sum", "tip_sum")
    )
    aggregates = (
        f"min(struct({attribute_cols})) AS least",
        f"max(struct({attribute_cols})) AS greatest",
        "sum(tip_sum) AS tip_sum",
        "sum(order_sum) AS total_sum",
        "count(*) AS records",
        "max(order_ts) AS latest_order_ts",
    )
    merged_df = records_df.groupBy("order_id").agg(*map(expr, aggregates))
    return merged_df.selectExpr(
        "* EXCEPT (least, greatest)", "least.*", "least <> greatest AS conflicting"
    )


def read_facts_from_min_key(
    warehouse: Warehouse, order_keys_df: DataFrame
) -> DataFrame:
    """Read facts at or above the minimum given order key. Keys increase over time, so daily loads read few rows."""
    min_key = order_keys_df.agg(F.min(ORDERS.key)).first()[0]
    return warehouse.existing(FCT_DELIVERIES).read_above(
        {ORDERS.key: 2**63 - 1 if min_key is None else min_key - 1}
    )


def flag_loaded(
    warehouse: Warehouse, order_keys_df: DataFrame, *fact_exprs: str
) -> DataFrame:
    """Left join an order key map to the fact table, adding a ``loaded`` flag and the SQL ``fact_exprs``."""
    loaded_df = read_facts_from_min_key(warehouse, order_keys_df).selectExpr(
        ORDERS.key, "true AS loaded", *fact_exprs
    )
    return order_keys_df.join(loaded_df, ORDERS.key, "left")


def get_loaded_order_ids(
    warehouse: Warehouse, among: DataFrame | None = None
) -> DataFrame:
    """Return the distinct source ids of loaded orders, optionally limited to the staged rows in ``among``."""
    if among is None:
        order_keys_df = read_key_map(warehouse, ORDERS)
        facts_df = warehouse.read(FCT_DELIVERIES)
    else:
        order_keys_df = materialize(
            lookup_surrogate_keys(
                warehouse, ORDERS, among.select("order_id").distinct(), "inner"
            )
        )
        facts_df = read_facts_from_min_key(warehouse, order_keys_df)
    return order_keys_df.join(facts_df, ORDERS.key).select("order_id").distinct()


def validate_orders(
    warehouse: Warehouse, batch_df: DataFrame, key_maps: KeyMaps
) -> DataFrame:
    """Aggregate the batch to the fact grain, adding surrogate keys and a ``reason`` for each excluded order."""
    records_df = deduplicate_records(batch_df)
    hot_keys = HotKeys(batch_df, ["courier_id"], ["delivery_id"])
    for dimension in (COURIERS, DELIVERIES):
        records_df = lookup_join(
            records_df, key_maps[dimension], [dimension.staged_id], hot_keys=hot_keys
        ).drop(dimension.staged_id)
    reason_expr = """CASE WHEN order_id IS NULL THEN 'null_order'
                     WHEN order_id_dwh IS NULL THEN 'unknown_order'
                     WHEN loaded THEN 'already_loaded'
                     WHEN conflicting THEN 'conflicting_order' END"""
    orders_df = merge_orders(records_df).join(
        flag_loaded(warehouse, key_maps[ORDERS]), "order_id", "left"
    )
    return orders_df.selectExpr("*", f"{reason_expr} AS reason")


def load_star_schema(warehouse: Warehouse, run_date: date) -> list[LoadResult]:
    """Load the three dimensions concurrently, then the fact table, each from its own cursor."""
    (*batches, fact_batch), courier_batches = run_concurrently(
        warehouse.spark,
        partial(
            take_pending,
            warehouse,
            [ORDERS.workflow, DELIVERIES.workflow, LOAD_FACTS],
            run_date,
        ),
        partial(take_pending, warehouse, [COURIERS.workflow], run_date),
    )
    batches += courier_batches
    jobs = (
        partial(
            load_dimension, warehouse, dimension, batch, also_resolve=fact_batch.rows
        )
        for dimension, batch in zip(DIMENSIONS, batches)
    )
    load_results, key_maps = zip(*run_concurrently(warehouse.spark, *jobs))
    return [
        *load_results,
        load_facts(warehouse, fact_batch, dict(zip(DIMENSIONS, key_maps))),
    ]


def load_facts(
    warehouse: Warehouse, batch: PendingBatch, key_maps: KeyMaps
) -> LoadResult:
    """Append the pending batch's orders to the fact table, resolving surrogate keys from ``key_maps``.

    Orders that are already loaded are counted and skipped. Staged rows of orders with a missing key or
    conflicting records are quarantined.
    """
    reasons = ("null_order", "unknown_order", "already_loaded", "conflicting_order")
    orders_df, metrics = materialize_with_metrics(
        validate_orders(warehouse, batch.rows, key_maps),
        **{reason: f"count_if(reason = '{reason}')" for reason in reasons},
        **{
            dimension.key: f"nvl(min(if(reason IS NULL, {dimension.key}, NULL)), 0)"
            for dimension in DIMENSIONS
        },
    )

    def append_valid_orders() -> WriteResult:
        valid_df = orders_df.where("reason IS NULL")
        check_fact_constraints(
            warehouse,
            valid_df,
            {dimension.key: metrics[dimension.key] for dimension in DIMENSIONS},
        )
        return warehouse.table(FCT_DELIVERIES).append(valid_df)

    def quarantine_rejected_rows() -> None:
        rejected_df = get_staged_rows_for_orders(
            batch.rows, orders_df.where("reason <> 'already_loaded'")
        )
        marker_prefix = f"after {warehouse.saved_cursor(LOAD_FACTS)}: "
        is_retry = (
            warehouse.table(QUARANTINE)
            .manifest.marks.get(LOAD_FACTS.key, "")
            .startswith(marker_prefix)
        )
        batch_marker = f"{marker_prefix}{batch.size} rows up to {batch.next_cursor}"
        warehouse.quarantine(
            LOAD_FACTS.key,
            rejected_df,
            Batch(LOAD_FACTS.key, batch_marker),
            may_overlap=is_retry,
        )

    write_result, _ = run_concurrently(
        warehouse.spark, append_valid_orders, quarantine_rejected_rows
    )
    return LoadResult(
        LOAD_FACTS,
        *write_result,
        batch.next_cursor,
        {reason: metrics[reason] for reason in reasons},
    )


def get_staged_rows_for_orders(staged_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the given orders' staged rows with their ``reason``, using a null-safe join on ``order_id``."""
    records_df = staged_df.selectExpr("id", *DELIVERY_RECORD)
    return lookup_join(
        records_df,
        orders_df.select("order_id", "reason"),
        ["order_id"],
        "inner",
        match_nulls=True,
    )


def check_fact_constraints(
    warehouse: Warehouse, facts_df: DataFrame, min_keys: dict[str, int]
) -> None:
    """Raise ``ConstraintError`` if new facts violate the primary key or any of the three foreign keys.

    Keys increase over time, so filtering on the new facts' minimum keys lets the scans skip older files.
    """

    def read_from_min_key(spec: TableSpec, key_col: str) -> DataFrame:
        return warehouse.existing(spec).read_above({key_col: min_keys[key_col] - 1})

    keys_df = facts_df.select(*min_keys)
    violations = {
        "null order key": find_null_values(keys_df, [ORDERS.key]),
        "repeated order key": find_duplicate_keys(
            keys_df, read_from_min_key(FCT_DELIVERIES, ORDERS.key), ORDERS.key
        ),
    }
    for dimension in DIMENSIONS:
        dimension_df = read_from_min_key(dimension.spec, dimension.key)
        violations[f"unknown {dimension.key}"] = find_orphan_rows(
            keys_df, dimension_df, dimension.key
        )
    assert_no_violations(FCT_DELIVERIES.full_name, violations)


def append_facts(warehouse: Warehouse, facts_df: DataFrame) -> WriteResult:
    """Append facts whose three surrogate keys are resolved, raising if any row violates a key constraint."""
    min_key_exprs = {
        dimension.key: f"nvl(min({dimension.key}), 0)" for dimension in DIMENSIONS
    }
    facts_df, min_keys = materialize_with_metrics(
        facts_df.select(*FCT_DELIVERIES.columns), **min_key_exprs
    )
    check_fact_constraints(warehouse, facts_df, min_keys)
    return warehouse.table(FCT_DELIVERIES).append(facts_df)


def append_orders(warehouse: Warehouse, orders_df: DataFrame) -> WriteResult:
    """Resolve order and delivery keys for orders that already have a courier key, and append them as facts.

    Missing source ids are first inserted into their dimensions. ``orders_df`` is read several
    times and should be materialized.
    """
    jobs = (
        partial(extend_dimension, warehouse, dimension, orders_df)
        for dimension in (ORDERS, DELIVERIES)
    )
    (_, order_keys_df), (_, delivery_keys_df) = run_concurrently(warehouse.spark, *jobs)
    values_df = orders_df.selectExpr(
        "order_id", "delivery_id", "courier_id_dwh", *FACT_VALUES
    )
    facts_df = lookup_join(values_df, delivery_keys_df, ["delivery_id"]).join(
        order_keys_df, "order_id"
    )
    return append_facts(warehouse, facts_df)
