"""Maintenance jobs that clean or correct stored tables. Each job commits atomically and is idempotent."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyroute.operators.joins import lookup_join
from tallyroute.operators.numbering import number_unkeyed_rows
from tallyroute.operators.upsert import upsert
from tallyroute.plans.dimensions import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    extend_dimension,
    read_key_map,
    get_max_surrogate_key,
    with_surrogate_keys,
)
from tallyroute.plans.ledger import MONTH
from tallyroute.runtime import materialize, materialize_with_metrics, run_concurrently
from tallyroute.schemas import (
    COURIER_LEDGER,
    DELIVERY_RECORD,
    DM_COURIERS,
    FCT_DELIVERIES,
    STG_COURIERS,
    STG_DELIVERIES,
    TableSpec,
)
from tallyroute.warehouse.layers import Warehouse

LEDGER_GRAIN = ("courier_id", *MONTH)


class FactUpdate(NamedTuple):
    """The applied changes and the facts read back from the rewritten month partitions."""

    changes: DataFrame
    facts: DataFrame


def compact_deliveries(warehouse: Warehouse) -> None:
    """Deduplicate staged deliveries, keeping the first row of each group and the group size in ``copies``."""
    first_value_exprs = [
        f"min_by({name}, id) AS {name}" for name in ("load_date", "page_id", "pos")
    ]
    aggregates = map(
        expr, ("min(id) AS id", *first_value_exprs, "sum(nvl(copies, 1)) AS copies")
    )
    compacted = (
        warehouse.read(STG_DELIVERIES).groupBy(*DELIVERY_RECORD).agg(*aggregates)
    )
    staging = warehouse.table(STG_DELIVERIES)
    staging.replace(staging.rebalance(compacted))


def get_latest_published_rows(mart: DataFrame) -> DataFrame:
    """Return the latest mart row per courier and month, with the count and total reward of the superseded rows."""
    latest = mart.groupBy(*LEDGER_GRAIN).agg(
        expr(f"max_by(struct({', '.join(mart.columns)}), id) AS kept"),
        expr("count(*) AS published_rows"),
        expr("sum(courier_reward_sum) AS published_reward_sum"),
    )
    return latest.selectExpr(
        "kept.*",
        "published_rows - 1 AS removed_rows",
        "nvl(published_reward_sum, 0) - nvl(kept.courier_reward_sum, 0) AS removed_reward_sum",
    )


def dedupe_mart(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the mart, keeping the latest rows. Returns the removed row count and reward per retained ``id``."""
    latest = materialize(get_latest_published_rows(warehouse.read(COURIER_LEDGER)))
    warehouse.table(COURIER_LEDGER).replace(latest)
    return latest.select("id", "removed_rows", "removed_reward_sum")


def upsert_table(
    warehouse: Warehouse, spec: TableSpec, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` (one row per key) into a stored table whose first column is its id, and commit the result.

    Existing rows keep their ids, and new rows are numbered after the current maximum. No rows are deleted: if
    the table has duplicate keys, every matching row is updated. Returns each id with its ``change``.
    """
    merged = upsert(warehouse.read(spec), updates, keys)
    numbered = number_unkeyed_rows(merged, spec.key, "place", order=keys)
    keyed = numbered.withColumn(
        spec.key, expr(f"coalesce({spec.key}, {warehouse.largest_key(spec)} + place)")
    )
    warehouse.table(spec).replace(keyed)
    return keyed.select(spec.key, "change")


def upsert_couriers(warehouse: Warehouse) -> DataFrame:
    """Upsert the courier dimension with the latest staged names (SCD Type 1). Existing surrogate keys never change.

    Returns the dimension's rows with their ``change``; inserted rows are returned with a null surrogate key.
    """
    latest = (
        warehouse.read(STG_COURIERS)
        .where("courier_id IS NOT NULL")
        .groupBy(expr("courier_id AS courier_id_source"))
        .agg(expr("max_by(name, id) AS name"))
    )
    existing = warehouse.read(DM_COURIERS)
    without_source_id = existing.where("courier_id_source IS NULL").selectExpr(
        "*", "'unchanged' AS change"
    )
    merged = upsert(
        existing.where("courier_id_source IS NOT NULL"), latest, ["courier_id_source"]
    ).union(without_source_id)
    numbered, max_key = run_concurrently(
        warehouse.spark,
        lambda: number_unkeyed_rows(merged, "courier_id_dwh", "place"),
        lambda: get_max_surrogate_key(warehouse, COURIERS),
    )
    keyed = numbered.withColumn(
        "courier_id_dwh", expr(f"coalesce(courier_id_dwh, {max_key} + place)")
    )
    warehouse.table(DM_COURIERS).replace(keyed)
    return numbered.drop("place")


def update_facts(
    warehouse: Warehouse, changes: DataFrame, assignments: Mapping[str, str]
) -> FactUpdate:
    """Update the facts listed in ``changes``, rewriting only the affected month partitions.

    ``changes`` must include each fact's ``order_id_dwh`` and ``order_ts``. Each assignment is a SQL expression
    over the fact's columns and the other columns of ``changes``.
    """
    changes, metrics = materialize_with_metrics(
        changes, periods=f"collect_set({FCT_DELIVERIES.period})"
    )
    periods = list(metrics["periods"])
    table = warehouse.table(FCT_DELIVERIES)
    flagged_changes = changes.selectExpr("* EXCEPT (order_ts)", "true AS changed")
    updated = (
        table.read(periods)
        .join(flagged_changes, "order_id_dwh", "left")
        .withColumns(
            {
                name: expr(f"if(changed, {value}, {name})")
                for name, value in assignments.items()
            }
        )
    )
    return FactUpdate(changes, table.replace(table.rebalance(updated), periods).rows)


def merge_corrections(warehouse: Warehouse) -> FactUpdate:
    """Update each loaded order's rating and address from its latest staged record, even if the new value is null."""
    latest = (
        warehouse.read(STG_DELIVERIES)
        .groupBy("order_id")
        .agg(
            expr("max_by(rate, id) AS new_rate"),
            expr("max_by(address, id) AS new_address"),
        )
    )
    existing = warehouse.read(FCT_DELIVERIES).selectExpr(
        "order_id_dwh", "order_ts", "rate AS old_rate", "address AS old_address"
    )
    changes = (
        latest.join(read_key_map(warehouse, ORDERS), "order_id")
        .join(existing, "order_id_dwh")
        .where("NOT (old_rate <=> new_rate AND old_address <=> new_address)")
    )
    return update_facts(
        warehouse, changes, {"rate": "new_rate", "address": "new_address"}
    )


def repair_keys(warehouse: Warehouse) -> FactUpdate:
    """Backfill null courier and delivery keys from each order's first staged record.

    Couriers must already exist in their dimension. Delivery ids skipped by the cursor are added to theirs.
    """
    facts_with_null_keys = (
        warehouse.read(FCT_DELIVERIES)
        .where("courier_id_dwh IS NULL OR delivery_id_dwh IS NULL")
        .join(read_key_map(warehouse, ORDERS), "order_id_dwh")
    )
    first_records = (
        warehouse.read(STG_DELIVERIES)
        .groupBy("order_id")
        .agg(
            expr("min_by(courier_id, id) AS courier_id"),
            expr("min_by(delivery_id, id) AS delivery_id"),
        )
    )
    unresolved_ids = materialize(
        facts_with_null_keys.join(first_records, "order_id").selectExpr(
            "order_id_dwh",
            "order_ts",
            "if(courier_id_dwh IS NULL, courier_id, NULL) AS courier_id",
            "if(delivery_id_dwh IS NULL, delivery_id, NULL) AS delivery_id",
        )
    )
    delivery_keys = extend_dimension(warehouse, DELIVERIES, unresolved_ids).keys
    changes = (
        lookup_join(
            with_surrogate_keys(warehouse, unresolved_ids, [COURIERS]),
            delivery_keys,
            ["delivery_id"],
        )
        .where("courier_id_dwh IS NOT NULL OR delivery_id_dwh IS NOT NULL")
        .selectExpr(
            "order_id_dwh",
            "order_ts",
            "courier_id_dwh AS filled_courier_key",
            "delivery_id_dwh AS filled_delivery_key",
            "delivery_id AS filled_delivery_id",
        )
    )
    assignments = {
        "courier_id_dwh": "coalesce(courier_id_dwh, filled_courier_key)",
        "delivery_id_dwh": "coalesce(delivery_id_dwh, filled_delivery_key)",
    }
    return update_facts(warehouse, changes, assignments)
