"""Settle late-arriving orders that the daily run skips, including those in closed months."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyroute.functions.payout import STANDARD_TARIFF, Tariff
from tallyroute.operators.joins import null_safe_join, lookup_join
from tallyroute.plans.late import UNSETTLED_ORDERS, load_late_facts
from tallyroute.plans.ledger import COURIER_MONTH, build_ledger, add_settlement_month
from tallyroute.plans.quarantine import recover_late_records
from tallyroute.plans.refresh import RefreshResult, refresh
from tallyroute.plans.restore import restore_dimensions
from tallyroute.plans.upkeep import LEDGER_GRAIN, get_latest_published_rows
from tallyroute.runtime import materialize_with_metrics
from tallyroute.schemas import COURIER_LEDGER, DM_COURIERS, FCT_DELIVERIES
from tallyroute.warehouse.layers import Warehouse


def settle(
    warehouse: Warehouse, run_date: date, tariff: Tariff = STANDARD_TARIFF
) -> tuple[RefreshResult, DataFrame]:
    """Run the daily refresh, then backfill late orders from quarantine and staging into the published ledger.

    Missing dimension rows are restored first; otherwise their orders would be treated as late and paid twice.
    Safe to rerun after a failure at any step. Returns the refresh result and the rows from ``publish_unsettled``.
    """
    restore_dimensions(warehouse)
    refresh_result = refresh(warehouse, run_date, tariff=tariff)
    recover_late_records(warehouse, run_date)
    load_late_facts(warehouse, run_date)
    return refresh_result, publish_unsettled(warehouse, tariff)


def publish_unsettled(
    warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Replace the mart rows of each courier-month that has late orders with one recomputed row.

    Returns those rows as read back from the mart, with ``late_orders`` and ``reward_before`` added.
    """
    affected = (
        warehouse.read(UNSETTLED_ORDERS)
        .distinct()
        .groupBy(*COURIER_MONTH)
        .agg(expr("count(*) AS late_orders"))
    )
    affected, metrics = materialize_with_metrics(
        affected, periods=f"collect_set({COURIER_LEDGER.period})"
    )
    periods = list(metrics["periods"])
    ledger_keys = affected.withColumnRenamed("courier_id_dwh", "courier_id")

    facts = add_settlement_month(warehouse.read(FCT_DELIVERIES, periods))
    facts = lookup_join(facts, affected, COURIER_MONTH, "left_semi", match_nulls=True)
    recomputed = build_ledger(facts, warehouse.read(DM_COURIERS), tariff).selectExpr(
        "*",
        f"{warehouse.largest_key(COURIER_LEDGER) + 1} + monotonically_increasing_id() AS id",
    )
    existing = warehouse.read(COURIER_LEDGER, periods)
    unaffected = null_safe_join(existing, ledger_keys, LEDGER_GRAIN, "left_anti")
    published = (
        warehouse.table(COURIER_LEDGER)
        .replace(unaffected.unionByName(recomputed), periods)
        .rows
    )
    warehouse.table(UNSETTLED_ORDERS).clear()

    previous_rewards = get_latest_published_rows(existing).selectExpr(
        *LEDGER_GRAIN, "courier_reward_sum AS reward_before"
    )
    settled = null_safe_join(published, ledger_keys, LEDGER_GRAIN, "inner")
    return null_safe_join(settled, previous_rewards, LEDGER_GRAIN, "left")
