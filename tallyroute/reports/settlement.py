"""Finance reports on courier pay: accruals, totals, adjustments and cost per order.

Every report first aggregates the fact table to courier-month or courier-day grain. Subsequent windows
span at most a month's days or a courier's months, regardless of how many orders an account has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from tallyroute.functions.casts import cast_columns
from tallyroute.functions.payout import STANDARD_TARIFF, Tariff
from tallyroute.functions.times import month_start
from tallyroute.operators.apportion import apportion
from tallyroute.operators.joins import null_safe_join
from tallyroute.plans.late import late_rows, merge_late_orders
from tallyroute.plans.ledger import (
    COURIER_MONTH,
    MONTH,
    add_settlement_month,
    aggregate_monthly_totals,
    add_payout_and_reward,
    with_courier_names,
)
from tallyroute.plans.upkeep import LEDGER_GRAIN, get_latest_published_rows
from tallyroute.schemas import FCT_DELIVERIES, MONEY, MONEY_CHANGE, MONEY_TOTAL
from tallyroute.warehouse.layers import Warehouse

_HAS_COURIER = "courier_id_dwh IS NOT NULL"
_MONTH_NUMBER = "settlement_year * 12 + settlement_month AS month_number"


def compute_daily_accrual(
    facts: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute month-to-date metrics per courier and order date. The reward can decrease if the band drops."""
    daily_totals = (
        facts.where("order_ts IS NOT NULL")
        .groupBy("courier_id_dwh", expr("date(order_ts) AS order_date"))
        .agg(
            expr("count(*) AS orders"),
            expr("count(rate) AS ratings"),
            expr("sum(rate) AS stars"),
            expr("sum(total_sum) AS amounts"),
            expr("sum(tip_sum) AS tips"),
        )
    )
    mtd_window = Window.partitionBy(
        "courier_id_dwh", month_start("order_date")
    ).orderBy("order_date")
    mtd_totals = daily_totals.withColumns(
        {
            "orders_count": F.sum("orders").over(mtd_window),
            "orders_total_sum": F.sum("amounts").over(mtd_window),
            "rate_avg": try_divide(
                F.sum("stars").over(mtd_window), F.sum("ratings").over(mtd_window)
            ),
            "tips_sum": F.sum("tips").over(mtd_window),
        }
    )
    accruals = add_payout_and_reward(mtd_totals, tariff).selectExpr(
        "courier_id_dwh",
        "order_date",
        "orders_count AS orders_to_date",
        "rate_avg AS rate_to_date",
        "reward AS reward_to_date",
    )
    return cast_columns(accruals, reward_to_date=MONEY)


def compute_year_to_date(
    facts: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each courier's monthly reward, year-to-date total and previous month's reward."""
    monthly = add_payout_and_reward(
        aggregate_monthly_totals(facts.where(_HAS_COURIER)), tariff
    ).selectExpr(*COURIER_MONTH, "reward", _MONTH_NUMBER)
    courier_window = Window.partitionBy("courier_id_dwh").orderBy("month_number")
    ytd_window = Window.partitionBy("courier_id_dwh", "settlement_year").orderBy(
        "month_number"
    )
    report = (
        monthly.withColumn(
            "previous_reward", F.max("reward").over(courier_window.rangeBetween(-1, -1))
        )
        .withColumn("year_to_date", zeroifnull(F.sum("reward").over(ytd_window)))
        .select(*COURIER_MONTH, "reward", "year_to_date", "previous_reward")
    )
    return cast_columns(
        report, reward=MONEY, year_to_date=MONEY_TOTAL, previous_reward=MONEY
    )


def roll_up_fees_and_payouts(
    facts: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Roll up processing fees and payouts by rating band (0 if unrated), month and year, with a grand total."""
    monthly = add_payout_and_reward(aggregate_monthly_totals(facts), tariff).withColumn(
        "band", zeroifnull(tariff.band("rate_avg"))
    )
    measures = monthly.selectExpr(
        *MONTH,
        "band",
        "1 AS courier_months",
        "orders_count",
        "orders_total_sum",
        "payout",
    )
    # A rollup of empty input has no grand total row, so add a zero-count placeholder to guarantee one.
    placeholder = facts.sparkSession.sql(
        "SELECT 0 AS courier_months, 0L AS orders_count"
    )
    totals = (
        measures.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*MONTH, "band")
        .agg(
            expr(
                "decode(grouping_id(), 0, 'band', 1, 'month', 3, 'year', 'all') AS grain"
            ),
            expr("sum(courier_months) AS courier_months"),
            expr("sum(orders_count) AS orders_count"),
            tariff.processing_fee("nvl(sum(orders_total_sum), 0)").alias("fee_sum"),
            expr("nvl(sum(payout), 0) AS payout_sum"),
        )
        .where("courier_months > 0 OR grain = 'all'")
    )
    return cast_columns(
        totals.selectExpr("grain", "* EXCEPT (grain)"),
        fee_sum="decimal(28,4)",
        payout_sum=MONEY_TOTAL,
    )


def count_band_transitions(
    facts: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Count couriers per month-over-month band transition. Band 0 means unrated and -1 means inactive."""
    monthly_bands = aggregate_monthly_totals(facts.where(_HAS_COURIER)).select(
        "courier_id_dwh",
        expr(_MONTH_NUMBER),
        expr("make_date(settlement_year, settlement_month, 1) AS from_month"),
        zeroifnull(tariff.band("rate_avg")).alias("from_band"),
    )
    next_month_window = (
        Window.partitionBy("courier_id_dwh").orderBy("month_number").rangeBetween(1, 1)
    )
    transitions = (
        monthly_bands.withColumn(
            "to_band", coalesce(F.max("from_band").over(next_month_window), lit(-1))
        )
        .groupBy("from_month", "from_band", "to_band")
        .agg(expr("count(*) AS couriers"))
    )
    return transitions.selectExpr(
        "*",
        "couriers / sum(couriers) OVER (PARTITION BY from_month, from_band) AS share",
    )


def rank_top_paid_couriers(
    facts: DataFrame,
    couriers: DataFrame,
    top_n: int = 10,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return each month's ``top_n`` couriers by reward, breaking ties by the lower courier key.

    Spark applies the rank limit before the shuffle, so no single task processes all of a month's couriers.
    """
    rewards = add_payout_and_reward(
        aggregate_monthly_totals(facts.where(_HAS_COURIER)), tariff
    ).where("reward IS NOT NULL")
    rank_window = Window.partitionBy(*MONTH).orderBy(desc("reward"), "courier_id_dwh")
    top_couriers = rewards.withColumn("place", row_number().over(rank_window)).where(
        f"place <= {top_n}"
    )
    report = with_courier_names(top_couriers, couriers)
    return cast_columns(
        report.select(
            *MONTH, "place", "courier_id_dwh", "courier_name", "orders_count", "reward"
        ),
        reward=MONEY,
    )


def compute_restatement(
    facts: DataFrame, mart: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compare the reward recomputed from the facts with the latest published one, per courier and month."""
    recomputed = add_payout_and_reward(
        aggregate_monthly_totals(facts), tariff
    ).selectExpr(
        "courier_id_dwh AS courier_id",
        *MONTH,
        "orders_count",
        "reward AS recomputed_reward",
    )
    published = get_latest_published_rows(
        mart.select("id", *LEDGER_GRAIN, "courier_reward_sum")
    )
    comparison = null_safe_join(recomputed, published, LEDGER_GRAIN, "full").selectExpr(
        *LEDGER_GRAIN,
        "CASE WHEN id IS NULL THEN 'fact_only' WHEN orders_count IS NULL THEN 'mart_only' ELSE 'both' END AS status",
        "courier_reward_sum AS published_reward",
        "recomputed_reward",
        "nvl(recomputed_reward, 0) - nvl(courier_reward_sum, 0) AS reward_change",
    )
    return cast_columns(comparison, recomputed_reward=MONEY, reward_change=MONEY_CHANGE)


def compute_back_pay(
    warehouse: Warehouse, run_date: date, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute the reward adjustments that loading late orders would cause. A lower band can make them negative."""
    payout_input_columns = (
        "courier_id_dwh",
        "order_ts",
        "rate",
        "tip_sum",
        "total_sum",
    )
    late_orders = merge_late_orders(warehouse, late_rows(warehouse, run_date)).where(
        "NOT conflicting"
    )
    loaded_orders = warehouse.read(FCT_DELIVERIES).selectExpr(
        *payout_input_columns, "false AS is_late"
    )
    totals = aggregate_monthly_totals(
        loaded_orders.union(
            late_orders.selectExpr(*payout_input_columns, "true AS is_late")
        ),
        expr("count_if(is_late) AS late_orders"),
        expr("sum(total_sum) FILTER (WHERE NOT is_late) AS total_before"),
        expr("avg(rate) FILTER (WHERE NOT is_late) AS rate_before"),
        expr("sum(tip_sum) FILTER (WHERE NOT is_late) AS tips_before"),
    )
    baseline_totals = add_payout_and_reward(
        totals.where("late_orders > 0"), tariff
    ).selectExpr(
        *COURIER_MONTH,
        "late_orders",
        "reward AS reward_after",
        "orders_count - late_orders AS orders_count",
        "total_before AS orders_total_sum",
        "rate_before AS rate_avg",
        "tips_before AS tips_sum",
    )
    report = add_payout_and_reward(baseline_totals, tariff).selectExpr(
        *COURIER_MONTH,
        "late_orders",
        "reward AS reward_before",
        "reward_after",
        "nvl(reward_after, 0) - nvl(reward, 0) AS adjustment",
    )
    return cast_columns(
        report, reward_before=MONEY, reward_after=MONEY, adjustment=MONEY_CHANGE
    )


def compare_payout_floors(
    facts: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compare payouts with the minimum applied to the monthly total versus each order."""
    per_order_payout = F.round(tariff.payout_per_order("rate", "total_sum"), 2).alias(
        "per_order_payout"
    )
    payouts = add_payout_and_reward(
        aggregate_monthly_totals(facts, per_order_payout), tariff
    )
    comparison = payouts.selectExpr(
        *COURIER_MONTH,
        "orders_count",
        "payout AS monthly_payout",
        "per_order_payout",
        "per_order_payout - payout AS difference",
    )
    return cast_columns(
        comparison, monthly_payout=MONEY, per_order_payout=MONEY, difference=MONEY
    )


def cost_per_order(facts: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Allocate each monthly payout to its orders in proportion to their amounts, exact to the cent."""
    cents_expr = "bigint(greatest(total_sum, 0) * 100)"
    totals = aggregate_monthly_totals(
        facts, expr("sum(greatest(total_sum, 0)) * 100 AS total_weight")
    )
    budgets = add_payout_and_reward(totals, tariff).selectExpr(
        *COURIER_MONTH,
        "payout * 100 AS units",
        "total_weight",
        "orders_count AS row_count",
    )
    budgets = cast_columns(budgets, units="bigint", total_weight="bigint")
    orders = add_settlement_month(facts).selectExpr(
        "order_id_dwh", *COURIER_MONTH, f"{cents_expr} AS weight"
    )
    allocations = apportion(orders, budgets, COURIER_MONTH, "order_id_dwh")
    return cast_columns(
        allocations.selectExpr("* EXCEPT (part)", "part * 0.01 AS allocated_payout"),
        allocated_payout=MONEY,
    )


def draw_audit_sample(
    facts: DataFrame, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample stratified by courier-month, with weights that scale it to the population.

    The orders with the lowest hashes are selected, so the same seed always gives the same sample.
    """
    sample_window = Window.partitionBy(*COURIER_MONTH).orderBy("ticket", "order_id_dwh")
    sampled = (
        add_settlement_month(facts)
        .selectExpr(
            *COURIER_MONTH,
            "order_id_dwh",
            "total_sum",
            f"xxhash64({seed}, order_id_dwh) AS ticket",
        )
        .withColumn("draw_no", row_number().over(sample_window))
        .where(f"draw_no <= {sample_size}")
    )
    group_sizes = (
        add_settlement_month(facts)
        .groupBy(*COURIER_MONTH)
        .agg(expr("count(*) AS group_orders"))
    )
    return null_safe_join(sampled, group_sizes, COURIER_MONTH, "inner").selectExpr(
        *COURIER_MONTH,
        "draw_no",
        "group_orders",
        f"group_orders / least(group_orders, {sample_size}) AS weight",
        "order_id_dwh",
        "total_sum",
    )
