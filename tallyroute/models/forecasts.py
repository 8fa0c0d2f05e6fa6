"""Forecasts for cash and capacity planning, returned alongside the actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tallyroute.functions.casts import cast_columns
from tallyroute.functions.payout import STANDARD_TARIFF, Tariff
from tallyroute.functions.times import first_of_month, midnight, timestamp_literal
from tallyroute.models.fitting import fit_median_regression
from tallyroute.plans.ledger import COURIER_MONTH, add_settlement_month
from tallyroute.runtime import materialize_with_metrics
from tallyroute.schemas import MONEY

# Days added to each courier's tenure, so that one working day does not count as full attendance.
DAMPING_DAYS = 4
# Cap on the forecast order rate, as a multiple of the courier's historical run rate.
MAX_SPEEDUP = 3
# Lookback window for the baseline forecast, which is the mean daily order count.
BASELINE_DAYS = 28
# Shrinks the slope towards zero, equivalent to one extra observation at the mean, a week from the centre.
SLOPE_DAMPING = 7**2


def _aggregate_month_progress(
    facts: DataFrame, cutoff_day: int, tariff: Tariff
) -> DataFrame:
    """Aggregate the courier-months that have a rating by ``cutoff_day``.

    ``early_*`` columns are month-to-date at the cutoff, ``career_*`` are lifetime-to-date at the cutoff,
    and ``whole_*`` cover the full month.
    """
    aggregates = {
        "orders": "count(*)",
        "ratings": "count(rate)",
        "stars": "sum(rate)",
        "total": "sum(total_sum)",
        "days": "1",
    }
    courier_months = (
        add_settlement_month(facts)
        .groupBy(*COURIER_MONTH, F.expr("date(order_ts) AS day"))
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            )
        )
        .groupBy(*COURIER_MONTH)
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr(
                f"{cutoff_day} - max(day(day)) FILTER (WHERE day(day) <= {cutoff_day}) AS idle_days"
            ),
            *(F.expr(f"sum({name}) AS whole_{name}") for name in aggregates),
            *(
                F.expr(
                    f"sum({name}) FILTER (WHERE day(day) <= {cutoff_day}) AS early_{name}"
                )
                for name in aggregates
            ),
        )
    )
    courier_window = Window.partitionBy("courier_id_dwh").orderBy("first_day")
    preceding = courier_window.rowsBetween(Window.unboundedPreceding, -1)
    tenure = (
        f"datediff(trunc(first_day, 'MM'), career_start) + {cutoff_day + DAMPING_DAYS}"
    )
    return (
        courier_months.select(
            "*",
            F.min("first_day").over(courier_window).alias("career_start"),
            *(
                (
                    zeroifnull(F.sum(f"whole_{name}").over(preceding))
                    + col(f"early_{name}")
                ).alias(f"career_{name}")
                for name in ("orders", "ratings", "stars", "days")
            ),
        )
        .where("early_ratings > 0")
        .withColumns(
            {
                "accrued_payout": tariff.payout(
                    "early_stars / early_ratings", "early_total", "early_orders"
                ),
                "actual_payout": tariff.payout(
                    "whole_stars / whole_ratings", "whole_total", "whole_orders"
                ),
                "career_rating": F.expr("career_stars / career_ratings"),
                "attendance": F.expr(f"career_days / ({tenure})"),
                "orders_at_pace": F.expr(
                    f"career_orders / ({tenure}) * (day(last_day(first_day)) - {cutoff_day})"
                ),
            }
        )
    )


def month_end_payouts(
    facts: DataFrame, as_of: date, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return each courier's payout accrued before ``as_of`` and the forecast for the full month.

    A plain run-rate projection overestimates new or recently inactive couriers, so an adjustment factor is
    fitted on earlier months cut off at the same day. The expected remaining orders are added at the median
    order amount and the courier's lifetime rating, and the tariff is applied as usual.
    """
    if as_of.day == 1:
        raise ValueError("nothing has accrued before the first day of a month")
    history = facts.where(
        f"courier_id_dwh IS NOT NULL AND order_ts < {timestamp_literal(first_of_month(as_of, -1))}"
    )
    courier_months, metrics = materialize_with_metrics(
        _aggregate_month_progress(history, as_of.day - 1, tariff),
        amount="nvl(percentile_approx(double(early_total) / early_orders, 0.5), 0)",
    )
    is_current_month = f"first_day >= DATE'{as_of.replace(day=1)}'"
    run_rate_factor = fit_median_regression(
        courier_months.where(f"NOT {is_current_month} AND orders_at_pace > 0"),
        features=(
            "ln(attendance)",
            "idle_days * attendance",
            "ln(career_days)",
            "career_rating",
        ),
        label="(whole_orders - early_orders) / orders_at_pace",
        weight="orders_at_pace",
        default=1.0,
    )
    predicted_payout = tariff.payout(
        "(early_stars + more * career_rating) / (early_ratings + more)",
        f"nvl(early_total, 0) + more * {metrics['amount']!r}D",
        "early_orders + more",
    )
    forecast = (
        courier_months.where(is_current_month)
        .withColumn("share", run_rate_factor)
        .withColumn(
            "more", F.expr(f"orders_at_pace * least(greatest(share, 0), {MAX_SPEEDUP})")
        )
        .select(
            "courier_id_dwh",
            "accrued_payout",
            "actual_payout",
            predicted_payout.alias("predicted_payout"),
        )
    )
    return cast_columns(forecast, accrued_payout=MONEY, actual_payout=MONEY)


def daily_orders(
    facts: DataFrame, first_day: date, horizon: int = 14, half_life_days: float = 28
) -> DataFrame:
    """Forecast order counts for ``horizon`` days starting at ``first_day``, training on all earlier days.

    A separate linear trend is fitted per weekday, which lets the weekly peak grow with the business. Counts
    are square-root transformed to stabilize their variance. Observation weights halve every
    ``half_life_days``, and slopes are damped so that a short history gives a flat line. After the first
    order, days without orders count as 0.
    """
    daily_counts = (
        facts.where(
            f"order_ts < {timestamp_literal(midnight(first_day + timedelta(days=horizon)))}"
        )
        .groupBy(F.expr(f"datediff(date(order_ts), DATE'{first_day}') AS day"))
        .count()
    )
    # From here on there is one row per calendar day.
    calendar = daily_counts.selectExpr(
        "map_from_entries(collect_list(struct(day, count))) AS counts",
        "least(min(day), 0) AS first",
        f"nvl(sum(count) FILTER (WHERE day BETWEEN -{BASELINE_DAYS} AND -1), 0) / {BASELINE_DAYS} AS baseline",
    ).selectExpr(
        "counts", "baseline", f"explode(sequence(first, {horizon - 1})) AS day"
    )

    def weighted_sum(expr: str) -> str:
        return f"sum(weight * {expr}) OVER (PARTITION BY pmod(day, 7))"

    slope = f"{weighted_sum('(day - centre) * (root - level)')} / ({weighted_sum('pow(day - centre, 2)')} + {SLOPE_DAMPING})"
    return (
        calendar.selectExpr("day", "baseline", "nvl(counts[day], 0) AS orders")
        .selectExpr(
            "*",
            "sqrt(orders) AS root",
            f"if(day < 0, pow(2, day / {half_life_days}), NULL) AS weight",
        )
        .selectExpr("*", f"{weighted_sum('day')} / {weighted_sum('1')} AS centre")
        .selectExpr("*", f"{weighted_sum('root')} / {weighted_sum('1')} AS level")
        .selectExpr("*", f"level + {slope} * (day - centre) AS trend")
        .where("day >= 0")
        .selectExpr(
            f"date_add(DATE'{first_day}', day) AS order_date",
            "orders AS actual_orders",
            "baseline AS baseline_orders",
            "if(trend IS NULL, baseline, pow(greatest(trend, 0), 2)) AS predicted_orders",
        )
    )
