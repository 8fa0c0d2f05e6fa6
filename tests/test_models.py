"""Test models for held-out accuracy, absence of data leakage, and valid output on edge-case or missing input."""

import math
from collections import defaultdict
from datetime import date, datetime

import numpy
import pandas
import pytest
from pyspark.sql.functions import expr

from tallyroute import Warehouse
from tallyroute.models import couriers, deliveries, expected_sql, forecasts, queries
from tallyroute.schemas import FCT_DELIVERIES
from tests.building import make_fact
from tests.comparing import assert_matches_sql, fetch_sql_rows

CUTOFF = datetime(2024, 2, 1)

# Each model's query, prediction column and valid range.
ESTIMATES = [
    (queries.predict_delivery_time, "predicted_minutes", 1, 240),
    (queries.predict_low_rating, "low_probability", 0, 1),
    (queries.predict_courier_churn, "churn_probability", 0, 1),
    (queries.forecast_month_end_payout, "predicted_payout", 0, 1e12),
    (queries.forecast_daily_orders, "predicted_orders", 0, 1e12),
    (queries.segment_couriers, "segment", 0, 3),
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def table(df) -> pandas.DataFrame:
    return pandas.DataFrame(df.collect(), columns=df.columns)


def area_under_curve(labels: pandas.Series, scores: pandas.Series) -> float:
    is_positive = labels.astype(bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def mean_absolute_error(predicted, actual: pandas.Series) -> float:
    return (predicted - actual).abs().mean()


def test_delivery_time_model_beats_median_baseline(spark, folder):
    result_df = queries.predict_delivery_time(spark, folder)
    assert_matches_sql(
        result_df.drop("predicted_minutes"), folder, expected_sql.SCORED_DURATIONS
    )
    [(median,)] = fetch_sql_rows(folder, expected_sql.MEDIAN_TRAINING_DURATION)
    pdf = table(result_df)
    assert mean_absolute_error(
        pdf.predicted_minutes, pdf.actual_minutes
    ) <= 0.8 * mean_absolute_error(median, pdf.actual_minutes)


def test_low_rating_model_meets_auc_threshold(spark, folder):
    result_df = queries.predict_low_rating(spark, folder)
    assert_matches_sql(
        result_df.drop("low_probability"), folder, expected_sql.SCORED_RATINGS
    )
    rated_pdf = table(result_df).dropna()
    assert area_under_curve(rated_pdf.is_low, rated_pdf.low_probability) >= 0.72


def test_churn_model_meets_auc_threshold(spark, large):
    result_df = queries.predict_courier_churn(spark, large)
    assert_matches_sql(
        result_df.drop("churn_probability"), large, expected_sql.JANUARY_COURIERS
    )
    pdf = table(result_df)
    assert area_under_curve(pdf.churned, pdf.churn_probability) >= 0.7


def test_payout_forecast_beats_accrual_baseline(spark, large):
    result_df = queries.forecast_month_end_payout(spark, large)
    assert_matches_sql(
        result_df.drop("predicted_payout"), large, expected_sql.FEBRUARY_PAYOUTS
    )
    pdf = table(result_df).astype(float)
    actual = pdf.actual_payout
    assert mean_absolute_error(
        pdf.predicted_payout, actual
    ) <= 0.85 * mean_absolute_error(pdf.accrued_payout, actual)


def test_order_forecast_beats_constant_baseline(spark, large):
    result_df = queries.forecast_daily_orders(spark, large)
    assert_matches_sql(
        result_df.drop("predicted_orders"), large, expected_sql.FORECAST_DAYS
    )
    pdf = table(result_df)
    actual = pdf.actual_orders
    assert mean_absolute_error(
        pdf.predicted_orders, actual
    ) <= 0.4 * mean_absolute_error(pdf.baseline_orders, actual)


def test_segments_meet_explained_variance_threshold(spark, folder):
    result_df = queries.segment_couriers(spark, folder)
    assert_matches_sql(result_df.drop("segment"), folder, expected_sql.COURIER_PROFILES)
    pdf = table(result_df)
    features = pdf.assign(volume=numpy.log(pdf.orders_count))[
        ["volume", "rate_avg", "amount_avg"]
    ]
    scaled = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(pdf.segment).transform("mean")) ** 2).to_numpy().sum()
    )
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.55 * scaled.size


@pytest.mark.parametrize("plans", ["small", "large"])
def test_adjusted_ratings_match_python_reference(spark, request, awkward, plans):
    if plans == "large":
        request.getfixturevalue("as_if_large")
    rated_rows = fetch_sql_rows(awkward, expected_sql.USABLE_RATINGS)
    global_mean = sum(rating for *_, rating in rated_rows) / len(rated_rows)
    effects = [defaultdict(float), defaultdict(float)]
    for factor in (1, 0) * 10:
        residuals = defaultdict(list)
        for row in rated_rows:
            residuals[row[factor]].append(
                row[2] - global_mean - effects[1 - factor][row[1 - factor]]
            )
        effects[factor] = {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    rows = queries.adjusted_courier_ratings(spark, awkward).collect()
    assert {
        row.courier_id_dwh: row.adjusted_rate - global_mean for row in rows
    } == pytest.approx(effects[0], abs=1e-12)
    for row in rows:
        ratings = [
            rating
            for courier_id, _, rating in rated_rows
            if courier_id == row.courier_id_dwh
        ]
        assert (row.ratings, row.raw_rate) == (
            len(ratings),
            sum(ratings) / len(ratings),
        )


@pytest.mark.parametrize(
    "model, start, changes",
    [
        (
            deliveries.delivery_minutes,
            CUTOFF,
            {"delivery_ts": "order_ts + INTERVAL 9 MINUTES", "rate": "1"},
        ),
        (deliveries.low_rating_risk, CUTOFF, {"rate": "1", "tip_sum": "0"}),
        (
            lambda facts_df, _: couriers.predict_churn_risk(facts_df, date(2024, 1, 1)),
            CUTOFF,
            {"courier_id_dwh": "1"},
        ),
        (
            forecasts.month_end_payouts,
            date(2024, 2, 15),
            {"rate": "1", "total_sum": "90000"},
        ),
        (forecasts.daily_orders, date(2024, 2, 15), {"order_ts": "NULL"}),
    ],
    ids=["minutes", "low rating", "churn", "payout", "orders"],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, sample, model, start, changes
):
    facts_df = Warehouse(spark, sample).read(FCT_DELIVERIES)
    is_future = f"order_ts >= TIMESTAMP_NTZ'{start}'"
    perturbed_df = facts_df.withColumns(
        {
            name: expr(f"if({is_future}, {value}, {name})")
            for name, value in changes.items()
        }
    )
    before, after = (
        {row[0]: row[-1] for row in model(df, start).collect()}
        for df in (facts_df, perturbed_df)
    )
    assert before and {key: after[key] for key in before} == pytest.approx(before)


@pytest.mark.parametrize(
    "query, column, lowest, highest",
    ESTIMATES,
    ids=[column for _, column, *_ in ESTIMATES],
)
def test_predictions_stay_in_range_on_edge_case_or_minimal_input(
    spark, awkward, export, query, column, lowest, highest
):
    timestamps = ["2024-01-31 23:59:00", "2024-02-01 00:05:00"]
    no_history_dir = export(
        fct_deliveries=[
            make_fact(time=ts, delivery_ts="2024-02-01 00:30:00") for ts in timestamps
        ]
    )
    for data_dir in (awkward, no_history_dir):
        values = [row[column] for row in query(spark, data_dir).collect()]
        assert values and all(
            math.isfinite(value) and lowest <= value <= highest for value in values
        )
