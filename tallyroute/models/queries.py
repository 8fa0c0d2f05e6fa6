"""Named queries that run the models against a data directory.

The default dates are in the past, so each result includes the actuals alongside the predictions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyroute.functions.times import midnight
from tallyroute.models import couriers, deliveries, forecasts, ratings
from tallyroute.schemas import FCT_DELIVERIES
from tallyroute.warehouse.layers import Warehouse

SCORING_START = date(2024, 2, 1)
FORECAST_START = date(2024, 2, 15)


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(FCT_DELIVERIES)


def adjusted_courier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust courier ratings, which determine pay, for addresses that consistently rate high or low."""
    return ratings.fit_adjusted_ratings(_read_facts(spark, data_dir))


def predict_delivery_time(
    spark: SparkSession, data_dir: str, cutoff: date = SCORING_START
) -> DataFrame:
    """Predict the duration of each delivery from ``cutoff`` onwards, using features known at order time."""
    return deliveries.delivery_minutes(_read_facts(spark, data_dir), midnight(cutoff))


def predict_low_rating(
    spark: SparkSession, data_dir: str, cutoff: date = SCORING_START
) -> DataFrame:
    """Predict the risk of a low rating for each delivery from ``cutoff`` onwards, including unrated ones."""
    return deliveries.low_rating_risk(_read_facts(spark, data_dir), midnight(cutoff))


def predict_courier_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that each courier active in January 2024 makes no deliveries in February."""
    return couriers.predict_churn_risk(
        _read_facts(spark, data_dir), date(2024, 1, 1)
    ).withColumnRenamed("orders", "january_orders")


def segment_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster couriers into four segments by the factors that determine pay: volume, rating and order size."""
    return couriers.segments(_read_facts(spark, data_dir))


def forecast_month_end_payout(
    spark: SparkSession, data_dir: str, as_of: date = FORECAST_START
) -> DataFrame:
    """Forecast each courier's full-month payout as of mid-month, for cash planning."""
    return forecasts.month_end_payouts(_read_facts(spark, data_dir), as_of)


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast two weeks of daily order counts, for courier capacity planning."""
    return forecasts.daily_orders(_read_facts(spark, data_dir), first_day)
