"""Independent DuckDB reference queries for the expected rows and non-predicted columns of each model's output.

Predictions have no exact expected value; the tests evaluate them against these actual outcomes.
"""

from tallyroute.plans.expected_sql import monthly_payouts_sql

_VALID_DURATION_DELIVERIES = """(
    SELECT *, (epoch_us(delivery_ts) - epoch_us(order_ts)) / 6e7 AS actual_minutes
    FROM fct_deliveries WHERE actual_minutes > 0 AND actual_minutes <= 240)"""

SCORED_DURATIONS = f"SELECT order_id_dwh, actual_minutes FROM {_VALID_DURATION_DELIVERIES} WHERE order_ts >= '2024-02-01'"

MEDIAN_TRAINING_DURATION = f"SELECT median(actual_minutes) FROM {_VALID_DURATION_DELIVERIES} WHERE order_ts < '2024-02-01'"

SCORED_RATINGS = """
SELECT order_id_dwh, CASE WHEN rate IN (1, 2, 3) THEN true WHEN rate IN (4, 5) THEN false END AS is_low
FROM fct_deliveries WHERE order_ts >= '2024-02-01'"""

JANUARY_COURIERS = """
SELECT courier_id_dwh, count(*) FILTER (month = '2024-01') AS january_orders,
       count(*) FILTER (month = '2024-02') = 0 AS churned
FROM (SELECT *, strftime(order_ts, '%Y-%m') AS month FROM fct_deliveries)
WHERE courier_id_dwh IS NOT NULL GROUP BY 1 HAVING january_orders > 0"""

FEBRUARY_PAYOUTS = f"""
SELECT courier_id_dwh, half.payout AS accrued_payout, whole.payout AS actual_payout
FROM {monthly_payouts_sql("(FROM fct_deliveries WHERE order_ts >= '2024-02-01' AND order_ts < '2024-02-15')")} half
JOIN {monthly_payouts_sql("(FROM fct_deliveries WHERE order_ts >= '2024-02-01' AND order_ts < '2024-03-01')")} whole
    USING (courier_id_dwh)
WHERE half.rate_avg IS NOT NULL"""

FORECAST_DAYS = """
SELECT DATE '2024-02-15' + range::INT AS order_date,
       (SELECT count(*) FROM fct_deliveries WHERE order_ts::DATE = order_date) AS actual_orders,
       (SELECT count(*) / 28 FROM fct_deliveries
        WHERE order_ts::DATE BETWEEN '2024-01-18' AND '2024-02-14') AS baseline_orders
FROM range(14)"""

COURIER_PROFILES = """
SELECT courier_id_dwh, count(*) AS orders_count, avg(rate) AS rate_avg, avg(total_sum) AS amount_avg
FROM fct_deliveries WHERE courier_id_dwh IS NOT NULL GROUP BY 1 HAVING count(rate) > 0 AND count(total_sum) > 0"""

USABLE_RATINGS = """
SELECT courier_id_dwh, address, rate FROM fct_deliveries
WHERE courier_id_dwh IS NOT NULL AND address IS NOT NULL AND rate BETWEEN 1 AND 5"""
