"""Expected output of the streaming jobs, implemented independently as batch SQL for DuckDB."""

from tallyroute.plans import expected_sql as loads

RESUMABLE_INGEST = f"SELECT page_id, pos, {loads.RECORD} FROM {loads.SOUND_RECORDS}"

STREAM_DEDUPE_DELIVERIES = f"SELECT DISTINCT {loads.RECORD} FROM stg_deliveries"

STREAM_LOAD_STAR = f"""
SELECT order_id, delivery_id, courier_id_dwh, order_ts, delivery_ts, address, rate, tip_sum, order_sum AS total_sum
FROM stg_deliveries LEFT JOIN dm_couriers ON courier_id_source = courier_id
WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND order_id NOT IN {loads.LOADED_ORDERS}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id) = 1"""

STREAM_COURIER_LEDGER = f"""
SELECT courier_id_dwh, settlement_year, settlement_month, name AS courier_name, orders_count, total AS orders_total_sum,
       rate_avg, reward
FROM {loads.monthly_payouts_sql("fct_deliveries")} LEFT JOIN dm_couriers USING (courier_id_dwh)"""

STREAM_HOURLY_ORDERS = f"""
SELECT date_trunc('hour', order_ts) AS hour_start, count(*) AS records, count(*) - count(courier_id) AS unassigned,
       sum(order_sum)::DECIMAL(24, 2) AS orders_sum, sum(tip_sum)::DECIMAL(24, 2) AS tips_sum
FROM ({STREAM_DEDUPE_DELIVERIES}) WHERE order_ts IS NOT NULL GROUP BY ALL"""

STREAM_COURIER_SHIFTS = """
WITH pauses AS (
    SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY courier_id_dwh ORDER BY order_ts) + INTERVAL 2 HOUR AS starts
    FROM fct_deliveries WHERE courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL)
SELECT courier_id_dwh, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts, count(*) AS orders_count,
       sum(tip_sum)::DECIMAL(24, 2) AS tips_sum
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY courier_id_dwh ORDER BY order_ts) AS shift FROM pauses)
GROUP BY courier_id_dwh, shift"""

STREAM_AWAIT_COURIERS = """
SELECT d.id, order_id, courier_id, CASE WHEN r.id IS NULL THEN 'waiting' ELSE 'released' END AS status,
       name AS courier_name, (r.load_date - d.load_date)::INT AS waited_days
FROM stg_deliveries d
LEFT JOIN (FROM stg_couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY load_date, id) = 1) r
    USING (courier_id)
WHERE courier_id IS NOT NULL AND (r.load_date <= d.load_date) IS NOT TRUE"""

STREAM_BAND_CHANGES = f"""
WITH running AS (
    SELECT order_id_dwh, courier_id_dwh, {loads.MONTH}, count(*) OVER w AS ratings, avg(rate) OVER w AS rate_avg
    FROM fct_deliveries WHERE courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL AND rate IS NOT NULL
    WINDOW w AS (PARTITION BY courier_id_dwh, date_trunc('month', order_ts) ORDER BY order_id_dwh))
SELECT order_id_dwh, courier_id_dwh, settlement_year, settlement_month,
       lag({loads.band("rate_avg")}) OVER (PARTITION BY courier_id_dwh, settlement_year,
           settlement_month ORDER BY ratings)
           AS old_band,
       {loads.band("rate_avg")} AS new_band, ratings, rate_avg
FROM running QUALIFY old_band <> new_band"""
