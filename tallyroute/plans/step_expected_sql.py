"""Independent DuckDB SQL queries defining the expected result of each step of the daily run."""

from tallyroute.plans import expected_sql as loads

_MONTHS = loads.monthly_payouts_sql("fct_deliveries")
_COURIER_MONTH = "courier_id_dwh, settlement_year, settlement_month"

DECODE_JSON_PAGES = f"""
SELECT page_id, pos, item ->> '_id' AS courier_id, item ->> 'name' AS name FROM {loads.json_objects_sql("courier_pages")}"""

_FIRST_FAULTS = f"""(
    SELECT page_id, pos, arg_min(problem || ':' || field_name, list_position(fields, field_name)) AS fault
    FROM (SELECT *, string_split('{loads.RECORD.replace("order_sum", "sum")}', ', ') AS fields
          FROM {loads.UNFIT_DELIVERY_FIELDS})
    GROUP BY ALL)"""

CONFORM_TYPES = f"""
SELECT * REPLACE (CASE WHEN length(order_id) <= 30 THEN order_id END AS order_id,
                  CASE WHEN length(delivery_id) <= 30 THEN delivery_id END AS delivery_id,
                  CASE WHEN length(courier_id) <= 30 THEN courier_id END AS courier_id)
FROM (
    SELECT page_id, pos, {loads.TYPED_FIELDS},
           CASE WHEN json_type(item) = 'OBJECT' THEN fault ELSE 'not_an_object' END AS reason
    FROM {loads.elements("delivery_pages")} LEFT JOIN {_FIRST_FAULTS} USING (page_id, pos))"""

APPEND_ROWS = "SELECT * FROM stg_deliveries"

SCAN_LAYER_TABLE = "SELECT * FROM fct_deliveries"

COUNT_LOADED_ROWS = """
SELECT DISTINCT feed, load_date, count(*) OVER (PARTITION BY feed, load_date) AS loaded_rows,
       count(*) OVER (PARTITION BY feed ORDER BY load_date) AS total_rows
FROM (SELECT 'couriers' AS feed, load_date FROM stg_couriers UNION ALL SELECT 'deliveries', load_date
    FROM stg_deliveries)"""

HIGH_WATER_MARK = """
SELECT load_date, max(id) AS last_id, max(order_ts) AS last_order_ts, max(delivery_ts) AS last_delivery_ts
FROM stg_deliveries GROUP BY ALL"""

FORMAT_CURSOR_TIMESTAMP = """
SELECT load_date, strftime(max(order_ts), '%Y-%m-%d %H:%M:%S.%f') AS cursor_text,
       strftime(max(order_ts), '%Y-%m-%d %H:%M:%S') AS request_from
FROM stg_deliveries GROUP BY ALL"""

CURSOR_JSON_ROUNDTRIP = """
SELECT load_date,
       coalesce('{"last_load_date":"' || strftime(max(order_ts), '%Y-%m-%d %H:%M:%S.%f') || '"}', '{}')
           AS workflow_settings,
       max(order_ts) AS cursor_ts
FROM stg_deliveries GROUP BY ALL"""

LOAD_WINDOW_BOUNDS = """
SELECT load_date, (load_date - 7)::TIMESTAMP AS window_start, load_date::TIMESTAMP AS window_end,
       count(*) AS staged_rows,
       count(*) FILTER (load_date - order_ts::DATE BETWEEN 1 AND 7) AS rows_in_window
FROM stg_deliveries GROUP BY ALL"""

MONTH_START_OFFSET = """
SELECT load_date, date_trunc('month', load_date - INTERVAL 2 MONTH)::DATE AS first_open_month,
       count(*) FILTER (date_diff('month', order_ts, load_date::TIMESTAMP) > 2) AS rows_for_closed_months
FROM stg_deliveries GROUP BY ALL"""

ORDERS_AFTER_CURSOR = f"SELECT order_id, order_ts FROM {loads.PENDING_ORDERS}"

DELIVERIES_AFTER_CURSOR = (
    f"SELECT delivery_id, delivery_ts FROM {loads.PENDING_DELIVERIES}"
)

COURIERS_AFTER_ID = f"SELECT id, courier_id, name FROM {loads.PENDING_COURIERS}"

ASSIGN_SURROGATE_KEYS = """
SELECT order_id,
       coalesce(order_id_dwh,
                coalesce(greatest((SELECT max(order_id_dwh) FROM dm_orders),
                    (SELECT max(order_id_dwh) FROM fct_deliveries)), 0)
                + row_number() OVER (PARTITION BY order_id_dwh ORDER BY order_id)) AS order_id_dwh
FROM (SELECT DISTINCT order_id FROM stg_deliveries WHERE order_id IS NOT NULL) LEFT JOIN dm_orders
    ON order_id_source = order_id"""

LOOKUP_BY_KEY = """
SELECT courier_id, count(*) AS staged_rows, courier_id_dwh
FROM stg_deliveries LEFT JOIN dm_couriers ON courier_id_source = courier_id GROUP BY ALL"""

RESOLVE_SURROGATE_KEYS = """
SELECT id, order_id_dwh, delivery_id_dwh, courier_id_dwh FROM stg_deliveries
LEFT JOIN dm_orders ON order_id_source = order_id
LEFT JOIN dm_deliveries ON delivery_id_source = delivery_id
LEFT JOIN dm_couriers ON courier_id_source = courier_id"""

AGGREGATE_FACT_GRAIN = f"""
SELECT order_id, count(*) AS records,
       count(DISTINCT (order_ts, delivery_id, courier_id, address, delivery_ts, rate)) > 1 AS conflicting,
       sum(tip_sum)::DECIMAL(24, 2) AS tip_sum, sum(order_sum)::DECIMAL(24, 2) AS total_sum
FROM (SELECT DISTINCT {loads.RECORD} FROM {loads.PENDING_FACTS}) GROUP BY order_id"""

FILTER_TRAILING_MONTHS = f"SELECT * FROM {loads.OPEN_FACTS}"

PROJECT_COLUMNS = f"""
SELECT order_id_dwh, courier_id_dwh AS courier_id, {loads.MONTH}, rate, total_sum, tip_sum
FROM fct_deliveries WHERE order_ts IS NOT NULL"""

ATTACH_COURIER_NAME = """
SELECT courier_id_dwh, order_id_dwh, name AS courier_name FROM fct_deliveries LEFT JOIN dm_couriers
           USING (courier_id_dwh)"""

SETTLEMENT_YEAR_MONTH = f"""
SELECT {loads.MONTH}, count(*) AS orders_count,
       count(*) FILTER (date_diff('month', order_ts, delivery_ts) <> 0) AS delivered_in_other_month
FROM fct_deliveries WHERE order_ts IS NOT NULL GROUP BY ALL"""

AGGREGATE_COURIER_MONTH = f"""
SELECT {_COURIER_MONTH}, orders_count, total AS orders_total_sum, rate_avg, tips AS tips_sum FROM {_MONTHS}"""

PROCESSING_FEE = f"""
SELECT {_COURIER_MONTH}, total AS orders_total_sum, (total * 0.25)::DECIMAL(18, 4) AS order_processing_fee
FROM {_MONTHS}"""

TIERED_PAYOUT = f"SELECT {_COURIER_MONTH}, rate_avg, band, payout FROM {_MONTHS}"

COURIER_REWARD = (
    f"SELECT {_COURIER_MONTH}, payout, tips AS tips_sum, reward FROM {_MONTHS}"
)

FILTER_SETTLEMENT_PERIOD = "SELECT * FROM dm_courier_ledger WHERE settlement_year * 100 + settlement_month >= 202401"

SCALAR_SUBQUERY_CUTOFF = """
SELECT * FROM dm_courier_ledger
WHERE settlement_year * 100 + settlement_month > (SELECT coalesce(strftime(max(order_ts), '%Y%m')::INT, 0)
    FROM fct_deliveries)"""

PERIOD_LABEL = """
SELECT strftime(order_ts, '%Y-%m') AS period_label, count(*) AS orders_count,
       sum(total_sum)::DECIMAL(24, 2) AS orders_total_sum
FROM fct_deliveries GROUP BY ALL"""

UPSERT_BY_KEY = f"""
WITH recomputed AS (
    SELECT courier_id_dwh AS courier_id, {loads.FIGURES} FROM {_MONTHS} LEFT JOIN dm_couriers USING (courier_id_dwh)),
merged AS (
    SELECT coalesce(p.id, (SELECT coalesce(max(id), 0) FROM dm_courier_ledger) + row_number() OVER (
               PARTITION BY p.id ORDER BY r.courier_id NULLS FIRST, r.settlement_year, r.settlement_month)) AS id, r.*
    FROM recomputed r LEFT JOIN dm_courier_ledger p
      ON p.courier_id IS NOT DISTINCT FROM r.courier_id
     AND p.settlement_year = r.settlement_year AND p.settlement_month = r.settlement_month),
changed AS (FROM merged EXCEPT FROM dm_courier_ledger)
SELECT *, CASE WHEN id IN (SELECT id FROM dm_courier_ledger) THEN 'updated' ELSE 'inserted' END AS change FROM changed
UNION ALL SELECT *, 'unchanged' FROM dm_courier_ledger ANTI JOIN changed USING (id)"""
