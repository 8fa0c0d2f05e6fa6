"""Independent DuckDB reference queries that define the expected results of the data quality checks and audits."""

from tallyroute.plans import expected_sql as loads

_DELIVERY_LAYOUT = (
    "order_id,order_ts,delivery_id,courier_id,address,delivery_ts,rate,sum,tip_sum"
)

AUDIT_FEED_FETCHES = f"""
WITH pages AS (
    SELECT 'couriers' AS feed, * FROM {loads.pages_with_size_sql("courier_pages")}
    UNION ALL BY NAME SELECT 'deliveries' AS feed, * FROM {loads.pages_with_size_sql("delivery_pages")}),
marked AS (
    SELECT *, page_id = max(page_id) FILTER (size IS NOT NULL) OVER (PARTITION BY feed, fetch_id, page_offset) AS used
    FROM pages)
SELECT feed, fetch_id, count(*) AS responses, count(*) FILTER (size IS NULL) AS failed,
       count(size) FILTER (NOT used) AS repeated_pages, coalesce(sum(size) FILTER (used), 0)::BIGINT AS records,
       coalesce(max(page_offset + size) FILTER (used), 0) AS next_offset,
       greatest(next_offset - records, 0) AS missing_records,
       count(*) FILTER (size = 0 OR (feed = 'deliveries' AND http_status = 400)) > 0 AS ended
FROM marked GROUP BY feed, fetch_id"""

FEED_SCHEMA_DRIFT = f"""
WITH shapes AS (
    SELECT 'couriers' AS feed, ['_id', 'name'] AS expected, page_id, json_keys(item) AS names
    FROM {loads.json_objects_sql("courier_pages")}
    UNION ALL SELECT 'deliveries', string_split('{_DELIVERY_LAYOUT}', ','), page_id, json_keys(item)
    FROM {loads.json_objects_sql("delivery_pages")})
SELECT feed, coalesce(array_to_string(names, ','), '') AS layout, count(*) AS records, min(page_id) AS first_page_id,
       (len(expected) - len(list_intersect(expected, names)))::INT AS missing_fields,
       (list_unique(names) - len(list_intersect(expected, names)))::INT AS extra_fields,
       CASE WHEN names = expected THEN 'expected' WHEN missing_fields + extra_fields = 0 THEN 'reordered'
           ELSE 'changed' END AS status
FROM shapes GROUP BY feed, expected, names"""

CHECK_VALUE_BOUNDS = f"""
SELECT 'couriers' AS feed, * FROM {loads.invalid_fields_sql("courier_pages", ("_id",), typed=False)}
UNION ALL SELECT 'deliveries', * FROM {loads.UNFIT_DELIVERY_FIELDS}"""

LAST_ROW_PER_PAGE = f"""
SELECT page_id, fetch_id, size AS elements, {loads.as_timestamp("(item ->> 'order_ts')")} AS last_order_ts,
       strftime(last_order_ts, '%Y-%m-%d %H:%M:%S') AS resume_from
FROM {loads.elements("delivery_pages")} WHERE pos = size - 1"""

PROFILE_STAGING_LOADS = f"""
SELECT load_date, count(*) AS staged_rows, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (sighting > 1) AS repeated_rows,
       count(*) FILTER (order_id IS NULL OR delivery_id IS NULL OR courier_id IS NULL) AS missing_keys,
       count(*) - count(rate) AS unrated, count(*) FILTER (rate < 1 OR rate > 5) AS odd_rates,
       count(*) FILTER (order_sum < 0 OR tip_sum < 0) AS negative_money,
       count(*) FILTER (delivery_ts < order_ts) AS reversed_times
FROM (SELECT *, row_number() OVER (PARTITION BY {loads.RECORD} ORDER BY id) AS sighting FROM stg_deliveries)
GROUP BY load_date"""

ARRIVAL_DELAY_DISTRIBUTION = """
WITH firsts AS (
    SELECT date_trunc('month', order_ts)::DATE AS order_month, (load_date - order_ts::DATE)::INT AS delay_days,
           order_sum
    FROM stg_deliveries WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id) = 1)
SELECT order_month, delay_days, count(*) AS orders_count, sum(order_sum)::DECIMAL(24, 2) AS orders_sum, arrived_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY order_month ORDER BY delay_days) AS arrived_share FROM firsts)
GROUP BY ALL"""

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT * FROM (
        SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS batch_rows, min(id) AS first_id,
               EXISTS (FROM {table} WHERE {key}_source = b.{key}) AS in_table
        FROM {batch} b WHERE {key} IS NOT NULL GROUP BY {key})
    WHERE batch_rows > 1 OR in_table"""
    for table, key, batch in (
        ("dm_orders", "order_id", loads.PENDING_ORDERS),
        ("dm_deliveries", "delivery_id", loads.PENDING_DELIVERIES),
        ("dm_couriers", "courier_id", loads.PENDING_COURIERS),
    )
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, id, '{column}' AS column_name, load_date, {column == "order_id"} AS blocking
    FROM {table} WHERE {column} IS NULL"""
    for table, columns in (
        (
            "stg_deliveries",
            ("order_id", "order_ts", "delivery_id", "delivery_ts", "courier_id"),
        ),
        ("stg_couriers", ("courier_id",)),
    )
    for column in columns
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT order_id_dwh, '{key}' AS column_name, {key} AS missing_key FROM fct_deliveries
    WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {table})"""
    for table, key in (
        ("dm_orders", "order_id_dwh"),
        ("dm_deliveries", "delivery_id_dwh"),
        ("dm_couriers", "courier_id_dwh"),
    )
)

GATE_FACT_BATCH = f"""
WITH batch AS (SELECT DISTINCT {loads.RECORD} FROM {loads.PENDING_FACTS}),
rules AS (
    SELECT 'null_order' AS rule, true AS blocking, count(*) AS violations FROM batch WHERE order_id IS NULL
    UNION ALL SELECT 'conflicting_order', true, count(order_id) FROM (
        SELECT order_id FROM (SELECT DISTINCT * EXCLUDE (order_sum, tip_sum) FROM batch) GROUP BY order_id
                   HAVING count(*) > 1)
    UNION ALL SELECT 'already_loaded', false, count(DISTINCT order_id) FROM batch
    WHERE order_id IN {loads.LOADED_ORDERS})
SELECT *, (SELECT count(*) FROM batch) AS batch_rows, NOT bool_or(blocking AND violations > 0) OVER () AS may_write
FROM rules"""

RECONCILE_STAGING_TO_FACT = f"""
WITH staged AS (
    SELECT order_id, sum(order_sum)::DECIMAL(24, 2) AS staged_sum, bool_or(order_ts > {loads.FACT_CURSOR}) AS pending
    FROM (SELECT DISTINCT {loads.RECORD} FROM stg_deliveries WHERE order_id IS NOT NULL) GROUP BY order_id)
SELECT coalesce(order_id, order_id_source) AS order_id,
       CASE WHEN order_id IS NULL THEN 'not_staged' WHEN order_id_source IS NOT NULL THEN 'amount_differs'
            WHEN pending THEN 'pending' ELSE 'lost' END AS status,
       staged_sum, total_sum AS fact_sum
FROM staged FULL JOIN (FROM fct_deliveries JOIN dm_orders USING (order_id_dwh)) ON order_id = order_id_source
WHERE order_id IS DISTINCT FROM order_id_source OR staged_sum IS DISTINCT FROM total_sum"""

RECONCILE_COURIER_ROSTER = f"""
WITH listed AS (
    SELECT item ->> '_id' AS feed_id, item ->> 'name' AS feed_name FROM {loads.json_objects_sql("courier_pages")}
    WHERE length(feed_id) <= 30 QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY page_id DESC, pos DESC) = 1)
SELECT coalesce(feed_id, courier_id_source) AS courier_id,
       CASE WHEN courier_id_source IS NULL THEN 'feed_only' WHEN feed_id IS NULL THEN 'dimension_only'
           ELSE 'renamed' END AS status,
       feed_name, name AS stored_name
FROM listed FULL JOIN (FROM dm_couriers WHERE courier_id_source IS NOT NULL) ON feed_id = courier_id_source
WHERE feed_id IS DISTINCT FROM courier_id_source OR feed_name IS DISTINCT FROM name"""
