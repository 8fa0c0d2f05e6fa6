"""Independent DuckDB SQL reference queries for the expected load results on run date 2024-03-31.

The queries read a flat export, with each file registered as a view of the same name. They favor
readability over scalability, and the tests compare the Spark job output against them.
"""

RECORD = "order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, order_sum, tip_sum"
FACT_VALUES = "order_ts, delivery_ts, address, rate, tip_sum, total_sum"
MONTH = (
    "year(order_ts)::INT AS settlement_year, month(order_ts)::INT AS settlement_month"
)
LOADED_ORDERS = (
    "(SELECT order_id_source FROM dm_orders JOIN fct_deliveries USING (order_id_dwh))"
)
OPEN_FACTS = "(SELECT * FROM fct_deliveries WHERE order_ts >= TIMESTAMP '2024-01-01')"


def as_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def is_number(text: str) -> str:
    return rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def as_money(text: str) -> str:
    rounded_expr = f"round(try_cast({text} AS DECIMAL(38, 12)), 2)"
    return f"CASE WHEN {is_number(text)} THEN try_cast({rounded_expr} AS DECIMAL(14, 2)) END"


def as_integer(text: str, kind: str = "INT") -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+(\.0*)?') THEN try_cast({text} AS {kind}) END"


def saved_cursor(workflow: str, field: str = "last_load_date") -> str:
    raw_expr = f"(CASE WHEN json_valid(workflow_settings) THEN workflow_settings END ->> '{field}')"
    parsed_expr = (
        as_timestamp(raw_expr)
        if field == "last_load_date"
        else as_integer(raw_expr, "BIGINT")
    )
    return f"(SELECT max({parsed_expr}) FROM srv_wf_settings WHERE workflow_key = '{workflow}')"


def star_cursor_sql(workflow: str) -> str:
    return f"coalesce({saved_cursor(workflow)}, TIMESTAMP '2023-12-22')"


def band(rating: str) -> str:
    return f"""CASE WHEN {rating} < 4 THEN 1 WHEN {rating} < 4.5 THEN 2
                    WHEN {rating} < 4.9 THEN 3 WHEN {rating} >= 4.9 THEN 4 END"""


def payout(rating: str, total: str, orders: str) -> str:
    payout_rate = f"[0.05, 0.07, 0.08, 0.10][{band(rating)}]"
    min_per_order = f"[100, 150, 175, 200][{band(rating)}]"
    return f"greatest({total}::DECIMAL(24, 2) * {payout_rate}, {orders}::BIGINT * {min_per_order})"


def monthly_payouts_sql(facts: str, courier_col: str = "courier_id_dwh") -> str:
    """Build SQL that computes totals, rating band, payout and reward from ``facts`` per courier and month."""
    return f"""(
        SELECT * EXCLUDE (exact), {band("rate_avg")} AS band, round(exact, 2)::DECIMAL(14, 2) AS payout,
               round(exact + tips * 0.95, 2)::DECIMAL(14, 2) AS reward
        FROM (
            SELECT {courier_col}, {MONTH}, count(*) AS orders_count, sum(total_sum)::DECIMAL(24, 2) AS total,
                   avg(rate) AS rate_avg, sum(tip_sum)::DECIMAL(24, 2) AS tips,
                   {payout("avg(rate)", "sum(total_sum)", "count(*)")} AS exact
            FROM {facts} WHERE order_ts IS NOT NULL GROUP BY 1, 2, 3))"""


def pages_with_size_sql(table: str) -> str:
    """Build SQL that adds each page's JSON array length as ``size``, which is null for unusable pages."""
    # DuckDB accepts trailing commas, NaN and Infinity, which are not valid JSON.
    body_without_strings = r"""regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = (
        rf"regexp_matches({body_without_strings}, ',\s*[\]}}]|nan|inf', 'i')"
    )
    valid_body = f"CASE WHEN http_status = 200 AND json_valid(body) AND NOT {is_nonstandard} THEN body END"
    size_expr = f"CASE WHEN json_type({valid_body}) = 'ARRAY' THEN json_array_length({valid_body})::INT END"
    return f"(SELECT *, {size_expr} AS size FROM {table})"


def elements(table: str) -> str:
    """Build SQL that explodes usable pages into one row per element, with index ``pos`` and JSON ``item``."""
    return f"""(
        SELECT page_id, fetch_id, page_offset, size, unnest(range(size))::INT AS pos, unnest(items) AS item
        FROM (SELECT *, json_extract(CASE WHEN size > 0 THEN body END, '$[*]') AS items FROM {pages_with_size_sql(table)}))"""


def json_objects_sql(table: str) -> str:
    return f"(SELECT * FROM {elements(table)} WHERE json_type(item) = 'OBJECT')"


def invalid_fields_sql(table: str, ids: tuple[str, ...], typed: bool) -> str:
    """Build SQL that returns one row per invalid field of each JSON object."""
    checks = {
        name: f"CASE WHEN length(item ->> '{name}') > 30 THEN 'too_long' END"
        for name in ids
    }
    if typed:
        for name in ("order_ts", "delivery_ts", "rate", "sum", "tip_sum"):
            raw_expr = f"(item ->> '{name}')"
            if name.endswith("_ts"):
                error_cases = f"WHEN {as_timestamp(raw_expr)} IS NULL THEN 'bad_time'"
            elif name == "rate":
                error_cases = f"WHEN {as_integer(raw_expr)} IS NULL THEN 'bad_number'"
            else:
                error_cases = f"WHEN NOT {is_number(raw_expr)} THEN 'bad_number' WHEN {as_money(raw_expr)} IS NULL THEN 'overflow'"
            checks[name] = f"CASE WHEN {raw_expr} IS NULL THEN NULL {error_cases} END"
    return f"""(
        SELECT * FROM (
            SELECT page_id, pos, unnest({list(checks)}) AS field_name, unnest([{", ".join(checks.values())}]) AS problem
            FROM {json_objects_sql(table)})
        WHERE problem IS NOT NULL)"""


def non_conflicting_orders_sql(records: str, ids: str) -> str:
    """Build SQL that aggregates records to the fact grain, excluding orders that still have multiple rows."""
    return f"""(
        SELECT * FROM (
            SELECT {ids}, order_ts, delivery_ts, address, rate,
                   sum(tip_sum)::DECIMAL(14, 2) AS tip_sum, sum(order_sum)::DECIMAL(14, 2) AS total_sum
            FROM {records} GROUP BY ALL)
        WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1)"""


FACT_CURSOR = star_cursor_sql("dds_fct_deliveries")
COURIER_CURSOR = f"coalesce({saved_cursor('dds_dm_couriers', 'last_load_id')}, 0)"
PENDING_FACTS = f"(SELECT * FROM stg_deliveries WHERE order_ts > {FACT_CURSOR})"
PENDING_ORDERS = f"(SELECT * FROM stg_deliveries WHERE order_ts > {star_cursor_sql('dds_dm_orders')})"
PENDING_DELIVERIES = f"(SELECT * FROM stg_deliveries WHERE delivery_ts > {star_cursor_sql('dds_dm_deliveries')})"
PENDING_COURIERS = f"(SELECT * FROM stg_couriers WHERE id > {COURIER_CURSOR})"

UNFIT_DELIVERY_FIELDS = invalid_fields_sql(
    "delivery_pages", ("order_id", "delivery_id", "courier_id"), typed=True
)

TYPED_FIELDS = f"""
    item ->> 'order_id' AS order_id, {as_timestamp("(item ->> 'order_ts')")} AS order_ts,
    item ->> 'delivery_id' AS delivery_id, item ->> 'courier_id' AS courier_id, item ->> 'address' AS address,
    {as_timestamp("(item ->> 'delivery_ts')")} AS delivery_ts, {as_integer("(item ->> 'rate')")} AS rate,
    {as_money("(item ->> 'sum')")} AS order_sum, {as_money("(item ->> 'tip_sum')")} AS tip_sum"""

SOUND_RECORDS = f"""(
    SELECT fetch_id, page_offset, page_id, pos, {TYPED_FIELDS}
    FROM {json_objects_sql("delivery_pages")} ANTI JOIN {UNFIT_DELIVERY_FIELDS} USING (page_id, pos))"""

# Expected rows of the two staging loads, excluding the generated ids, whose values are unspecified.
NEWLY_STAGED_COURIERS = f"""
SELECT page_id, pos, item ->> '_id' AS courier_id, item ->> 'name' AS name
FROM {json_objects_sql("courier_pages")} o
WHERE NOT EXISTS (
        FROM {pages_with_size_sql("courier_pages")} e WHERE e.size = 0 AND e.fetch_id = o.fetch_id
            AND e.page_offset < o.page_offset)
  AND page_offset + pos >= coalesce({saved_cursor("stg_couriers", "last_courier_id")}, 0)
  AND coalesce(length(item ->> '_id'), 0) <= 30"""

NEWLY_STAGED_DELIVERIES = f"""
SELECT page_id, pos, {RECORD}
FROM {SOUND_RECORDS} r
WHERE NOT EXISTS (
        FROM {pages_with_size_sql("delivery_pages")} e
        WHERE (e.size = 0 OR e.http_status = 400) AND e.fetch_id = r.fetch_id AND e.page_offset < r.page_offset)
  AND order_ts >= coalesce(date_trunc('second', {saved_cursor("stg_deliveries")}), TIMESTAMP '2024-03-24')
  AND order_ts < TIMESTAMP '2024-03-31'"""


def _dimension_load_sql(
    table: str, name: str, batch: str, cursor_col: str, attributes: str = ""
) -> str:
    key_source = (
        "(FROM dm_orders UNION ALL BY NAME FROM fct_deliveries)"
        if table == "dm_orders"
        else table
    )
    return f"""
        SELECT {name}_id AS {name}_id_source,
               (SELECT coalesce(max({name}_id_dwh), 0) FROM {key_source}) + row_number() OVER (ORDER BY {name}_id)
                   AS {name}_id_dwh,
               {attributes} (SELECT max({cursor_col}) FROM {batch}) AS saved_cursor
        FROM (FROM {batch} QUALIFY row_number() OVER (PARTITION BY {name}_id ORDER BY id) = 1) b
        WHERE {name}_id IS NOT NULL AND NOT EXISTS (FROM {table} WHERE {name}_id_source = b.{name}_id)"""


# The three dimension loads. The set of new keys must match, but their assignment to ids is unspecified.
NEW_ORDERS = _dimension_load_sql("dm_orders", "order", PENDING_ORDERS, "order_ts")
NEW_DELIVERIES = _dimension_load_sql(
    "dm_deliveries", "delivery", PENDING_DELIVERIES, "delivery_ts"
)
NEW_COURIERS = _dimension_load_sql(
    "dm_couriers", "courier", PENDING_COURIERS, "id", "name,"
)


def _known_id_or_null_sql(name: str, table: str, batch: str) -> str:
    known_ids = (
        f"SELECT {name}_id_source FROM {table} UNION SELECT {name}_id FROM {batch}"
    )
    return f"CASE WHEN r.{name}_id IN ({known_ids}) THEN r.{name}_id END AS {name}_id"


_KEYED_BATCH = f"""(
    SELECT * REPLACE ({_known_id_or_null_sql("order", "dm_orders", PENDING_ORDERS)},
                      {_known_id_or_null_sql("delivery", "dm_deliveries", PENDING_DELIVERIES)},
                      {_known_id_or_null_sql("courier", "dm_couriers", PENDING_COURIERS)})
    FROM (SELECT DISTINCT {RECORD} FROM {PENDING_FACTS}) r)"""

LOAD_FACT_DELIVERIES = f"""
SELECT * FROM {non_conflicting_orders_sql(_KEYED_BATCH, "order_id, delivery_id, courier_id")} WHERE order_id NOT IN {LOADED_ORDERS}"""

FIGURES = """
    name AS courier_name, settlement_year, settlement_month, orders_count::INT AS orders_count,
    total::DECIMAL(14, 2) AS orders_total_sum, rate_avg, (total * 0.25)::DECIMAL(18, 4) AS order_processing_fee,
    payout AS courier_order_sum, tips::DECIMAL(14, 2) AS courier_tips_sum, reward AS courier_reward_sum"""

COURIER_LEDGER = f"""
SELECT courier_id_dwh AS courier_id, {FIGURES} FROM {monthly_payouts_sql(OPEN_FACTS)} LEFT JOIN dm_couriers
           USING (courier_id_dwh)"""

REPLACE_TRAILING_MONTHS = f"""
SELECT id AS kept_id, * EXCLUDE (id) FROM dm_courier_ledger
WHERE (settlement_year * 100 + settlement_month >= 202401) IS NOT TRUE
UNION ALL SELECT NULL, * FROM ({COURIER_LEDGER})"""

# The daily run applies the same loads to the existing staging rows plus the newly staged pages.
_AFTER_STAGING = LOAD_FACT_DELIVERIES.replace("FROM stg_", "FROM all_")

REFRESH_WAREHOUSE = f"""
WITH all_deliveries AS MATERIALIZED (
    SELECT {RECORD} FROM stg_deliveries UNION ALL SELECT {RECORD} FROM ({NEWLY_STAGED_DELIVERIES})),
all_couriers AS MATERIALIZED (
    SELECT id, courier_id, name FROM stg_couriers
    UNION ALL SELECT 10e17::BIGINT + row_number() OVER (ORDER BY page_id, pos), courier_id, name
    FROM ({NEWLY_STAGED_COURIERS})),
couriers AS (
    SELECT *, false AS is_new FROM dm_couriers
    UNION ALL SELECT 10e17::BIGINT + courier_id_dwh, courier_id_source, name, true
    FROM ({NEW_COURIERS.replace("FROM stg_", "FROM all_")})),
facts AS (
    SELECT courier_id_dwh, {FACT_VALUES} FROM fct_deliveries
    UNION ALL SELECT courier_id_dwh, {FACT_VALUES} FROM ({_AFTER_STAGING}) LEFT JOIN couriers
        ON courier_id_source = courier_id)
SELECT CASE WHEN is_new THEN NULL ELSE courier_id_dwh END AS kept_key, courier_id_source, {FIGURES}
FROM {monthly_payouts_sql("(FROM facts WHERE order_ts >= TIMESTAMP '2024-01-01')")} LEFT JOIN couriers
    USING (courier_id_dwh)"""

_STORED_TABLES = (
    "stg_couriers",
    "stg_deliveries",
    "srv_wf_settings",
    "dm_orders",
    "dm_deliveries",
    "dm_couriers",
    "fct_deliveries",
)

# The initial load is a daily run in which every stored table is empty.
FIRST_WAREHOUSE_LOAD = f"""
WITH {", ".join(f"{table} AS (FROM {table} WHERE false)" for table in _STORED_TABLES)}
SELECT * EXCLUDE (kept_key) FROM ({REFRESH_WAREHOUSE})"""


def _load_retry_sql(table: str, new_rows_sql: str, batch: str, cursor_col: str) -> str:
    previous_cursor = saved_cursor(
        f"dds_{table}", "last_load_id" if cursor_col == "id" else "last_load_date"
    )
    next_cursor = (
        f"coalesce((SELECT max({cursor_col}) FROM {batch}), {previous_cursor})"
    )
    cursor_ts, cursor_id = (
        ("NULL", next_cursor) if cursor_col == "id" else (next_cursor, "NULL")
    )
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) + count(*) AS rows_after, count(*) AS rows_added,
               0::BIGINT AS rows_added_by_retry, {cursor_ts}::TIMESTAMP AS cursor_ts, {cursor_id}::BIGINT AS cursor_id
        FROM ({new_rows_sql})"""


RESTART_STAR_LOAD = " UNION ALL ".join(
    [
        _load_retry_sql("dm_orders", NEW_ORDERS, PENDING_ORDERS, "order_ts"),
        _load_retry_sql(
            "dm_deliveries", NEW_DELIVERIES, PENDING_DELIVERIES, "delivery_ts"
        ),
        _load_retry_sql("dm_couriers", NEW_COURIERS, PENDING_COURIERS, "id"),
        _load_retry_sql(
            "fct_deliveries", LOAD_FACT_DELIVERIES, PENDING_FACTS, "order_ts"
        ),
    ]
)

CREATE_LAYER_TABLES = """
SELECT 'stg' AS layer, 'couriers' AS table_name, count(*) AS row_count, max(id) AS max_key FROM stg_couriers
UNION ALL SELECT 'stg', 'deliveries', count(*), max(id) FROM stg_deliveries
UNION ALL SELECT 'stg', 'srv_wf_settings', count(*), max(id) FROM srv_wf_settings
WHERE starts_with(workflow_key, 'stg_')
UNION ALL SELECT 'dds', 'srv_wf_settings', count(*), max(id) FROM srv_wf_settings
WHERE NOT starts_with(workflow_key, 'stg_')
UNION ALL SELECT 'dds', 'dm_orders', count(*), max(order_id_dwh) FROM dm_orders
UNION ALL SELECT 'dds', 'dm_deliveries', count(*), max(delivery_id_dwh) FROM dm_deliveries
UNION ALL SELECT 'dds', 'dm_couriers', count(*), max(courier_id_dwh) FROM dm_couriers
UNION ALL SELECT 'dds', 'fct_deliveries', count(*), max(order_id_dwh) FROM fct_deliveries
UNION ALL SELECT 'cdm', 'dm_courier_ledger', count(*), max(id) FROM dm_courier_ledger"""

REPLAY_DAILY_LOADS = """
WITH RECURSIVE days AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS run, (load_date - 100)::TIMESTAMP AS look_back,
           max(order_ts) AS last_order, max(delivery_ts) AS last_delivery
    FROM stg_deliveries GROUP BY load_date),
runs(run, load_date, order_start, delivery_start, order_cursor, delivery_cursor) AS (
    SELECT 0::BIGINT, NULL::DATE, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::TIMESTAMP
    UNION ALL
    SELECT d.run, d.load_date, coalesce(order_cursor, look_back), coalesce(delivery_cursor, look_back),
           CASE WHEN last_order > coalesce(order_cursor, look_back) THEN last_order ELSE order_cursor END,
           CASE WHEN last_delivery > coalesce(delivery_cursor, look_back) THEN last_delivery ELSE delivery_cursor END
    FROM runs r JOIN days d ON d.run = r.run + 1),
handled AS (
    SELECT *,
           min(load_date) FILTER (order_ts > order_start) OVER (PARTITION BY order_id) AS order_added,
           min(load_date) FILTER (delivery_ts > delivery_start) OVER (PARTITION BY delivery_id) AS delivery_added
    FROM stg_deliveries JOIN runs USING (load_date))
SELECT load_date, count(*) AS staged_rows, count(*) FILTER (order_ts <= order_start) AS late_rows,
       count(DISTINCT order_id) FILTER (order_added = load_date) AS new_orders,
       count(DISTINCT delivery_id) FILTER (delivery_added = load_date) AS new_deliveries, order_cursor, delivery_cursor
FROM handled GROUP BY ALL"""

_COMPLETE_RECORDS = f"""(
    SELECT * REPLACE (CASE WHEN courier_id IN (SELECT courier_id FROM stg_couriers) THEN courier_id END AS courier_id)
    FROM (SELECT DISTINCT {RECORD} FROM stg_deliveries WHERE order_ts IS NOT NULL))"""

REBUILD_WAREHOUSE = f"""
SELECT courier_id AS courier_id_source, {FIGURES}
FROM {monthly_payouts_sql(non_conflicting_orders_sql(_COMPLETE_RECORDS, "order_id, delivery_id, courier_id"), "courier_id")}
LEFT JOIN (FROM stg_couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY id) = 1) USING (courier_id)"""

_LATE_RECORDS = f"""(
    FROM (SELECT DISTINCT {RECORD} FROM stg_deliveries WHERE order_ts <= {FACT_CURSOR}
        AND order_id NOT IN {LOADED_ORDERS})
    LEFT JOIN dm_couriers ON courier_id_source = courier_id)"""

LOAD_LATE_ORDERS = f"SELECT * FROM {non_conflicting_orders_sql(_LATE_RECORDS, 'order_id, delivery_id, courier_id_dwh')}"

SPLIT_LATE_ROWS = f"""
SELECT *, CASE WHEN status = 'late' THEN epoch_us({FACT_CURSOR}) - epoch_us(order_ts) END AS micros_behind
FROM (
    SELECT id, order_id, order_ts,
           CASE WHEN order_id IN {LOADED_ORDERS} THEN 'loaded' WHEN order_ts IS NULL THEN 'untimed'
                WHEN order_ts <= {FACT_CURSOR} THEN 'late' ELSE 'on_time' END AS status
    FROM stg_deliveries)"""


def _backlog_sql(workflow: str, batch: str, cursor_col: str) -> str:
    field = "last_load_id" if cursor_col == "id" else "last_load_date"
    current_cursor = (
        f"coalesce({saved_cursor(workflow, field)}, 0)"
        if cursor_col == "id"
        else star_cursor_sql(workflow)
    )
    to_string_template = (
        "{}::VARCHAR" if cursor_col == "id" else "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
    )
    return f"""
        SELECT '{workflow}' AS workflow_key, '{field}' AS cursor_field,
               {saved_cursor(workflow, field)} IS NULL AS first_run,
               {to_string_template.format(current_cursor)} AS current_value, count(*) AS pending_rows,
               {to_string_template.format(f"coalesce(max({cursor_col}), {current_cursor})")} AS next_value
        FROM {batch}"""


PLAN_PENDING_LOADS = " UNION ALL ".join(
    [
        _backlog_sql("dds_dm_orders", PENDING_ORDERS, "order_ts"),
        _backlog_sql("dds_dm_deliveries", PENDING_DELIVERIES, "delivery_ts"),
        _backlog_sql("dds_dm_couriers", PENDING_COURIERS, "id"),
        _backlog_sql("dds_fct_deliveries", PENDING_FACTS, "order_ts"),
    ]
)

UPSERT_COURIER_NAMES = """
SELECT courier_id_dwh AS kept_key, coalesce(courier_id_source, courier_id) AS courier_id_source,
       CASE WHEN courier_id IS NULL THEN d.name ELSE s.name END AS name,
       CASE WHEN courier_id_dwh IS NULL THEN 'inserted'
            WHEN courier_id IS NOT NULL AND s.name IS DISTINCT FROM d.name THEN 'updated' ELSE 'unchanged' END AS change
FROM dm_couriers d FULL JOIN (
    FROM stg_couriers WHERE courier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY id DESC) = 1
) s ON courier_id = courier_id_source"""

COURIER_NAME_HISTORY = """
WITH flagged AS (
    SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w AS starts
    FROM stg_couriers WHERE courier_id IS NOT NULL WINDOW w AS (PARTITION BY courier_id ORDER BY id)),
versions AS (
    SELECT courier_id, version_no, name, count(*) AS sightings, arg_min(load_date, id) AS valid_from
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY courier_id ORDER BY id))::INT AS version_no FROM flagged)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY courier_id ORDER BY version_no) AS valid_to FROM versions"""

COMPACT_STAGING = f"""
SELECT *, count(*) OVER (PARTITION BY {RECORD}) AS copies FROM stg_deliveries
QUALIFY row_number() OVER (PARTITION BY {RECORD} ORDER BY id) = 1"""

MERGE_DELIVERY_CORRECTIONS = """
SELECT order_id_dwh, f.order_ts, f.rate AS old_rate, s.rate, f.address AS old_address, s.address
FROM fct_deliveries f JOIN dm_orders USING (order_id_dwh)
JOIN (FROM stg_deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id DESC) = 1) s
    ON order_id = order_id_source
WHERE f.rate IS DISTINCT FROM s.rate OR f.address IS DISTINCT FROM s.address"""

REPAIR_FACT_KEYS = """
SELECT * FROM (
    SELECT order_id_dwh, CASE WHEN f.courier_id_dwh IS NULL THEN c.courier_id_dwh END AS filled_courier_key,
           CASE WHEN delivery_id_dwh IS NULL THEN delivery_id END AS filled_delivery_id
    FROM fct_deliveries f JOIN dm_orders USING (order_id_dwh)
    JOIN (FROM stg_deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id) = 1)
        ON order_id = order_id_source
    LEFT JOIN dm_couriers c ON courier_id_source = courier_id)
WHERE filled_courier_key IS NOT NULL OR filled_delivery_id IS NOT NULL"""

DEDUPE_LEDGER = """
SELECT courier_id, settlement_year, settlement_month, id, orders_count, courier_reward_sum,
       count(*) OVER earlier AS removed_rows,
       coalesce(sum(courier_reward_sum) OVER earlier, 0)::DECIMAL(24, 2) AS removed_reward_sum
FROM dm_courier_ledger
WINDOW earlier AS (
    PARTITION BY courier_id, settlement_year, settlement_month ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING
        AND 1 PRECEDING)
QUALIFY id = max(id) OVER (PARTITION BY courier_id, settlement_year, settlement_month)"""

_WINDOW_START = f"coalesce(date_trunc('second', {saved_cursor('stg_deliveries')}), TIMESTAMP '2024-03-24')"


def _is_after_end_marker(table: str, page_alias: str) -> str:
    is_end_marker = (
        "e.size = 0 OR e.http_status = 400"
        if table == "delivery_pages"
        else "e.size = 0"
    )
    return f"""EXISTS (FROM {pages_with_size_sql(table)} e
        WHERE ({is_end_marker}) AND e.fetch_id = {page_alias}.fetch_id AND e.page_offset < {page_alias}.page_offset)"""


_READ_RECORDS = (
    f"(FROM {SOUND_RECORDS} r WHERE NOT {_is_after_end_marker('delivery_pages', 'r')})"
)
_SAME_RECORD = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM l.{name}" for name in RECORD.split(", ")
)

# Expected recovered records, excluding the generated ids, whose values are unspecified.
RECOVERED_LATE_RECORDS = f"""
SELECT page_id, pos, {RECORD} FROM {_READ_RECORDS} l
WHERE order_ts < least({_WINDOW_START}, TIMESTAMP '2024-03-31') AND NOT EXISTS (
    FROM stg_deliveries s WHERE {_SAME_RECORD})
QUALIFY row_number() OVER (PARTITION BY {RECORD} ORDER BY page_id, pos) = 1"""


def _restored_dimension_sql(table: str, kind: str) -> str:
    key_col, id_col = f"{kind}_id_dwh", f"{kind}_id"
    earliest_name_sql = "(SELECT name FROM stg_couriers WHERE courier_id = source_id ORDER BY id LIMIT 1)"
    return f"""(
        WITH lost AS (FROM fct_deliveries ANTI JOIN {table} USING ({key_col}) WHERE {key_col} IS NOT NULL),
        pairs AS (
            SELECT DISTINCT {key_col}, {id_col} FROM lost f JOIN stg_deliveries s ON f.order_ts = s.order_ts
                AND f.delivery_ts IS NOT DISTINCT FROM s.delivery_ts AND f.address IS NOT DISTINCT FROM s.address
            WHERE {id_col} IS NOT NULL AND NOT EXISTS (FROM {table} WHERE {id_col}_source = s.{id_col})),
        sure AS (
            SELECT {key_col}, {id_col} AS source_id FROM pairs
            QUALIFY count(*) OVER (PARTITION BY {key_col}) = 1 AND count(*) OVER (PARTITION BY {id_col}) = 1)
        SELECT '{table}' AS table_name, {key_col} AS lost_key, facts,
               CASE WHEN source_id IS NOT NULL THEN 'restored' WHEN {key_col} IN (SELECT {key_col} FROM pairs) THEN 'ambiguous'
                    ELSE 'unmatched' END AS status,
               source_id, {earliest_name_sql if kind == "courier" else "NULL::VARCHAR"} AS name
        FROM (SELECT {key_col}, count(*) AS facts FROM lost GROUP BY ALL) LEFT JOIN sure USING ({key_col}))"""


RESTORE_DIMENSION_ROWS = " UNION ALL ".join(
    [
        _restored_dimension_sql("dm_orders", "order"),
        _restored_dimension_sql("dm_deliveries", "delivery"),
        _restored_dimension_sql("dm_couriers", "courier"),
    ]
)


def _staging_rejections_sql(job: str, table: str, rejected: str) -> str:
    is_end_marker = (
        "http_status IS NOT DISTINCT FROM 400" if table == "delivery_pages" else "false"
    )
    return f"""
        SELECT '{job}' AS job, 'unusable_page' AS reason FROM {pages_with_size_sql(table)}
        WHERE size IS NULL AND NOT {is_end_marker}
        UNION ALL SELECT '{job}', 'after_end' FROM {pages_with_size_sql(table)} p WHERE size > 0 AND {_is_after_end_marker(table, "p")}
        UNION ALL SELECT '{job}', 'bad_value' FROM (FROM {json_objects_sql(table)} {rejected}) o
        WHERE NOT {_is_after_end_marker(table, "o")}"""


_REJECTED_COURIERS = f"""WHERE length(item ->> '_id') > 30
    AND page_offset + pos >= coalesce({saved_cursor("stg_couriers", "last_courier_id")}, 0)"""
_REJECTED_DELIVERIES = f"SEMI JOIN {UNFIT_DELIVERY_FIELDS} USING (page_id, pos)"

# Expected quarantine summary counts for the two staging jobs.
STAGING_REFUSALS = f"""
SELECT job, reason, count(*) AS refused FROM (
    {_staging_rejections_sql("stage_couriers", "courier_pages", _REJECTED_COURIERS)}
    UNION ALL {_staging_rejections_sql("stage_deliveries", "delivery_pages", _REJECTED_DELIVERIES)}
    UNION ALL SELECT 'stage_deliveries', 'outside_window' FROM {_READ_RECORDS}
    WHERE (order_ts >= {_WINDOW_START} AND order_ts < TIMESTAMP '2024-03-31') IS NOT TRUE)
GROUP BY ALL"""
