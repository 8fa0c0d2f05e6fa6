"""Independent DuckDB reference queries that define the expected results of the reports and exports."""

from tallyroute.plans import expected_sql as loads

_MONTHS = loads.monthly_payouts_sql("fct_deliveries")
_COURIER_MONTH = "courier_id_dwh, settlement_year, settlement_month"
_NUMBERED_MONTHS = f"""(
    SELECT *, make_date(settlement_year, settlement_month, 1) AS first_day
    FROM {_MONTHS} WHERE courier_id_dwh IS NOT NULL)"""
_FEED = "(SELECT row_number() OVER (ORDER BY order_ts NULLS LAST, id) - 1 AS feed_position, * FROM stg_deliveries)"


def _courier_month_join_condition(
    left: str, right: str, courier_key: str = "courier_id_dwh"
) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}"
        for key in (courier_key, "settlement_year", "settlement_month")
    )


DAILY_PAYOUT_ACCRUAL = f"""
SELECT courier_id_dwh, order_date, orders_to_date, rate_to_date,
       round({loads.payout("rate_to_date", "total", "orders_to_date")} + tips * 0.95, 2)::DECIMAL(14, 2)
           AS reward_to_date
FROM (
    SELECT DISTINCT courier_id_dwh, order_ts::DATE AS order_date, count(*) OVER w AS orders_to_date,
           avg(rate) OVER w AS rate_to_date, sum(total_sum) OVER w AS total, sum(tip_sum) OVER w AS tips
    FROM fct_deliveries WHERE order_ts IS NOT NULL
    WINDOW w AS (PARTITION BY courier_id_dwh, date_trunc('month', order_ts) ORDER BY order_ts::DATE))"""

COURIER_YEAR_TO_DATE = f"""
SELECT m.courier_id_dwh, m.settlement_year, m.settlement_month, m.reward,
       (sum(coalesce(m.reward, 0)) OVER (PARTITION BY m.courier_id_dwh,
           m.settlement_year ORDER BY m.first_day))::DECIMAL(24, 2)
           AS year_to_date,
       p.reward AS previous_reward
FROM {_NUMBERED_MONTHS} m
LEFT JOIN {_NUMBERED_MONTHS} p ON p.courier_id_dwh = m.courier_id_dwh
    AND p.first_day + INTERVAL 1 MONTH = m.first_day"""

SETTLEMENT_ROLLUP = f"""
SELECT CASE WHEN band IS NOT NULL THEN 'band' WHEN settlement_month IS NOT NULL THEN 'month'
            WHEN settlement_year IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
       settlement_year, settlement_month, band, count(*) AS courier_months,
       coalesce(sum(orders_count), 0)::BIGINT AS orders_count,
       coalesce(sum(total) * 0.25, 0)::DECIMAL(28, 4) AS fee_sum, coalesce(sum(payout), 0)::DECIMAL(24, 2) AS payout_sum
FROM (SELECT * REPLACE (coalesce(band, 0) AS band) FROM {_MONTHS})
GROUP BY ROLLUP (settlement_year, settlement_month, band)"""

RATING_BAND_TRANSITIONS = f"""
SELECT *, couriers / sum(couriers) OVER (PARTITION BY from_month, from_band) AS share
FROM (
    SELECT m.first_day AS from_month, coalesce(m.band, 0) AS from_band,
           CASE WHEN n.first_day IS NULL THEN -1 ELSE coalesce(n.band, 0) END AS to_band, count(*) AS couriers
    FROM {_NUMBERED_MONTHS} m
    LEFT JOIN {_NUMBERED_MONTHS} n ON n.courier_id_dwh = m.courier_id_dwh
        AND n.first_day = m.first_day + INTERVAL 1 MONTH
    GROUP BY ALL)"""

TOP_COURIERS_BY_MONTH = f"""
SELECT settlement_year, settlement_month,
       (row_number() OVER (PARTITION BY first_day ORDER BY reward DESC, courier_id_dwh))::INT AS place,
       courier_id_dwh, name AS courier_name, orders_count, reward
FROM {_NUMBERED_MONTHS} LEFT JOIN dm_couriers USING (courier_id_dwh) WHERE reward IS NOT NULL QUALIFY place <= 10"""

RESTATE_PUBLISHED_LEDGER = f"""
SELECT coalesce(f.courier_id, m.courier_id) AS courier_id,
       coalesce(f.settlement_year, m.settlement_year) AS settlement_year,
       coalesce(f.settlement_month, m.settlement_month) AS settlement_month,
       CASE WHEN m.id IS NULL THEN 'fact_only' WHEN f.orders_count IS NULL THEN 'mart_only' ELSE 'both' END AS status,
       courier_reward_sum AS published_reward, reward AS recomputed_reward,
       (coalesce(reward, 0) - coalesce(courier_reward_sum, 0))::DECIMAL(15, 2) AS reward_change
FROM (SELECT *, courier_id_dwh AS courier_id FROM {_MONTHS}) f
FULL JOIN ({loads.DEDUPE_LEDGER}) m ON {_courier_month_join_condition("f", "m", "courier_id")}"""

LATE_ORDER_ADJUSTMENTS = f"""
WITH late AS ({loads.LOAD_LATE_ORDERS}), everything AS (FROM late UNION ALL BY NAME FROM fct_deliveries)
SELECT l.courier_id_dwh, l.settlement_year, l.settlement_month, l.orders_count AS late_orders,
       b.reward AS reward_before, a.reward AS reward_after,
       (coalesce(a.reward, 0) - coalesce(b.reward, 0))::DECIMAL(15, 2) AS adjustment
FROM {loads.monthly_payouts_sql("late")} l
JOIN {loads.monthly_payouts_sql("everything")} a ON {_courier_month_join_condition("l", "a")}
LEFT JOIN {_MONTHS} b ON {_courier_month_join_condition("l", "b")}"""

LEDGER_PER_ORDER_FLOOR = f"""
SELECT m.courier_id_dwh, m.settlement_year, m.settlement_month, orders_count, payout AS monthly_payout,
       round(sum({loads.payout("rate_avg", "total_sum", "1")}), 2)::DECIMAL(14, 2) AS per_order_payout,
       (per_order_payout - payout)::DECIMAL(14, 2) AS difference
FROM (SELECT *, {loads.MONTH} FROM {loads.OPEN_FACTS}) f JOIN {_MONTHS} m ON {_courier_month_join_condition("f", "m")}
GROUP BY 1, 2, 3, 4, 5"""

ALLOCATE_PAYOUT_TO_ORDERS = f"""
WITH amounts AS (
    SELECT f.*, (payout * 100)::HUGEINT AS cents, (greatest(total_sum, 0) * 100)::HUGEINT AS amount
    FROM (SELECT *, {loads.MONTH} FROM fct_deliveries) f JOIN {_MONTHS} m ON {_courier_month_join_condition("f", "m")}),
weights AS (
    SELECT *, CASE WHEN max(amount) OVER (PARTITION BY {_COURIER_MONTH}) = 0 THEN 1 ELSE amount END AS weight
    FROM amounts),
shares AS (
    SELECT *, cents * weight // sum(weight) OVER w AS whole, cents * weight % sum(weight) OVER w AS remainder
    FROM weights WINDOW w AS (PARTITION BY {_COURIER_MONTH}))
SELECT order_id_dwh, {_COURIER_MONTH},
       ((whole + (row_number() OVER (w ORDER BY remainder DESC,
           order_id_dwh) <= cents - sum(whole) OVER w)::INT)::BIGINT
        * 0.01)::DECIMAL(14, 2) AS allocated_payout
FROM shares WINDOW w AS (PARTITION BY {_COURIER_MONTH})"""

ROLLING_COURIER_RATING = """
SELECT order_id_dwh, courier_id_dwh, order_ts, count(*) OVER w AS orders_30d, count(rate) OVER w AS rated_30d,
       avg(rate) OVER w AS rate_avg_30d
FROM fct_deliveries WHERE courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL
WINDOW w AS (PARTITION BY courier_id_dwh ORDER BY epoch_us(order_ts) RANGE 2591999999999 PRECEDING)"""

DELIVERY_TIME_PERCENTILES = f"""
SELECT {_COURIER_MONTH}, deliveries, seconds[(deliveries * 50 + 99) // 100] AS p50_seconds,
       seconds[(deliveries * 90 + 99) // 100] AS p90_seconds, seconds[(deliveries * 99 + 99) // 100] AS p99_seconds,
       seconds[deliveries] AS max_seconds
FROM (
    SELECT courier_id_dwh, {loads.MONTH}, count(*) AS deliveries,
           list_sort(list((epoch_us(delivery_ts) - epoch_us(order_ts)) // 1000000)) AS seconds
    FROM fct_deliveries WHERE delivery_ts > order_ts GROUP BY ALL)"""

COURIER_WORKLOAD = """
WITH orders AS (
    SELECT order_id_dwh, courier_id_dwh, order_ts::DATE AS order_date, epoch_us(order_ts) AS opens,
           epoch_us(delivery_ts) AS closes
    FROM fct_deliveries WHERE courier_id_dwh IS NOT NULL AND delivery_ts > order_ts),
measured AS (
    SELECT *,
           greatest(closes - greatest(opens, max(closes) OVER earlier), 0) AS added,
           (SELECT count(*) FROM orders p
            WHERE p.courier_id_dwh = o.courier_id_dwh AND p.order_date = o.order_date
              AND p.opens <= o.opens AND p.closes > o.opens) AS open
    FROM orders o
    WINDOW earlier AS (
        PARTITION BY courier_id_dwh, order_date ORDER BY opens, order_id_dwh ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING))
SELECT courier_id_dwh, order_date, count(*) AS orders_count, (sum(added) // 1000000)::BIGINT AS busy_seconds,
       max(open) AS peak_open
FROM measured GROUP BY ALL"""

COURIER_RETENTION_COHORTS = """
WITH orders AS (
    SELECT *, date_trunc('month', min(order_ts) OVER (PARTITION BY courier_id_dwh))::DATE AS cohort_month
    FROM fct_deliveries WHERE courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, order_ts::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT courier_id_dwh) AS active_couriers, count(*) AS orders_count,
       active_couriers / cohort_size AS retention
FROM orders JOIN (SELECT cohort_month, count(DISTINCT courier_id_dwh) AS cohort_size FROM orders GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 3"""

UNUSUAL_ORDER_AMOUNTS = """
WITH orders AS (FROM fct_deliveries WHERE total_sum IS NOT NULL),
medians AS (
    SELECT courier_id_dwh, list_sort(list(total_sum))[(count(*) + 1) // 2] AS median_sum
    FROM orders GROUP BY courier_id_dwh HAVING count(*) >= 10),
distances AS (SELECT *, abs(total_sum - median_sum) AS distance FROM orders JOIN medians USING (courier_id_dwh)),
spreads AS (
    SELECT courier_id_dwh, list_sort(list(distance))[(count(*) + 1) // 2] AS median_deviation
    FROM distances GROUP BY courier_id_dwh)
SELECT order_id_dwh, courier_id_dwh, total_sum, median_sum, median_deviation
FROM distances JOIN spreads USING (courier_id_dwh) WHERE distance > 10 * median_deviation"""

_REACHABLE = """
reach(member, other) AS (
    SELECT member, member FROM pairs
    UNION SELECT r.member, b.member FROM reach r JOIN pairs a ON a.member = r.other JOIN pairs b USING (link)),
grouped AS (
    SELECT r.member, min(other) AS lowest, count(DISTINCT other) AS members, count(DISTINCT link) AS links
    FROM reach r JOIN pairs p ON p.member = r.other GROUP BY r.member)"""

LINKED_ORDER_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT order_id AS member, delivery_id AS link FROM stg_deliveries
    WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL),
{_REACHABLE}
SELECT member AS order_id, lowest AS group_id, members AS group_orders, links AS group_deliveries FROM grouped
WHERE members > 1"""

COURIER_TERRITORIES = f"""
WITH RECURSIVE visits AS (
    SELECT courier_id_dwh AS member, address AS link, count(*) AS visits FROM fct_deliveries
    WHERE courier_id_dwh IS NOT NULL AND address <> '' GROUP BY ALL),
pairs AS (FROM visits QUALIFY visits >= 2 AND visits * 50 >= sum(visits) OVER (PARTITION BY member)),
{_REACHABLE}
SELECT member AS courier_id_dwh, coalesce(lowest, member) AS territory_id, coalesce(members, 1) AS territory_couriers,
       coalesce(links, 0) AS territory_addresses
FROM (SELECT DISTINCT member FROM visits) LEFT JOIN grouped USING (member)"""

SORTED_PAGE = f"""
SELECT feed_position, id, order_id, order_ts, courier_id FROM {_FEED} WHERE feed_position BETWEEN 500 AND 549"""

EXPORT_FEED_PAGES = f"""
SELECT feed_position // 50 * 50 AS page_offset, count(*)::INT AS records,
       first(order_id ORDER BY feed_position) AS first_order_id, last(order_id ORDER BY feed_position) AS last_order_id,
       last(order_ts ORDER BY feed_position) AS last_order_ts, sum(order_sum)::DECIMAL(24, 2) AS page_sum
FROM {_FEED} GROUP BY 1"""

EXPORT_COURIER_STATEMENTS = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY {_COURIER_MONTH} ORDER BY order_ts, order_id_dwh) AS line_no
    FROM (SELECT *, {loads.MONTH} FROM {loads.OPEN_FACTS})
    JOIN dm_couriers USING (courier_id_dwh) LEFT JOIN dm_orders USING (order_id_dwh)),
sheets AS (
    SELECT {_COURIER_MONTH}, ((line_no + 49) // 50)::INT AS sheet_no, name AS courier_name, count(*)::INT AS line_count,
           first(order_id_source ORDER BY line_no) AS first_order_id,
           sum(coalesce(total_sum, 0))::DECIMAL(24, 2) AS sheet_sum
    FROM lines GROUP BY ALL)
SELECT *, (sum(sheet_sum) OVER (PARTITION BY {_COURIER_MONTH} ORDER BY sheet_no))::DECIMAL(24, 2) AS carried_sum
FROM sheets"""

EXPORT_DELIVERY_DETAILS = f"""
SELECT order_id_dwh, order_id_source AS order_id, delivery_id_source AS delivery_id, courier_id_source AS courier_id,
       name AS courier_name, {loads.FACT_VALUES}, coalesce(strftime(order_ts, '%Y-%m'), 'unknown') AS period_label
FROM fct_deliveries LEFT JOIN dm_orders USING (order_id_dwh) LEFT JOIN dm_deliveries USING (delivery_id_dwh)
LEFT JOIN dm_couriers USING (courier_id_dwh)"""

APPROX_BUSIEST_COURIERS = f"""
SELECT settlement_year, settlement_month, courier_id,
       (sum(count(*)) OVER (PARTITION BY settlement_year, settlement_month))::BIGINT AS month_rows,
       count(*) AS estimated_rows
FROM (SELECT courier_id, {loads.MONTH} FROM stg_deliveries WHERE order_ts IS NOT NULL AND courier_id IS NOT NULL)
GROUP BY 1, 2, 3 QUALIFY estimated_rows * 100 >= month_rows"""

# Exact baselines for the sketch-based estimates.
EXACT_MONTHLY_REACH = """
SELECT coalesce(label, 'all') AS period_label, count(*) AS staged_rows, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT courier_id) AS distinct_couriers, count(DISTINCT address) AS distinct_addresses
FROM (SELECT *, strftime(order_ts, '%Y-%m') AS label FROM stg_deliveries WHERE order_ts IS NOT NULL)
GROUP BY ROLLUP (label)"""

EXACT_ROLLING_ADDRESSES = """
WITH served AS (SELECT order_ts::DATE AS day, address FROM fct_deliveries WHERE address IS NOT NULL)
SELECT order_date, count(*) FILTER (day = order_date) AS orders_count,
       count(DISTINCT address) FILTER (order_date - day < 7) AS addresses_7d, count(DISTINCT address) AS addresses_28d
FROM (SELECT DISTINCT day AS order_date FROM served) JOIN served ON day BETWEEN order_date - 27 AND order_date
GROUP BY order_date"""

SORTED_MONTHLY_AMOUNTS = """
SELECT year(order_ts), month(order_ts), list(total_sum ORDER BY total_sum) FROM fct_deliveries
WHERE order_ts IS NOT NULL AND total_sum IS NOT NULL GROUP BY ALL"""

EXACTLY_KNOWN_ORDERS = """
SELECT order_id, count(*), order_id IN (SELECT order_id_source FROM dm_orders)
FROM stg_deliveries WHERE order_id IS NOT NULL GROUP BY order_id"""

ORDERS_PER_COURIER_MONTH = """
SELECT courier_id_dwh, year(order_ts), month(order_ts), list(order_id_dwh ORDER BY order_id_dwh)
FROM fct_deliveries WHERE order_ts IS NOT NULL GROUP BY ALL"""
