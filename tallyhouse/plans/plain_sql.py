"""Plain SQL (DuckDB dialect) stating what some queries return.

Each statement reads the source tables registered as views under their own
names and computes the same result as the Spark job of the same name, written
independently as plain SQL.  Tests compare the two.  Exact decimal means are
built from integer arithmetic because DuckDB divides decimals as doubles.
"""

LATEST_ORDERS = """
latest_orders AS (
  SELECT object_id, update_ts, object_value FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) AS rn
    FROM order_docs) WHERE rn = 1)
"""

GOOD_DELIVERIES = r"""
raw_deliveries AS (
  SELECT DISTINCT body FROM delivery_api WHERE json_valid(body)
),
parsed_deliveries AS (
  SELECT
    json_extract_string(body, '$.order_id') AS order_id,
    json_extract_string(body, '$.delivery_id') AS delivery_id,
    json_extract_string(body, '$.courier_id') AS courier_id,
    json_extract_string(body, '$.address') AS address,
    json_extract_string(body, '$.order_ts') AS order_ts_s,
    json_extract_string(body, '$.delivery_ts') AS delivery_ts_s,
    json_extract_string(body, '$.rate') AS rate_s,
    json_extract_string(body, '$.sum') AS sum_s,
    json_extract_string(body, '$.tip_sum') AS tip_s
  FROM raw_deliveries
),
typed_deliveries AS (
  SELECT order_id, delivery_id, courier_id, address,
    CASE WHEN regexp_full_match(order_ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(order_ts_s AS TIMESTAMP) END AS order_ts,
    CASE WHEN regexp_full_match(delivery_ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(delivery_ts_s AS TIMESTAMP) END AS delivery_ts,
    CASE WHEN regexp_full_match(rate_s, '-?[0-9]+') THEN TRY_CAST(rate_s AS INTEGER) END AS rate,
    TRY_CAST(sum_s AS DECIMAL(17,2)) AS sum,
    TRY_CAST(tip_s AS DECIMAL(17,2)) AS tip_sum
  FROM parsed_deliveries
),
ok_deliveries AS (
  SELECT DISTINCT * FROM typed_deliveries
  WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL AND address IS NOT NULL
    AND order_ts IS NOT NULL AND delivery_ts IS NOT NULL AND rate IS NOT NULL AND sum IS NOT NULL AND tip_sum IS NOT NULL
    AND length(order_id) <= 24 AND length(delivery_id) <= 24 AND length(courier_id) <= 24
),
good_deliveries AS (
  SELECT * FROM ok_deliveries
  WHERE delivery_id IN (SELECT delivery_id FROM ok_deliveries GROUP BY delivery_id HAVING count(*) = 1)
)
"""

GOOD_COURIERS = """
named_couriers AS (
  SELECT DISTINCT json_extract_string(body, '$._id') AS object_id, json_extract_string(body, '$.name') AS name
  FROM courier_api WHERE json_valid(body)
),
good_couriers AS (
  SELECT * FROM named_couriers
  WHERE object_id IS NOT NULL AND name IS NOT NULL AND length(object_id) <= 24
    AND object_id IN (SELECT object_id FROM named_couriers WHERE object_id IS NOT NULL AND name IS NOT NULL GROUP BY object_id HAVING count(*) = 1)
)
"""

DIM_ORDER_TIMES = """
order_times AS (
  SELECT object_id AS order_key,
    CASE WHEN regexp_full_match(json_extract_string(object_value, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(json_extract_string(object_value, '$.date') AS TIMESTAMP) END AS ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) AS rn
    FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1
)
"""

# Exact mean as decimal(38,18), rounded half up, from an integer sum and count.
EXACT_MEAN = """
CASE WHEN {n} > 0 THEN CAST(
  CAST(((CAST({s} AS HUGEINT) * 2000000000000000000 + {n}) // (2 * {n})) // 1000000000000000000 AS VARCHAR)
  || '.' || lpad(CAST(((CAST({s} AS HUGEINT) * 2000000000000000000 + {n}) // (2 * {n})) % 1000000000000000000 AS VARCHAR), 18, '0')
  AS DECIMAL(38,18)) END
"""

COURIER_LEDGER_SQL = (
    "WITH "
    + GOOD_DELIVERIES
    + ","
    + GOOD_COURIERS
    + ","
    + DIM_ORDER_TIMES
    + """,
facts AS (
  SELECT d.delivery_id, c.object_id AS courier_key, c.name AS courier_name, o.order_key,
    year(o.ts) AS settlement_year, month(o.ts) AS settlement_month, d.rate, d.sum, d.tip_sum
  FROM good_deliveries d
  LEFT JOIN good_couriers c ON c.object_id = d.courier_id
  LEFT JOIN order_times o ON o.order_key = d.order_id
),
groups AS (
  SELECT courier_key, courier_name, settlement_year, settlement_month,
    count(DISTINCT order_key) AS orders_count, sum(sum) AS total, sum(tip_sum) AS tips,
    sum(rate) AS rate_sum, count(rate) AS rate_n
  FROM facts GROUP BY ALL
),
rated AS (
  SELECT *, CASE WHEN courier_key IS NULL OR courier_name IS NULL OR settlement_year IS NULL OR settlement_month IS NULL THEN NULL
    WHEN 10 * rate_sum >= 49 * rate_n THEN 3 WHEN 10 * rate_sum >= 45 * rate_n THEN 2
    WHEN rate_sum >= 4 * rate_n THEN 1 ELSE 0 END AS tier
  FROM groups
),
paid AS (
  SELECT f.courier_key, f.courier_name, f.settlement_year, f.settlement_month,
    sum(CASE r.tier WHEN 0 THEN greatest(f.sum * 0.05, 100) WHEN 1 THEN greatest(f.sum * 0.07, 150)
                    WHEN 2 THEN greatest(f.sum * 0.08, 175) WHEN 3 THEN greatest(f.sum * 0.10, 200) ELSE 0 END) AS pay
  FROM facts f JOIN rated r
    ON f.courier_key IS NOT DISTINCT FROM r.courier_key AND f.courier_name IS NOT DISTINCT FROM r.courier_name
   AND f.settlement_year IS NOT DISTINCT FROM r.settlement_year AND f.settlement_month IS NOT DISTINCT FROM r.settlement_month
  GROUP BY ALL
)
SELECT r.courier_key, r.courier_name, r.settlement_year, r.settlement_month, CAST(r.orders_count AS INTEGER) AS orders_count,
  CAST(r.total AS DECIMAL(14,2)) AS order_total_sum,
  CASE WHEN r.tier IS NOT NULL THEN """
    + EXACT_MEAN.format(s="r.rate_sum", n="r.rate_n")
    + """ END AS rate_avg,
  CAST(round(r.total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
  CAST(round(p.pay, 2) AS DECIMAL(14,2)) AS courier_order_sum,
  CAST(r.tips AS DECIMAL(14,2)) AS courier_tips_sum,
  CAST(round(round(p.pay, 2) + 0.95 * r.tips, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM rated r JOIN paid p
  ON p.courier_key IS NOT DISTINCT FROM r.courier_key AND p.courier_name IS NOT DISTINCT FROM r.courier_name
 AND p.settlement_year IS NOT DISTINCT FROM r.settlement_year AND p.settlement_month IS NOT DISTINCT FROM r.settlement_month
"""
)

GOOD_DELIVERY_PAY_SQL = (
    "WITH "
    + GOOD_DELIVERIES
    + """
SELECT delivery_id, sum, rate AS rating,
  CAST(CASE WHEN rate IS NULL THEN 0 WHEN rate >= 4.9 THEN greatest(sum * 0.10, 200) WHEN rate >= 4.5 THEN greatest(sum * 0.08, 175)
       WHEN rate >= 4 THEN greatest(sum * 0.07, 150) ELSE greatest(sum * 0.05, 100) END AS DECIMAL(20,4)) AS pay
FROM good_deliveries
"""
)

COURIER_MEAN_RATING_SQL = (
    "WITH "
    + GOOD_DELIVERIES
    + """
SELECT courier_id, count(*) AS deliveries, """
    + EXACT_MEAN.format(s="sum(rate)", n="count(rate)")
    + """ AS rate_avg
FROM good_deliveries GROUP BY courier_id
"""
)

COURIER_DISTINCT_ORDERS_SQL = """
SELECT json_extract_string(body, '$.courier_id') AS courier_id,
  count(DISTINCT json_extract_string(body, '$.order_id')) AS orders, count(*) AS records
FROM delivery_api GROUP BY 1
"""

NEWEST_ORDER_DOCUMENTS_SQL = """
SELECT object_id, object_value, update_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) AS rn
  FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1
"""

NEWEST_USER_DOCUMENTS_SQL = NEWEST_ORDER_DOCUMENTS_SQL.replace("order_docs", "user_docs")
NEWEST_RESTAURANT_DOCUMENTS_SQL = NEWEST_ORDER_DOCUMENTS_SQL.replace("order_docs", "restaurant_docs")

CURRENT_USERS_SQL = """
SELECT row_number() OVER (ORDER BY object_id) AS id, object_id AS user_id,
  json_extract_string(object_value, '$.name') AS user_name, json_extract_string(object_value, '$.login') AS user_login
FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) AS rn
  FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1
"""

ORDER_TIMES_SQL = r"""
SELECT row_number() OVER (ORDER BY ts) AS id, ts, year(ts) AS year, month(ts) AS month, day(ts) AS day,
  strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date
FROM (
  SELECT DISTINCT CASE WHEN regexp_full_match(json_extract_string(object_value, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(json_extract_string(object_value, '$.date') AS TIMESTAMP) END AS ts
  FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE ts IS NOT NULL
"""

ORDER_LINE_MONEY_SQL = """
SELECT object_id, update_ts, json_extract_string(item, '$.id') AS item_id,
  TRY_CAST(json_extract_string(item, '$.price') AS DECIMAL(14,2)) AS price,
  TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER) AS quantity,
  CAST(price * quantity AS DECIMAL(14,2)) AS line_total,
  CAST(round(line_total * 0.25, 2) AS DECIMAL(14,2)) AS fee,
  CAST(line_total - fee AS DECIMAL(14,2)) AS net
FROM (SELECT object_id, update_ts, unnest(json_extract(object_value, '$.order_items[*]')) AS item FROM order_docs)
"""

MENU_ITEMS_SQL = """
SELECT object_id, update_ts, json_extract_string(item, '$._id') AS dish_id, json_extract_string(item, '$.name') AS dish_name,
  TRY_CAST(json_extract_string(item, '$.price') AS DECIMAL(14,2)) AS price
FROM (SELECT object_id, update_ts, unnest(json_extract(object_value, '$.menu[*]')) AS item FROM restaurant_docs)
"""

CLOSED_FIRST_QUARTER_SQL = """
SELECT object_id, update_ts, object_value FROM order_docs
WHERE update_ts >= TIMESTAMP '2023-01-01 00:00:00' AND update_ts < TIMESTAMP '2023-04-01 00:00:00'
  AND json_extract_string(object_value, '$.final_status') = 'CLOSED'
"""

HIGH_WATER_MARKS_SQL = """
SELECT (SELECT max(update_ts) FROM order_docs) AS orders_max_update_ts,
  (SELECT max(id) FROM bonus_outbox) AS outbox_max_id,
  (SELECT max(event_ts) FROM bonus_outbox) AS outbox_max_event_ts,
  (SELECT max(rec_no) FROM delivery_api) AS deliveries_max_rec_no
"""

FIRST_ORDER_VERSIONS_SQL = """
SELECT object_id, update_ts, object_value FROM order_docs ORDER BY update_ts, object_id, object_value LIMIT 1000
"""

OUTBOX_BATCH_SQL = """
SELECT id, event_ts, event_type, event_value FROM bonus_outbox WHERE id > -1 ORDER BY id LIMIT 10000
"""

ORDER_BATCH_SQL = """
SELECT object_id, update_ts, object_value FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
  AND update_ts <= (SELECT max(update_ts) FROM (SELECT update_ts FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
                                                ORDER BY update_ts LIMIT 10000))
"""

ORDER_WINDOW_SQL = """
SELECT object_id, update_ts, object_value, (SELECT max(update_ts) FROM order_docs WHERE update_ts > TIMESTAMP '2023-07-01 00:00:00') AS window_hi
FROM order_docs WHERE update_ts > TIMESTAMP '2023-07-01 00:00:00'
"""

UNSEEN_ORDER_TIMES_SQL = r"""
WITH t AS (
  SELECT update_ts, CASE WHEN regexp_full_match(json_extract_string(object_value, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(json_extract_string(object_value, '$.date') AS TIMESTAMP) END AS ts FROM order_docs)
SELECT DISTINCT ts FROM t WHERE ts IS NOT NULL
EXCEPT SELECT ts FROM t WHERE update_ts < TIMESTAMP '2023-01-01 00:00:00' AND ts IS NOT NULL
"""

ORDER_LINES_WITH_BONUS_SQL = (
    "WITH "
    + LATEST_ORDERS
    + """,
lines AS (
  SELECT object_id AS order_key, json_extract_string(item, '$.id') AS item_id,
    TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER) AS quantity
  FROM (SELECT object_id, unnest(json_extract(object_value, '$.order_items[*]')) AS item FROM latest_orders)
),
bonus AS (
  SELECT json_extract_string(event_value, '$.order_id') AS order_id, json_extract_string(p, '$.product_id') AS product_id,
    TRY_CAST(json_extract_string(p, '$.bonus_payment') AS DECIMAL(14,2)) AS bonus_payment,
    TRY_CAST(json_extract_string(p, '$.bonus_grant') AS DECIMAL(14,2)) AS bonus_grant
  FROM (SELECT event_value, unnest(json_extract(event_value, '$.product_payments[*]')) AS p FROM bonus_outbox
        WHERE event_type = 'bonus_transaction')
)
SELECT l.order_key, l.item_id, l.quantity, b.bonus_payment, b.bonus_grant
FROM lines l LEFT JOIN bonus b ON b.order_id = l.order_key AND b.product_id = l.item_id
"""
)

USERS_UPSERT_SQL = """
WITH u AS (
  SELECT object_id AS user_key, update_ts, object_value,
    json_extract_string(object_value, '$.name') AS name, json_extract_string(object_value, '$.login') AS login FROM user_docs),
target AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY update_ts DESC, object_value DESC) rn
                          FROM u WHERE update_ts < TIMESTAMP '2023-01-01') WHERE rn = 1),
batch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY update_ts DESC, object_value DESC) rn
                         FROM u WHERE update_ts >= TIMESTAMP '2023-01-01') WHERE rn = 1)
SELECT user_key, name, login, update_ts FROM batch
UNION ALL
SELECT user_key, name, login, update_ts FROM target WHERE user_key NOT IN (SELECT user_key FROM batch)
"""

USERS_TYPE1_SQL = """
WITH u AS (
  SELECT object_id AS user_key, update_ts, object_value,
    json_extract_string(object_value, '$.name') AS name, json_extract_string(object_value, '$.login') AS login FROM user_docs),
b1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY update_ts DESC, object_value DESC) rn
                      FROM u WHERE update_ts < TIMESTAMP '2023-01-01') WHERE rn = 1),
b2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY update_ts DESC, object_value DESC) rn
                      FROM u WHERE update_ts >= TIMESTAMP '2023-01-01') WHERE rn = 1),
ids1 AS (SELECT user_key, row_number() OVER (ORDER BY user_key) AS id FROM b1),
ids2 AS (SELECT user_key, (SELECT count(*) FROM b1) + row_number() OVER (ORDER BY user_key) AS id
         FROM b2 WHERE user_key NOT IN (SELECT user_key FROM b1))
SELECT k.user_key, k.id, coalesce(b2.name, CASE WHEN b2.user_key IS NULL THEN b1.name END) AS name,
  coalesce(b2.login, CASE WHEN b2.user_key IS NULL THEN b1.login END) AS login
FROM (SELECT * FROM ids1 UNION ALL SELECT * FROM ids2) k
LEFT JOIN b1 ON b1.user_key = k.user_key LEFT JOIN b2 ON b2.user_key = k.user_key
"""

DISTINCT_ORDER_ROWS_SQL = "SELECT DISTINCT object_id, update_ts, object_value FROM order_docs"

LATEST_RESTAURANTS = """
latest_restaurants AS (
  SELECT object_id, update_ts, object_value FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) AS rn
    FROM restaurant_docs) WHERE rn = 1)
"""

CHANGED_RESTAURANT_NAMES_SQL = (
    "WITH "
    + LATEST_RESTAURANTS
    + """
SELECT json_extract_string(body, '$._id') AS object_id, json_extract_string(body, '$.name') AS name FROM restaurant_api
EXCEPT
SELECT object_id, json_extract_string(object_value, '$.name') FROM latest_restaurants
"""
)

RESTAURANT_SNAPSHOTS_SQL = """
WITH first AS (
  SELECT object_id, json_extract_string(object_value, '$.name') AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) AS rn
    FROM restaurant_docs WHERE update_ts < TIMESTAMP '2023-01-01 00:00:00') WHERE rn = 1),
pairs AS (SELECT DISTINCT json_extract_string(body, '$._id') AS object_id, json_extract_string(body, '$.name') AS name FROM restaurant_api),
second AS (SELECT p.* FROM pairs p WHERE (SELECT count(*) FROM pairs q WHERE q.object_id IS NOT DISTINCT FROM p.object_id) = 1)
SELECT s.object_id, s.name,
  CASE WHEN EXISTS (SELECT 1 FROM first f WHERE f.object_id IS NOT DISTINCT FROM s.object_id AND f.name IS NOT DISTINCT FROM s.name)
       THEN TIMESTAMP '2023-01-01 00:00:00' ELSE TIMESTAMP '2024-01-01 00:00:00' END AS updated_ts
FROM second s
UNION ALL
SELECT f.object_id, f.name, TIMESTAMP '2023-01-01 00:00:00' FROM first f
WHERE NOT EXISTS (SELECT 1 FROM second s WHERE s.object_id IS NOT DISTINCT FROM f.object_id)
"""

DELIVERY_COURIER_NAMES_SQL = (
    "WITH "
    + GOOD_DELIVERIES
    + ","
    + GOOD_COURIERS
    + """
SELECT d.delivery_id, d.courier_id, c.name AS courier_name
FROM good_deliveries d LEFT JOIN good_couriers c ON c.object_id = d.courier_id
"""
)

ORDER_TOTALS_SQL = (
    "WITH "
    + LATEST_ORDERS
    + """,
items AS (
  SELECT object_id, sum(coalesce(TRY_CAST(json_extract_string(item, '$.price') AS DECIMAL(14,2))
                                 * TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER), 0)) AS v
  FROM (SELECT object_id, unnest(json_extract(object_value, '$.order_items[*]')) AS item FROM latest_orders) GROUP BY object_id
)
SELECT json_extract_string(o.object_value, '$.restaurant.id') AS restaurant_id,
  CAST(TRY_CAST(json_extract_string(o.object_value, '$.date') AS TIMESTAMP) AS DATE) AS order_date,
  json_extract_string(o.object_value, '$.final_status') AS final_status,
  count(*) AS orders, CAST(coalesce(sum(i.v), 0) AS DECIMAL(24,2)) AS items_total,
  max(TRY_CAST(json_extract_string(o.object_value, '$.cost') AS DECIMAL(14,2))) AS max_cost
FROM latest_orders o LEFT JOIN items i ON i.object_id = o.object_id
GROUP BY 1, 2, 3
"""
)

DELIVERY_CALENDAR_SQL = r"""
WITH t AS (
  SELECT rec_no, CASE WHEN regexp_full_match(json_extract_string(body, '$.delivery_ts'),
                          '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                      THEN TRY_CAST(json_extract_string(body, '$.delivery_ts') AS TIMESTAMP) END AS delivery_ts
  FROM delivery_api)
SELECT rec_no, delivery_ts, year(delivery_ts) AS year, month(delivery_ts) AS month, day(delivery_ts) AS day,
  strftime(delivery_ts, '%H:%M:%S') AS time, CAST(delivery_ts AS DATE) AS date
FROM t
"""

COURIER_IDS_SQL = """
WITH known AS (
  SELECT k AS courier_key, row_number() OVER (ORDER BY k) AS id FROM (
    SELECT DISTINCT json_extract_string(body, '$._id') AS k FROM courier_api) WHERE k IS NOT NULL),
fresh AS (
  SELECT k AS courier_key, (SELECT coalesce(max(id), 0) FROM known) + row_number() OVER (ORDER BY k) AS id FROM (
    SELECT DISTINCT json_extract_string(body, '$.courier_id') AS k FROM delivery_api) WHERE k IS NOT NULL
    AND k NOT IN (SELECT courier_key FROM known))
SELECT courier_key, id, false AS is_new FROM known
UNION ALL SELECT courier_key, id, true FROM fresh
"""

COURIER_DIMENSION_SQL = (
    "WITH "
    + GOOD_COURIERS
    + """
SELECT row_number() OVER (ORDER BY object_id) AS id, object_id AS courier_key, name FROM good_couriers
"""
)

DELIVERY_FACT_SQL = (
    "WITH "
    + GOOD_DELIVERIES
    + ","
    + GOOD_COURIERS
    + ","
    + DIM_ORDER_TIMES
    + """
SELECT row_number() OVER (ORDER BY d.delivery_id) AS id, d.delivery_id AS delivery_key, c.object_id AS courier_key,
  o.order_key, d.rate, d.sum, d.tip_sum
FROM good_deliveries d
LEFT JOIN good_couriers c ON c.object_id = d.courier_id
LEFT JOIN order_times o ON o.order_key = d.order_id
"""
)

LOAD_CURSORS_SQL = """
SELECT 'stg_bonus_ranks' AS workflow_key, max(id) AS last_id, CAST(NULL AS TIMESTAMP) AS last_ts FROM bonus_ranks
UNION ALL SELECT 'stg_bonus_users', max(id), NULL FROM bonus_users
UNION ALL SELECT 'stg_bonus_events', max(id), NULL FROM bonus_outbox
UNION ALL SELECT 'stg_order_restaurants', NULL, max(update_ts) FROM restaurant_docs
UNION ALL SELECT 'stg_order_users', NULL, max(update_ts) FROM user_docs
UNION ALL SELECT 'stg_order_orders', NULL, max(update_ts) FROM order_docs
"""

ORACLES: dict[str, str] = {
    "courier_ledger": COURIER_LEDGER_SQL,
    "tiered_payout": GOOD_DELIVERY_PAY_SQL,
    "exact_average": COURIER_MEAN_RATING_SQL,
    "distinct_count": COURIER_DISTINCT_ORDERS_SQL,
    "stg_order_orders": NEWEST_ORDER_DOCUMENTS_SQL,
    "stg_order_users": NEWEST_USER_DOCUMENTS_SQL,
    "stg_order_restaurants": NEWEST_RESTAURANT_DOCUMENTS_SQL,
    "dim_users": CURRENT_USERS_SQL,
    "dim_timestamps": ORDER_TIMES_SQL,
    "money_math": ORDER_LINE_MONEY_SQL,
    "explode_json_records": MENU_ITEMS_SQL,
    "filter_rows": CLOSED_FIRST_QUARTER_SQL,
    "high_water_mark": HIGH_WATER_MARKS_SQL,
    "first_n_by_cursor": FIRST_ORDER_VERSIONS_SQL,
    "extract_by_id": OUTBOX_BATCH_SQL,
    "extract_by_timestamp": ORDER_BATCH_SQL,
    "incremental_window": ORDER_WINDOW_SQL,
    "new_rows_only": UNSEEN_ORDER_TIMES_SQL,
    "composite_left_join": ORDER_LINES_WITH_BONUS_SQL,
    "upsert": USERS_UPSERT_SQL,
    "scd1_merge": USERS_TYPE1_SQL,
    "distinct_values": DISTINCT_ORDER_ROWS_SQL,
    "changed_rows": CHANGED_RESTAURANT_NAMES_SQL,
    "snapshot_merge": RESTAURANT_SNAPSHOTS_SQL,
    "lookup_dimension": DELIVERY_COURIER_NAMES_SQL,
    "grouped_totals": ORDER_TOTALS_SQL,
    "calendar_parts": DELIVERY_CALENDAR_SQL,
    "assign_surrogate_keys": COURIER_IDS_SQL,
    "dim_couriers": COURIER_DIMENSION_SQL,
    "fact_delivery": DELIVERY_FACT_SQL,
    "advance_watermark": LOAD_CURSORS_SQL,
}
