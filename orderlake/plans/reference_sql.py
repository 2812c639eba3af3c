"""Reference SQL (DuckDB dialect) stating what several jobs return, over the same tables as views.

Each constant is a complete query over views named like the tables
(`bronze_orders_raw`, `change_log`, ...). The tests run them in DuckDB and
compare with the Spark jobs; they restate the rules independently, in SQL,
rather than reuse the job code.
"""

from __future__ import annotations

# Integer rule: optionally minus-signed ASCII digits only.
_INT = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

# Business date: guarded ISO text, zone suffix ignored, wall time + 7 hours, calendar date.
_ISO = r"\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?"
_ZONE = "'(Z|[+-]\\d{2}:\\d{2})$'"


def _bdate(d: str) -> str:
    core = f"replace(regexp_replace({d}, {_ZONE}, ''), 'T', ' ')"
    padded = (f"CASE length({core}) WHEN 10 THEN {core} || ' 00:00:00' WHEN 13 THEN {core} || ':00:00' "
              f"WHEN 16 THEN {core} || ':00' ELSE {core} END")
    zone = f"regexp_extract({d}, '[+-]\\d{{2}}:\\d{{2}}$')"
    zone_minutes = f"COALESCE(TRY_CAST(substr({zone}, 2, 2) AS INT) * 60 + TRY_CAST(substr({zone}, 5, 2) AS INT), 0)"
    return (f"CASE WHEN regexp_full_match({d}, '{_ISO}') AND substr({d}, 1, 4) <> '0000' "
            f"AND (length({d}) < 13 OR TRY_CAST(substr({d}, 12, 2) AS INT) <= 23) AND {zone_minutes} < 1440 "
            f"THEN CAST(TRY_CAST({padded} AS TIMESTAMP) + INTERVAL 7 HOUR AS DATE) END")


def _int(x: str) -> str:
    return _INT.format(x=x)


def _current(table: str, key: str, columns: str) -> str:
    return (f"SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY _ingestion_time DESC NULLS LAST, _row_hash DESC NULLS LAST, {columns}) = 1")


def _desc(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


_ORDER_REST = _desc("_op_type, _is_deleted, _source_system, _topic_name, _load_date, order_id, date, customer_id, "
                    "shipping_id, payment_id, product_id, quantity, item_price, subtotal, discount, total_amount")
_CUST_REST = _desc("_op_type, _is_deleted, _source_system, _topic_name, _load_date, customer_id, date, full_name, "
                   "name_id, place_of_birth, date_of_birth, gender, email, phone, address, city, postal_code, "
                   "registration")
_PROD_REST = _desc("_op_type, _is_deleted, _source_system, _topic_name, _load_date, product_id, date, product_name, "
                   "category, brand, base_price")
_SHIP_REST = _desc("_op_type, _is_deleted, _source_system, _topic_name, _load_date, shipping_id, date, courier, "
                   "pick_up, delivery, shipping_status, shipping_cost")
_PAY_REST = _desc("_op_type, _is_deleted, _source_system, _topic_name, _load_date, payment_id, date, order_id, "
                  "payment_method, payment_status, amount")

# The enriched order fact as a CTE chain ending in `enriched`.
ENRICHED_CTE = f"""
WITH o AS ({_current("bronze_orders_raw", "order_id", _ORDER_REST)}),
c AS ({_current("bronze_customer_raw", "customer_id", _CUST_REST)}),
p AS ({_current("bronze_product_raw", "product_id", _PROD_REST)}),
s AS ({_current("bronze_shipping_raw", "shipping_id", _SHIP_REST)}),
pay AS ({_current("bronze_payments_raw", "payment_id", _PAY_REST)}),
ps AS (SELECT order_id, count(*) AS payments, bool_or(COALESCE(payment_status = 'PAID', false)) AS paid,
              count(*) FILTER (WHERE payment_status = 'PAID') AS paid_payments,
              sum(CASE WHEN payment_status = 'PAID' THEN {_int("amount")} END) AS paid_amount
       FROM pay WHERE order_id IS NOT NULL GROUP BY order_id),
enriched AS (
  SELECT o.order_id, {_bdate("o.date")} AS business_date, o.customer_id, c.city, c.full_name, o.product_id,
         p.product_name, p.category, p.brand, o.shipping_id, s.courier, s.shipping_status,
         CAST(COALESCE(ps.payments, 0) AS BIGINT) AS payments, COALESCE(ps.paid, false) AS paid,
         CAST(COALESCE(ps.paid_payments, 0) AS BIGINT) AS paid_payments, CAST(ps.paid_amount AS BIGINT) AS paid_amount,
         {_int("o.quantity")} AS quantity, {_int("o.item_price")} AS item_price, {_int("o.subtotal")} AS subtotal,
         {_int("o.discount")} AS discount, {_int("o.total_amount")} AS total_amount, o._ingestion_time
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.product_id = p.product_id
         LEFT JOIN s ON o.shipping_id = s.shipping_id LEFT JOIN ps ON o.order_id = ps.order_id)
"""

ENRICH_ORDERS_SQL = ENRICHED_CTE + """
SELECT order_id, business_date, customer_id, city, product_id, product_name, category, brand, shipping_id, courier,
       shipping_status, payments, paid, quantity, item_price, discount, total_amount FROM enriched"""

ORDER_LIFECYCLE_STATUS_SQL = ENRICHED_CTE + """
SELECT order_id, CASE WHEN shipping_status = 'DELIVERED' THEN 'COMPLETED' WHEN shipping_status = 'IN_TRANSIT'
       THEN 'SHIPPED' WHEN paid THEN 'PAID' ELSE 'NEW' END AS status FROM enriched"""

ORDER_FUNNEL_DAILY_SQL = ENRICHED_CTE + """
SELECT business_date, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid,
       count(*) FILTER (WHERE shipping_status IN ('IN_TRANSIT', 'DELIVERED')) AS shipped,
       count(*) FILTER (WHERE shipping_status = 'DELIVERED') AS completed
FROM enriched GROUP BY business_date"""

PAYMENT_RECONCILIATION_SQL = ENRICHED_CTE + """
SELECT order_id, payments, paid_payments, paid_amount, total_amount, paid_amount - total_amount AS difference
FROM enriched"""

_SALES = "count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS BIGINT) AS gmv"

SALES_BY_CATEGORY_SQL = ENRICHED_CTE + f"SELECT category, {_SALES} FROM enriched GROUP BY category"
SALES_BY_CITY_SQL = ENRICHED_CTE + f"SELECT city, {_SALES} FROM enriched GROUP BY city"
SALES_BY_PRODUCT_SQL = ENRICHED_CTE + (
    f"SELECT product_id, product_name, {_SALES} FROM enriched WHERE product_id IS NOT NULL "
    "GROUP BY product_id, product_name")
SALES_BY_DAY_AND_CATEGORY_SQL = ENRICHED_CTE + (
    f"SELECT business_date, category, {_SALES} FROM enriched GROUP BY business_date, category")

CUSTOMER_LIFETIME_VALUE_SQL = ENRICHED_CTE + """
SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS BIGINT) AS gmv,
       sum(total_amount) / count(total_amount) AS avg_order_value, min(business_date) AS first_order_date,
       max(business_date) AS last_order_date, count(DISTINCT product_id) AS distinct_products
FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id"""

DAILY_ACTIVE_CUSTOMERS_SQL = ENRICHED_CTE + """
SELECT business_date, count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM enriched WHERE business_date IS NOT NULL GROUP BY business_date"""

DISCOUNT_DEPTH_BY_CATEGORY_SQL = ENRICHED_CTE + """
SELECT category, count(*) AS orders, avg(discount / subtotal) AS avg_discount_rate,
       count(*) FILTER (WHERE discount = floor(subtotal / 5)) AS at_cap,
       count(*) FILTER (WHERE discount > floor(subtotal / 5)) AS over_cap
FROM enriched WHERE subtotal IS NOT NULL AND discount IS NOT NULL AND subtotal > 0 GROUP BY category"""

TOP_PRODUCTS_PER_CATEGORY_SQL = ENRICHED_CTE + """
, sp AS (SELECT product_id, product_name, category, count(*) AS orders, CAST(sum(total_amount) AS BIGINT) AS gmv
         FROM enriched WHERE product_id IS NOT NULL GROUP BY product_id, product_name, category)
SELECT category, CAST(rank AS INT) AS rank, product_id, product_name, orders, gmv FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY gmv DESC, product_id) AS rank
  FROM sp WHERE gmv IS NOT NULL AND category IS NOT NULL) WHERE rank <= 5"""

TOP_CUSTOMERS_BY_GMV_SQL = ENRICHED_CTE + """
, clv AS (SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS BIGINT) AS gmv
          FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(rank AS INT) AS rank, clv2.customer_id, c.full_name, orders, gmv FROM (
  SELECT *, row_number() OVER (ORDER BY gmv DESC, customer_id) AS rank FROM clv WHERE gmv IS NOT NULL) clv2
LEFT JOIN c ON clv2.customer_id = c.customer_id WHERE rank <= 20"""

COHORT_RETENTION_SQL = ENRICHED_CTE + """
, m AS (SELECT DISTINCT customer_id, date_trunc('month', business_date) AS month FROM enriched
        WHERE customer_id IS NOT NULL AND business_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.cohort_month, m.month) AS INT) AS month_offset,
       count(*) AS customers, any_value(sz.cohort_size) AS cohort_size
FROM m JOIN f USING (customer_id) JOIN sz USING (cohort_month) GROUP BY 1, 2"""

RFM_SEGMENTS_SQL = ENRICHED_CTE + """
, clv AS (SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS BIGINT) AS gmv,
                 max(business_date) AS last_order_date
          FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id),
b AS (SELECT customer_id, CAST(DATE '2026-04-01' - last_order_date AS INT) AS recency_days, orders AS frequency,
             gmv AS monetary FROM clv WHERE last_order_date IS NOT NULL AND gmv IS NOT NULL),
r AS (SELECT *, count(*) OVER () AS n,
             row_number() OVER (ORDER BY recency_days, customer_id) AS rr,
             row_number() OVER (ORDER BY frequency DESC, customer_id) AS fr,
             row_number() OVER (ORDER BY monetary DESC, customer_id) AS mr FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INT) AS r_score, CAST(5 - floor(5 * (fr - 1) / n) AS INT) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INT) AS m_score FROM r"""

GMV_ANOMALY_FLAGS_SQL = ENRICHED_CTE + """
, d AS (SELECT business_date, sum(total_amount) AS gmv FROM enriched WHERE business_date IS NOT NULL
        GROUP BY business_date),
cal AS (SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE) AS business_date
        FROM d),
series AS (SELECT cal.business_date, CAST(COALESCE(d.gmv, 0) AS BIGINT) AS gmv FROM cal LEFT JOIN d USING (business_date)),
w AS (SELECT business_date, gmv,
             count(gmv) OVER (ORDER BY business_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS n,
             avg(gmv) OVER (ORDER BY business_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean,
             stddev_pop(gmv) OVER (ORDER BY business_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_sd
      FROM series)
SELECT business_date, gmv, trailing_mean, trailing_sd,
       CASE WHEN trailing_sd <> 0 THEN (gmv - trailing_mean) / trailing_sd END AS z,
       COALESCE(abs(CASE WHEN trailing_sd <> 0 THEN (gmv - trailing_mean) / trailing_sd END) > 3, false) AS flagged
FROM w WHERE n = 7"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH pay AS ({_current("bronze_payments_raw", "payment_id", _PAY_REST)})
SELECT {_bdate("date")} AS business_date, payment_method, payment_status, count(*) AS payments,
       CAST(sum({_int("amount")}) AS BIGINT) AS amount
FROM pay GROUP BY 1, 2, 3"""

ROUTE_MATRIX_SQL = f"""
WITH s AS ({_current("bronze_shipping_raw", "shipping_id", _SHIP_REST)})
SELECT pick_up, delivery, count(*) AS shipments, CAST(sum({_int("shipping_cost")}) AS BIGINT) AS total_cost,
       avg({_int("shipping_cost")}) AS avg_cost
FROM s GROUP BY pick_up, delivery"""

PENDING_PAYMENT_AGING_SQL = f"""
WITH pay AS ({_current("bronze_payments_raw", "payment_id", _PAY_REST)}),
t AS (SELECT max(_ingestion_time) AS t FROM pay),
a AS (SELECT payment_method, {_int("amount")} AS amount, (SELECT t FROM t) - _ingestion_time AS age
      FROM pay WHERE payment_status = 'PENDING' AND _ingestion_time IS NOT NULL)
SELECT payment_method, CASE WHEN age < INTERVAL 1 HOUR THEN 'under_1h' WHEN age < INTERVAL 24 HOUR THEN '1h_24h'
       WHEN age < INTERVAL 7 DAY THEN '1d_7d' ELSE 'over_7d' END AS age_bucket,
       count(*) AS payments, CAST(sum(amount) AS BIGINT) AS amount
FROM a GROUP BY 1, 2"""

SALES_BY_TIME_WINDOW_SQL = ENRICHED_CTE + f"""
SELECT date_trunc('hour', _ingestion_time) AS window_start, date_trunc('hour', _ingestion_time) + INTERVAL 1 HOUR AS window_end,
       {_SALES} FROM enriched WHERE _ingestion_time IS NOT NULL GROUP BY 1, 2"""

_HASH_ROW = "lower(sha256(concat_ws('|', {cols})))"


def _hash(cols: str) -> str:
    return _HASH_ROW.format(cols=", ".join(f"COALESCE(CAST({c.strip()} AS VARCHAR), 'None')" for c in cols.split(",")))


VERIFY_ROW_HASHES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, {k} AS key_value, _row_hash AS stored_hash, "
    f"{_hash(cols)} AS computed_hash FROM {t}) WHERE stored_hash IS NULL OR stored_hash <> computed_hash"
    for t, k, cols in [
        ("bronze_customer_raw", "customer_id", "customer_id, date, full_name, name_id, place_of_birth, date_of_birth, "
         "gender, email, phone, address, city, postal_code, registration"),
        ("bronze_product_raw", "product_id", "product_id, date, product_name, category, brand, base_price"),
        ("bronze_shipping_raw", "shipping_id", "shipping_id, date, courier, pick_up, delivery, shipping_status, "
         "shipping_cost"),
        ("bronze_payments_raw", "payment_id", "payment_id, date, order_id, payment_method, payment_status, amount"),
        ("bronze_orders_raw", "order_id", "order_id, date, customer_id, shipping_id, payment_id, product_id, quantity, "
         "item_price, subtotal, discount, total_amount"),
    ])

_QUALITY_TABLES = [
    ("bronze_customer_raw", "customer_id", _CUST_REST, "customer_id, date, full_name, name_id, place_of_birth, "
     "date_of_birth, gender, email, phone, address, city, postal_code, registration"),
    ("bronze_product_raw", "product_id", _PROD_REST, "product_id, date, product_name, category, brand, base_price"),
    ("bronze_shipping_raw", "shipping_id", _SHIP_REST, "shipping_id, date, courier, pick_up, delivery, "
     "shipping_status, shipping_cost"),
    ("bronze_payments_raw", "payment_id", _PAY_REST, "payment_id, date, order_id, payment_method, payment_status, amount"),
    ("bronze_orders_raw", "order_id", _ORDER_REST, "order_id, date, customer_id, shipping_id, payment_id, product_id, "
     "quantity, item_price, subtotal, discount, total_amount"),
]


def _quality_sql() -> str:
    parts = []
    for t, k, rest, cols in _QUALITY_TABLES:
        parts.append(f"SELECT '{t}' AS table_name, 'hash_mismatch' AS rule, count(*) FILTER (WHERE _row_hash IS NULL "
                     f"OR _row_hash <> {_hash(cols)}) AS violations FROM {t}")
        parts.append(f"SELECT '{t}', 'exact_duplicate', (SELECT count(*) FROM {t}) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
        parts.append(f"SELECT '{t}', 'bad_date', count(*) FILTER (WHERE ({_bdate('date')}) IS NULL) "
                     f"FROM ({_current(t, k, rest)})")
    q, p_, s_, d, tot = (_int(c) for c in ("quantity", "item_price", "subtotal", "discount", "total_amount"))
    all_int = f"({q}) IS NOT NULL AND ({p_}) IS NOT NULL AND ({s_}) IS NOT NULL AND ({d}) IS NOT NULL AND ({tot}) IS NOT NULL"
    cur = {t: f"({_current(t, k, rest)})" for t, k, rest, _ in _QUALITY_TABLES}
    o = cur["bronze_orders_raw"]
    rules = {
        "non_integer": f"NOT ({all_int})",
        "bad_quantity": f"({q}) < 1 OR ({q}) > 5",
        "subtotal_mismatch": f"{all_int} AND ({s_}) <> ({q}) * ({p_})",
        "discount_over_cap": f"{all_int} AND (({d}) < 0 OR ({d}) > floor(({s_}) / 5))",
        "total_mismatch": f"{all_int} AND ({tot}) <> ({s_}) - ({d})",
        "null_customer": "customer_id IS NULL",
        "orphan_customer": f"customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM {cur['bronze_customer_raw']})",
        "orphan_product": f"product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM {cur['bronze_product_raw']})",
        "orphan_shipping": f"shipping_id IS NOT NULL AND shipping_id NOT IN (SELECT shipping_id FROM {cur['bronze_shipping_raw']})",
        "no_payment": f"order_id NOT IN (SELECT order_id FROM {cur['bronze_payments_raw']} WHERE order_id IS NOT NULL)",
    }
    for name, cond in rules.items():
        parts.append(f"SELECT 'bronze_orders_raw', '{name}', count(*) FILTER (WHERE {cond}) FROM {o}")
    parts.append(f"SELECT 'bronze_payments_raw', 'orphan_order', count(*) FILTER (WHERE order_id IS NULL OR order_id "
                 f"NOT IN (SELECT order_id FROM {o})) FROM {cur['bronze_payments_raw']}")
    return "SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (" + " UNION ALL ".join(parts) + ")"


PARTITION_LOAD_SQL = """
SELECT topic, partition, count(*) AS messages, CAST(COALESCE(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, count(DISTINCT key) AS distinct_keys
FROM change_log GROUP BY topic, partition"""


# Messages as text, kept only when the value is one UTF-8 JSON object with an object payload.
_PARSED_LOG = """
WITH m AS (SELECT topic, partition, "offset", "timestamp" AS ts, value, try(decode(value)) AS t FROM change_log),
p AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
                      AND json_type(t, '$.payload') = 'OBJECT' THEN t END AS s FROM m)
"""

_JSON_INT = "CASE WHEN json_type(s, '{path}') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(s, '{path}') AS BIGINT) END"


def _nearest_rank(values: str, p: float) -> str:
    return f"list_sort(list({values}))[CAST(greatest(1, ceil({p} * count({values}))) AS INT)]"


CHANGE_VOLUME_HOURLY_SQL = _PARSED_LOG + """
SELECT topic, date_trunc('hour', ts) AS hour,
       CASE WHEN s IS NOT NULL AND json_type(s, '$.payload.op') = 'VARCHAR' THEN json_extract_string(s, '$.payload.op') END AS op,
       count(*) AS messages
FROM p GROUP BY 1, 2, 3"""

INGESTION_LAG_STATS_SQL = _PARSED_LOG + f"""
, l AS (SELECT topic, CAST(ts AS DATE) AS day, epoch_ms(ts) - {_JSON_INT.format(path="$.payload.source.ts_ms")} AS lag_ms
        FROM p WHERE s IS NOT NULL AND topic LIKE 'data_lake.public.%')
SELECT topic, day, count(*) AS messages, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS avg_lag_ms,
       {_nearest_rank("lag_ms", 0.5)} AS p50_lag_ms, {_nearest_rank("lag_ms", 0.95)} AS p95_lag_ms
FROM l WHERE lag_ms IS NOT NULL GROUP BY topic, day"""

DUPLICATE_MESSAGES_SQL = f"""
WITH m AS (SELECT topic, value, "timestamp" AS ts, try(decode(value)) AS s FROM change_log),
v AS (SELECT topic, value, ts, {_JSON_INT.format(path="$.payload.source.lsn")} AS lsn FROM m
      WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT')
SELECT topic, lsn, count(*) AS copies, count(DISTINCT value) AS distinct_values, min(ts) AS first_seen,
       max(ts) AS last_seen
FROM v WHERE lsn IS NOT NULL GROUP BY topic, lsn HAVING count(*) > 1"""

_LAKE_TOPICS = ", ".join(f"'data_lake.public.{t}'" for t in (
    "bronze_customer_raw", "bronze_product_raw", "bronze_shipping_raw", "bronze_payments_raw", "bronze_orders_raw"))
_TABLES = _LAKE_TOPICS.replace("data_lake.public.", "")

REJECT_SUMMARY_SQL = f"""
WITH m AS (SELECT topic, try(decode(value)) AS t FROM change_log),
j AS (SELECT topic, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS s FROM m),
o AS (SELECT topic, CASE
  WHEN topic NOT IN ({_LAKE_TOPICS}) THEN 'other_topic'
  WHEN s IS NULL THEN 'rejected_malformed_json'
  WHEN json_type(s, '$.payload') IS DISTINCT FROM 'OBJECT' OR len(json_keys(s, '$.payload')) = 0
    THEN 'filtered_no_payload'
  WHEN json_type(s, '$.payload.op') IS DISTINCT FROM 'VARCHAR'
    OR json_extract_string(s, '$.payload.op') NOT IN ('c', 'u', 'r')
    OR json_type(s, '$.payload.after') IS DISTINCT FROM 'OBJECT' OR len(json_keys(s, '$.payload.after')) = 0
    THEN 'filtered_not_upsert'
  WHEN json_type(s, '$.payload.after.date') IS NOT NULL
    AND ({_bdate("json_extract_string(s, '$.payload.after.date')")}) IS NULL THEN 'rejected_bad_date'
  WHEN json_type(s, '$.payload.source') IS DISTINCT FROM 'OBJECT' THEN 'rejected_no_source'
  WHEN json_extract_string(s, '$.payload.source.table') IN ({_TABLES}) THEN 'landed'
  ELSE 'unrouted' END AS outcome FROM j)
SELECT topic, outcome, count(*) AS messages FROM o GROUP BY topic, outcome"""


CHECK_ORDER_QUALITY_SQL = _quality_sql()

_AUDIT = "_op_type, _is_deleted, _source_system, _topic_name, _ingestion_time, _load_date, _row_hash"
_NOT_TEXT = ("_is_deleted", "_ingestion_time", "_load_date")


def _profile_sql() -> str:
    parts = []
    for t, _, _, cols in _QUALITY_TABLES:
        for c in [x.strip() for x in (_AUDIT + ", " + cols).split(",")]:
            lo, hi = ("NULL", "NULL") if c in _NOT_TEXT else (f"min(length({c}))", f"max(length({c}))")
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                         f"CAST({lo} AS INT) AS min_length, CAST({hi} AS INT) AS max_length FROM {t}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


GMV_BY_BUSINESS_DAY_SQL = f"""
WITH m AS (SELECT partition, "offset", "timestamp" AS ts, try(decode(value)) AS t FROM change_log
           WHERE topic IN ({_LAKE_TOPICS})),
p AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
                      AND json_type(t, '$.payload') = 'OBJECT' THEN t END AS s FROM m),
e AS (SELECT partition, "offset", ts, s, json_extract_string(s, '$.payload.op') AS op,
             TRY_CAST(json_extract(s, '$.payload.source.lsn') AS BIGINT) AS lsn
      FROM p WHERE s IS NOT NULL AND json_type(s, '$.payload.op') = 'VARCHAR'
        AND json_extract_string(s, '$.payload.source.table') = 'bronze_orders_raw'),
k AS (SELECT *, CASE WHEN op IN ('c', 'u', 'r') AND json_type(s, '$.payload.after') = 'OBJECT'
                          AND len(json_keys(s, '$.payload.after')) > 0
                     THEN json_extract_string(s, '$.payload.after.order_id')
                     WHEN op = 'd' THEN json_extract_string(s, '$.payload.before.order_id') END AS key_value
      FROM e WHERE op IN ('c', 'u', 'r', 'd')),
v AS (SELECT * FROM k WHERE key_value IS NOT NULL AND lsn IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY ts DESC, partition DESC, "offset" DESC) = 1),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY lsn DESC) = 1),
live AS (SELECT {_bdate("json_extract_string(s, '$.payload.after.date')")} AS business_date,
                {_int("json_extract_string(s, '$.payload.after.total_amount')")} AS total_amount
         FROM last WHERE op <> 'd')
SELECT business_date, count(*) AS orders, CAST(sum(total_amount) AS BIGINT) AS gmv
FROM live WHERE business_date IS NOT NULL GROUP BY business_date"""


_KEY_OF = {"bronze_customer_raw": "customer_id", "bronze_product_raw": "product_id",
           "bronze_shipping_raw": "shipping_id", "bronze_payments_raw": "payment_id", "bronze_orders_raw": "order_id"}


def _key_of(image: str) -> str:
    cases = " ".join(f"WHEN '{t}' THEN json_extract_string(s, '$.payload.{image}.{k}')" for t, k in _KEY_OF.items())
    return f"CASE table_name {cases} END"


# Change events of the five tables, one row per version (the last-appended copy), as CTE `v`.
_EVENTS_CTE = f"""
WITH m AS (SELECT topic, partition, "offset", "timestamp" AS ts, try(decode(value)) AS t FROM change_log
           WHERE topic IN ({_LAKE_TOPICS})),
p AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
                      AND json_type(t, '$.payload') = 'OBJECT' THEN t END AS s FROM m),
e AS (SELECT topic, partition, "offset", ts, s, json_extract_string(s, '$.payload.op') AS op,
             json_extract_string(s, '$.payload.source.table') AS table_name,
             TRY_CAST(json_extract(s, '$.payload.source.lsn') AS BIGINT) AS lsn,
             TRY_CAST(json_extract(s, '$.payload.source.ts_ms') AS BIGINT) AS ts_ms
      FROM p WHERE s IS NOT NULL AND json_type(s, '$.payload.op') = 'VARCHAR'),
k AS (SELECT *, CASE WHEN op IN ('c', 'u', 'r') AND json_type(s, '$.payload.after') = 'OBJECT'
                          AND len(json_keys(s, '$.payload.after')) > 0 THEN {_key_of("after")}
                     WHEN op = 'd' THEN {_key_of("before")} END AS key_value
      FROM e WHERE op IN ('c', 'u', 'r', 'd') AND table_name IN ({_TABLES})),
v AS (SELECT * FROM k WHERE key_value IS NOT NULL AND lsn IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY table_name, lsn ORDER BY ts DESC, partition DESC, "offset" DESC) = 1)
"""

HOT_KEYS_TOP_K_SQL = _EVENTS_CTE + """
, c AS (SELECT table_name, key_value, count(*) AS versions FROM v GROUP BY 1, 2)
SELECT table_name, CAST(rank AS INT) AS rank, key_value, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY versions DESC, key_value) AS rank FROM c)
WHERE rank <= 10"""

DELETE_AUDIT_SQL = _EVENTS_CTE + """
SELECT d.table_name, d.key_value, d.lsn, make_timestamp(d.ts_ms * 1000) AS deleted_at,
       (SELECT make_timestamp(min_by(x.ts_ms, x.lsn) * 1000) FROM v x WHERE x.table_name = d.table_name
          AND x.key_value = d.key_value AND x.op IN ('c', 'r') AND x.lsn < d.lsn) AS created_at,
       COALESCE((SELECT bool_or(u.op = 'u') FROM v u WHERE u.table_name = d.table_name AND u.key_value = d.key_value
          AND u.lsn < d.lsn AND u.lsn > COALESCE((SELECT min(x.lsn) FROM v x WHERE x.table_name = d.table_name
            AND x.key_value = d.key_value AND x.op IN ('c', 'r') AND x.lsn < d.lsn), -1)), false) AS was_updated
FROM v d WHERE d.op = 'd'"""

BACKDATED_ORDERS_SQL = _EVENTS_CTE + f"""
, f AS (SELECT key_value, json_extract_string(s, '$.payload.after.date') AS d, ts_ms FROM v
        WHERE table_name = 'bronze_orders_raw' AND op IN ('c', 'r')
        QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY lsn) = 1),
b AS (SELECT key_value AS order_id, {_bdate("d")} AS business_date,
             CAST(make_timestamp((ts_ms + 7 * 3600000) * 1000) AS DATE) AS commit_date FROM f)
SELECT order_id, business_date, commit_date, CAST(date_diff('day', business_date, commit_date) AS INT) AS days_late
FROM b WHERE date_diff('day', business_date, commit_date) > 1"""


PRODUCT_PRICE_HISTORY_SQL = _EVENTS_CTE + f"""
, pv AS (SELECT key_value, lsn, ts_ms, json_extract_string(s, '$.payload.after.base_price') AS price,
                row_number() OVER (PARTITION BY key_value ORDER BY lsn) AS n,
                lag(json_extract_string(s, '$.payload.after.base_price')) OVER (PARTITION BY key_value ORDER BY lsn) AS prev
         FROM v WHERE table_name = 'bronze_product_raw' AND op IN ('c', 'u', 'r'))
SELECT key_value AS product_id, lsn, make_timestamp(ts_ms * 1000) AS changed_at,
       {_int("prev")} AS old_price, {_int("price")} AS new_price
FROM pv WHERE n = 1 OR price IS DISTINCT FROM prev"""


COURIER_PERFORMANCE_SQL = _EVENTS_CTE + f"""
, sv AS (SELECT key_value, lsn, ts_ms, op,
                CASE WHEN op <> 'd' THEN json_extract_string(s, '$.payload.after.shipping_status') END AS status,
                CASE WHEN op <> 'd' THEN json_extract_string(s, '$.payload.after.courier') END AS courier
         FROM v WHERE table_name = 'bronze_shipping_raw'),
per AS (SELECT key_value,
               min_by(ts_ms, lsn) FILTER (WHERE op IN ('c', 'r')) AS created_ms,
               min_by(ts_ms, lsn) FILTER (WHERE status = 'DELIVERED') AS delivered_ms,
               max_by(courier, lsn) FILTER (WHERE op <> 'd') AS courier
        FROM sv GROUP BY key_value),
h AS (SELECT courier, delivered_ms, (delivered_ms - created_ms) / 3600000.0 AS hours FROM per WHERE created_ms IS NOT NULL)
SELECT courier, count(*) AS shipments, count(delivered_ms) AS delivered, avg(hours) AS avg_hours,
       {_nearest_rank("hours", 0.5)} AS p50_hours
FROM h GROUP BY courier"""


PAYMENT_SETTLEMENT_TIMES_SQL = _EVENTS_CTE + f"""
, pv AS (SELECT key_value, lsn, ts_ms, op,
                CASE WHEN op <> 'd' THEN json_extract_string(s, '$.payload.after.payment_status') END AS status,
                CASE WHEN op <> 'd' THEN json_extract_string(s, '$.payload.after.payment_method') END AS method
         FROM v WHERE table_name = 'bronze_payments_raw'),
first_pending AS (SELECT key_value, min(lsn) AS p_lsn, min_by(ts_ms, lsn) AS p_ms FROM pv WHERE status = 'PENDING'
                  GROUP BY key_value),
meth AS (SELECT key_value, max_by(method, lsn) FILTER (WHERE op <> 'd') AS payment_method FROM pv GROUP BY key_value),
paid AS (SELECT pv.key_value, min_by(pv.ts_ms, pv.lsn) AS paid_ms FROM pv JOIN first_pending f USING (key_value)
         WHERE pv.status = 'PAID' AND pv.lsn > f.p_lsn GROUP BY pv.key_value),
h AS (SELECT CAST(make_timestamp((f.p_ms + 7 * 3600000) * 1000) AS DATE) AS business_date, m.payment_method,
             (paid.paid_ms - f.p_ms) / 3600000.0 AS hours
      FROM first_pending f JOIN meth m USING (key_value) LEFT JOIN paid USING (key_value))
SELECT business_date, payment_method, count(*) AS payments, count(hours) AS settled, avg(hours) AS avg_hours,
       {_nearest_rank("hours", 0.5)} AS p50_hours
FROM h GROUP BY business_date, payment_method"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "enrich_orders": ENRICH_ORDERS_SQL,
        "order_lifecycle_status": ORDER_LIFECYCLE_STATUS_SQL,
        "order_funnel_daily": ORDER_FUNNEL_DAILY_SQL,
        "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
        "sales_by_category": SALES_BY_CATEGORY_SQL,
        "sales_by_city": SALES_BY_CITY_SQL,
        "sales_by_product": SALES_BY_PRODUCT_SQL,
        "sales_by_day_and_category": SALES_BY_DAY_AND_CATEGORY_SQL,
        "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
        "daily_active_customers": DAILY_ACTIVE_CUSTOMERS_SQL,
        "discount_depth_by_category": DISCOUNT_DEPTH_BY_CATEGORY_SQL,
        "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
        "top_customers_by_gmv": TOP_CUSTOMERS_BY_GMV_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "rfm_segments": RFM_SEGMENTS_SQL,
        "gmv_anomaly_flags": GMV_ANOMALY_FLAGS_SQL,
        "payment_method_mix": PAYMENT_METHOD_MIX_SQL,
        "route_matrix": ROUTE_MATRIX_SQL,
        "pending_payment_aging": PENDING_PAYMENT_AGING_SQL,
        "sales_by_time_window": SALES_BY_TIME_WINDOW_SQL,
        "verify_row_hashes": VERIFY_ROW_HASHES_SQL,
        "check_order_quality": CHECK_ORDER_QUALITY_SQL,
        "column_profile": COLUMN_PROFILE_SQL,
        "partition_load": PARTITION_LOAD_SQL,
        "change_volume_hourly": CHANGE_VOLUME_HOURLY_SQL,
        "ingestion_lag_stats": INGESTION_LAG_STATS_SQL,
        "duplicate_messages": DUPLICATE_MESSAGES_SQL,
        "reject_summary": REJECT_SUMMARY_SQL,
        "gmv_by_business_day": GMV_BY_BUSINESS_DAY_SQL,
        "hot_keys_top_k": HOT_KEYS_TOP_K_SQL,
        "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
        "delete_audit": DELETE_AUDIT_SQL,
        "courier_performance": COURIER_PERFORMANCE_SQL,
        "payment_settlement_times": PAYMENT_SETTLEMENT_TIMES_SQL,
        "backdated_orders": BACKDATED_ORDERS_SQL,
        "running_gmv": GMV_BY_BUSINESS_DAY_SQL,
    }
