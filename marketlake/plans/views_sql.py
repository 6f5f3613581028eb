"""Reference SQL (DuckDB dialect) for loads, cleaning, integrity and analytic views.

Each constant is a full statement over the raw extracts registered as views
under their raw names; the loaded tables come from ``LOADED_TABLES_CTE``.
Tests compare the Spark jobs with these statements.
"""

from marketlake.plans.loaded_tables_sql import LOADED_TABLES_CTE as _CTE
from marketlake.plans.loaded_tables_sql import _pad, _tok

_MONTH = "date_trunc('month', {c})::DATE"
_DAYS = "(epoch_us({b} - {a}) / 86400000000.0)"
_MEAN2 = "(sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) / 100)::DECIMAL(10,2)"
_HAV = ("2 * 6371 * asin(sqrt(least(1, greatest(0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)))))")
_CENTROIDS = """,
centroids AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
         count(*) AS samples
  FROM clean_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1)
"""

LOAD_CATEGORIES = _CTE + "SELECT * FROM clean_categories"
LOAD_SELLERS = _CTE + "SELECT * FROM clean_sellers"
LOAD_CUSTOMERS = _CTE + "SELECT * FROM clean_customers"
LOAD_GEOLOCATION = _CTE + "SELECT * FROM clean_geolocation"
LOAD_PRODUCTS = _CTE + "SELECT * FROM clean_products"
LOAD_ORDERS = _CTE + "SELECT * FROM clean_orders"
LOAD_ORDER_ITEMS = _CTE + "SELECT * FROM clean_order_items"
LOAD_PAYMENTS = _CTE + "SELECT * FROM clean_payments"
LOAD_REVIEWS = _CTE + "SELECT * FROM clean_reviews"

NULL_NORMALIZE = f"""
SELECT {_tok('review_id')} AS review_id, {_tok('order_id')} AS order_id, review_score,
       {_tok('review_comment_title')} AS review_comment_title, {_tok('review_comment_message')} AS review_comment_message,
       review_creation_date, review_answer_timestamp
FROM reviews
"""

ZIP_PAD_NORMALIZE = f"""
WITH p AS (
  SELECT seller_zip_code_prefix AS raw_prefix FROM sellers UNION ALL
  SELECT customer_zip_code_prefix FROM customers UNION ALL
  SELECT geolocation_zip_code_prefix FROM geolocation),
c AS (SELECT raw_prefix, count(*) AS uses FROM p WHERE raw_prefix IS NOT NULL GROUP BY 1)
SELECT raw_prefix, {_pad('raw_prefix')} AS padded, regexp_full_match({_pad('raw_prefix')}, '[0-9]{{5}}') AS valid, uses FROM c
"""

_MEASURES = ("product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
             "product_length_cm", "product_height_cm", "product_width_cm")

PRODUCT_MEASURE_FILL = "SELECT product_id, " + ", ".join(
    f"(CASE WHEN {m} IS NULL OR isnan({m}) THEN 0 ELSE TRY_CAST(trunc({m}) AS INTEGER) END) AS {m}" for m in _MEASURES
) + " FROM products"

_PK = (("categories", ("product_category_name",)), ("sellers", ("seller_id",)), ("customers", ("customer_id",)),
       ("products", ("product_id",)), ("purchases", ("order_id",)), ("order_items", ("order_id", "order_item_id")),
       ("payments", ("order_id", "payment_sequential")), ("reviews", ("review_id",)))


def _pk_part(raw: str, key) -> str:
    name = "orders" if raw == "purchases" else raw
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return (f"SELECT '{name}' AS table_name, {text} AS key_value, count(*)::BIGINT AS rows FROM {raw} "
            f"GROUP BY {', '.join(key)} HAVING count(*) > 1 OR bool_or({nulls})")


CHECK_PRIMARY_KEY = "\nUNION ALL\n".join(_pk_part(r, k) for r, k in _PK)

CHECK_UNIQUE = f"""
SELECT customer_unique_id, count(*)::BIGINT AS records, count(DISTINCT {_pad('customer_zip_code_prefix')})::BIGINT AS distinct_prefixes
FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

_FK = (("orders", "customer_id", "customers", "customer_id"), ("order_items", "order_id", "orders", "order_id"),
       ("order_items", "product_id", "products", "product_id"), ("order_items", "seller_id", "sellers", "seller_id"),
       ("payments", "order_id", "orders", "order_id"), ("reviews", "order_id", "orders", "order_id"),
       ("products", "product_category_name", "categories", "product_category_name"))

CHECK_FOREIGN_KEYS = _CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS missing_value, count(*)::BIGINT AS rows "
    f"FROM clean_{c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM clean_{p}) GROUP BY {col}"
    for c, col, p, pc in _FK)

_NN = tuple(("products", m) for m in _MEASURES) + (("order_items", "price"), ("order_items", "freight_value"),
                                                   ("payments", "payment_installments"), ("payments", "payment_value"))

CHECK_NON_NEGATIVE = _CTE + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0)::BIGINT AS violations FROM clean_{t}"
    for t, c in _NN)

CHECK_RANGE = _CTE + """
SELECT review_id, order_id, review_score FROM clean_reviews WHERE review_score < 1 OR review_score > 5
"""

ORPHAN_BREAKDOWN = _CTE + f"""
SELECT 'products' AS child_table, 'category' AS missing, count(*)::BIGINT AS rows FROM products
WHERE {_tok('product_category_name')} IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM clean_categories)
HAVING count(*) > 0
UNION ALL
SELECT 'orders', 'customer', count(*) FROM ord0
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM clean_customer_records) HAVING count(*) > 0
UNION ALL
SELECT 'order_items', m, count(*) FROM (
  SELECT concat_ws('+',
           CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'order' END,
           CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM clean_products) THEN 'product' END,
           CASE WHEN seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM clean_sellers) THEN 'seller' END) AS m
  FROM order_items) WHERE m <> '' GROUP BY m
UNION ALL
SELECT 'payments', 'order', count(*) FROM pay0
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_orders) HAVING count(*) > 0
UNION ALL
SELECT 'reviews', 'order', count(*) FROM rev0
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_orders) HAVING count(*) > 0
"""

CUSTOMER_DANGLING_ORDERS = _CTE + """
SELECT o.order_id, o.customer_id, r.customer_unique_id, k.customer_id AS kept_customer_id
FROM clean_orders o
LEFT JOIN clean_customer_records r ON o.customer_id = r.customer_id
LEFT JOIN clean_customers k ON r.customer_unique_id = k.customer_unique_id
WHERE o.customer_id NOT IN (SELECT customer_id FROM clean_customers)
"""

PREFIX_CENTROIDS = _CTE + _CENTROIDS + "SELECT zip_code_prefix, lat, lng, samples::BIGINT AS samples FROM centroids"

ORDER_DELIVERY_DURATIONS = _CTE + f"""
SELECT order_id,
  {_DAYS.format(a='order_purchase_timestamp', b='order_approved_at')} AS approval_days,
  {_DAYS.format(a='order_approved_at', b='order_delivered_carrier_date')} AS carrier_days,
  {_DAYS.format(a='order_delivered_carrier_date', b='order_delivered_customer_date')} AS transit_days,
  {_DAYS.format(a='order_purchase_timestamp', b='order_delivered_customer_date')} AS total_days,
  {_DAYS.format(a='order_delivered_customer_date', b='order_estimated_delivery_date')} AS slack_days
FROM clean_orders
"""

ORDER_VALUE_TOTALS = _CTE + """
SELECT order_id, count(*)::BIGINT AS items, sum(price)::DECIMAL(38,2) AS price_total,
       sum(freight_value)::DECIMAL(38,2) AS freight_total, sum(price + freight_value)::DECIMAL(38,2) AS order_total
FROM clean_order_items GROUP BY order_id
"""

PAYMENT_RECONCILIATION = """
WITH i AS (
  SELECT order_id, coalesce(sum(CASE WHEN isnan(price) THEN NULL ELSE TRY_CAST(price AS DECIMAL(38,2)) END
                     + CASE WHEN isnan(freight_value) THEN NULL ELSE TRY_CAST(freight_value AS DECIMAL(38,2)) END), 0) AS billed
  FROM order_items GROUP BY order_id),
p AS (
  SELECT order_id, sum(CASE WHEN isnan(payment_value) THEN NULL ELSE TRY_CAST(payment_value AS DECIMAL(38,2)) END) AS paid
  FROM payments GROUP BY order_id),
ids AS (SELECT order_id FROM purchases UNION SELECT order_id FROM order_items UNION SELECT order_id FROM payments)
SELECT ids.order_id, ids.order_id IN (SELECT order_id FROM purchases) AS in_orders,
       i.billed::DECIMAL(38,2) AS billed, p.paid::DECIMAL(38,2) AS paid, (p.paid - i.billed)::DECIMAL(38,2) AS difference
FROM ids LEFT JOIN i ON ids.order_id = i.order_id LEFT JOIN p ON ids.order_id = p.order_id
"""

UNPAID_ORDERS = _CTE + """
SELECT order_id, order_status, order_purchase_timestamp FROM clean_orders
WHERE order_id NOT IN (SELECT order_id FROM clean_payments)
"""

REVIEW_ITEM_FANOUT = _CTE + """
SELECT i.seller_id, count(DISTINCT r.review_id)::BIGINT AS distinct_reviews, count(*)::BIGINT AS review_item_pairs
FROM clean_order_items i JOIN clean_reviews r ON i.order_id = r.order_id GROUP BY i.seller_id
"""

SELLER_MONTHLY_REVENUE = _CTE + f"""
SELECT i.seller_id, {_MONTH.format(c='o.order_purchase_timestamp')} AS month, count(*)::BIGINT AS items,
       count(DISTINCT i.order_id)::BIGINT AS orders, sum(i.price)::DECIMAL(38,2) AS revenue,
       sum(i.freight_value)::DECIMAL(38,2) AS freight
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_REVENUE_TRANSLATED = _CTE + """
SELECT p.product_category_name, c.product_category_name_english AS english_name, count(*)::BIGINT AS items,
       count(DISTINCT i.order_id)::BIGINT AS orders, sum(i.price)::DECIMAL(38,2) AS revenue
FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
LEFT JOIN clean_categories c ON p.product_category_name = c.product_category_name
GROUP BY 1, 2
"""

PAYMENT_TYPE_MIX = _CTE + f"""
SELECT payment_type, count(*)::BIGINT AS payments, count(DISTINCT order_id)::BIGINT AS orders,
       sum(payment_value)::BIGINT AS total_value,
       {_MEAN2.format(s='sum(payment_installments)::HUGEINT', n='count(payment_installments)::HUGEINT')} AS avg_installments
FROM clean_payments GROUP BY payment_type
"""

REVIEW_SCORE_DISTRIBUTION = _CTE + f"""
SELECT {_MONTH.format(c='review_creation_date')} AS review_month, review_score, count(*)::BIGINT AS reviews
FROM clean_reviews GROUP BY 1, 2
"""

ORDER_STATUS_BY_MONTH = _CTE + f"""
SELECT {_MONTH.format(c='order_purchase_timestamp')} AS month, order_status, count(*)::BIGINT AS orders
FROM clean_orders GROUP BY 1, 2
"""

ITEM_SHIPPING_DISTANCE = _CTE + _CENTROIDS + f"""
SELECT i.order_id, i.order_item_id, i.seller_id, c.customer_unique_id,
       {_HAV.format(lat1='sc.lat', lng1='sc.lng', lat2='cc.lat', lng2='cc.lng')} AS distance_km, i.freight_value
FROM clean_order_items i
JOIN clean_orders o ON i.order_id = o.order_id
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN centroids cc ON c.customer_zip_code_prefix = cc.zip_code_prefix
JOIN clean_sellers s ON i.seller_id = s.seller_id
JOIN centroids sc ON s.seller_zip_code_prefix = sc.zip_code_prefix
"""

SELLER_SCORECARD = _CTE + f""",
sales AS (
  SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, sum(price) AS revenue
  FROM clean_order_items GROUP BY 1),
ratings AS (
  SELECT i.seller_id, count(r.review_score) AS review_count, sum(r.review_score) AS score_sum
  FROM clean_order_items i JOIN clean_reviews r ON i.order_id = r.order_id GROUP BY 1),
punctual AS (
  SELECT seller_id,
    count(DISTINCT CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                         AND o.order_estimated_delivery_date IS NOT NULL THEN o.order_id END) AS delivered_orders,
    count(DISTINCT CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date > o.order_estimated_delivery_date
                        THEN o.order_id END) AS late_orders
  FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id GROUP BY 1)
SELECT s.seller_id, coalesce(sa.items, 0)::BIGINT AS items, coalesce(sa.orders, 0)::BIGINT AS orders,
       sa.revenue::DECIMAL(38,2) AS revenue, coalesce(ra.review_count, 0)::BIGINT AS review_count,
       {_MEAN2.format(s='ra.score_sum::HUGEINT', n='ra.review_count::HUGEINT')} AS avg_score,
       coalesce(pu.delivered_orders, 0)::BIGINT AS delivered_orders, coalesce(pu.late_orders, 0)::BIGINT AS late_orders,
       CASE WHEN pu.delivered_orders > 0 THEN pu.late_orders / pu.delivered_orders END::DOUBLE AS late_share
FROM clean_sellers s LEFT JOIN sales sa ON s.seller_id = sa.seller_id
LEFT JOIN ratings ra ON s.seller_id = ra.seller_id LEFT JOIN punctual pu ON s.seller_id = pu.seller_id
"""

STATE_FLOW_MATRIX = _CTE + """
SELECT s.seller_state, c.customer_state, count(*)::BIGINT AS items, sum(i.price)::DECIMAL(38,2) AS revenue,
       sum(i.freight_value)::DECIMAL(38,2) AS freight
FROM clean_order_items i JOIN clean_sellers s ON i.seller_id = s.seller_id
JOIN clean_orders o ON i.order_id = o.order_id JOIN clean_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""

CUSTOMER_REPEAT_PURCHASE = _CTE + f"""
SELECT r.customer_unique_id, count(*)::BIGINT AS orders, min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase,
       {_DAYS.format(a='min(o.order_purchase_timestamp)', b='max(o.order_purchase_timestamp)')} AS span_days
FROM clean_orders o JOIN clean_customer_records r ON o.customer_id = r.customer_id
GROUP BY 1
"""

COHORT_RETENTION = _CTE + """,
bought AS (
  SELECT r.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp)::DATE AS month
  FROM clean_orders o JOIN clean_customer_records r ON o.customer_id = r.customer_id
  WHERE r.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
cohorts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, datediff('month', c.cohort_month, b.month)::INT AS months_since, s.cohort_size::BIGINT AS cohort_size,
       count(DISTINCT b.person)::BIGINT AS buyers, count(*)::BIGINT AS orders
FROM bought b JOIN cohorts c ON b.person = c.person JOIN sizes s ON c.cohort_month = s.cohort_month
GROUP BY ALL
"""

FREIGHT_SHARE_BY_STATE = _CTE + """
SELECT c.customer_state, count(*)::BIGINT AS items, sum(i.price)::DECIMAL(38,2) AS price_total,
       sum(i.freight_value)::DECIMAL(38,2) AS freight_total,
       CASE WHEN sum(i.price) + sum(i.freight_value) <> 0
            THEN sum(i.freight_value)::DOUBLE / (sum(i.price) + sum(i.freight_value))::DOUBLE END AS freight_share
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
JOIN clean_customers c ON o.customer_id = c.customer_id
WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
GROUP BY 1
"""

GEOLOCATION_OUTLIERS = _CTE + _CENTROIDS + f"""
SELECT * FROM (
  SELECT g.geolocation_zip_code_prefix AS zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
         {_HAV.format(lat1='g.geolocation_lat', lng1='g.geolocation_lng', lat2='c.lat', lng2='c.lng')} AS distance_km
  FROM clean_geolocation g JOIN centroids c ON g.geolocation_zip_code_prefix = c.zip_code_prefix
  WHERE g.geolocation_lat IS NOT NULL AND g.geolocation_lng IS NOT NULL)
WHERE distance_km > 100
"""

SELLER_LOCATION_COVERAGE = _CTE + """
SELECT seller_id, seller_zip_code_prefix FROM clean_sellers s
WHERE NOT EXISTS (SELECT 1 FROM clean_geolocation g WHERE g.geolocation_zip_code_prefix = s.seller_zip_code_prefix)
"""

MONTHLY_KPIS = _CTE + f""",
rev AS (SELECT order_id, sum(price) AS rev FROM clean_order_items GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM clean_payments GROUP BY 1),
sc AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n FROM clean_reviews GROUP BY 1)
SELECT {_MONTH.format(c='o.order_purchase_timestamp')} AS month, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE o.order_status = 'delivered')::BIGINT AS delivered,
       count(DISTINCT r.customer_unique_id)::BIGINT AS buyers, sum(rev.rev)::DECIMAL(38,2) AS revenue,
       sum(paid.paid)::BIGINT AS paid, {_MEAN2.format(s='sum(sc.s)::HUGEINT', n='sum(sc.n)::HUGEINT')} AS avg_score
FROM clean_orders o LEFT JOIN clean_customer_records r ON o.customer_id = r.customer_id
LEFT JOIN rev ON o.order_id = rev.order_id LEFT JOIN paid ON o.order_id = paid.order_id
LEFT JOIN sc ON o.order_id = sc.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

REVIEW_RESPONSE_TIME = _CTE + f"""
SELECT review_score, count(*)::BIGINT AS reviews, count(review_answer_timestamp)::BIGINT AS answered,
       {_MEAN2.format(s='sum(epoch_us(review_answer_timestamp - review_creation_date))::HUGEINT',
                      n='(count(epoch_us(review_answer_timestamp - review_creation_date)) * 86400000000)::HUGEINT')}
         AS avg_response_days
FROM clean_reviews GROUP BY 1
"""

TOP_PRODUCTS_BY_MONTH = _CTE + f"""
SELECT month, rank::INTEGER AS rank, product_id, product_category_name, units_sold FROM (
  SELECT {_MONTH.format(c='o.order_purchase_timestamp')} AS month, p.product_id, p.product_category_name,
         count(*)::BIGINT AS units_sold,
         row_number() OVER (PARTITION BY {_MONTH.format(c='o.order_purchase_timestamp')}
                            ORDER BY count(*) DESC, p.product_id) AS rank
  FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
  JOIN clean_orders o ON i.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2, 3)
WHERE rank <= 5
"""

TOP_SELLERS_BY_STATE = _CTE + """
SELECT seller_state, rank::INTEGER AS rank, seller_id, revenue FROM (
  SELECT s.seller_state, r.seller_id, r.revenue,
         row_number() OVER (PARTITION BY s.seller_state ORDER BY r.revenue DESC NULLS FIRST, r.seller_id) AS rank
  FROM (SELECT seller_id, sum(price)::DECIMAL(38,2) AS revenue FROM clean_order_items GROUP BY 1) r
  JOIN clean_sellers s ON r.seller_id = s.seller_id)
WHERE rank <= 10
"""

ORDER_ITEM_FACTS = _CTE + """
SELECT i.order_id, i.order_item_id, i.price, i.freight_value, o.order_status, o.order_purchase_timestamp,
       r.customer_unique_id, r.customer_state, i.seller_id, s.seller_state, i.product_id, p.product_category_name,
       c.product_category_name_english AS english_name, pa.paid::BIGINT AS order_paid, rv.score::DOUBLE AS order_score
FROM clean_order_items i
LEFT JOIN clean_orders o ON i.order_id = o.order_id
LEFT JOIN clean_customer_records r ON o.customer_id = r.customer_id
LEFT JOIN clean_sellers s ON i.seller_id = s.seller_id
LEFT JOIN clean_products p ON i.product_id = p.product_id
LEFT JOIN clean_categories c ON p.product_category_name = c.product_category_name
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM clean_payments GROUP BY 1) pa ON i.order_id = pa.order_id
LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM clean_reviews GROUP BY 1) rv ON i.order_id = rv.order_id
"""

SELLERS_NEAR_CUSTOMERS = _CTE + _CENTROIDS + f""",
sp AS (
  SELECT s.seller_id, c.lat, c.lng FROM clean_sellers s JOIN centroids c ON s.seller_zip_code_prefix = c.zip_code_prefix
  WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL),
cc AS (
  SELECT k.customer_id, c.lat, c.lng FROM clean_customers k JOIN centroids c ON k.customer_zip_code_prefix = c.zip_code_prefix
  WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL),
d AS (
  SELECT cc.customer_id, sp.seller_id, {_HAV.format(lat1='cc.lat', lng1='cc.lng', lat2='sp.lat', lng2='sp.lng')} AS km
  FROM cc CROSS JOIN sp)
SELECT customer_id, count(*) FILTER (WHERE km <= 50)::BIGINT AS sellers_within,
       arg_min(seller_id, (km, seller_id)) AS nearest_seller_id, min(km) AS nearest_km
FROM d GROUP BY customer_id
"""


def _pk_rule(table: str, key) -> str:
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return (f"SELECT 'pk:{table}.{'+'.join(key)}' AS rule_name, coalesce(sum(c), 0)::BIGINT AS violations FROM "
            f"(SELECT count(*) AS c FROM clean_{table} GROUP BY {', '.join(key)} HAVING count(*) > 1 OR bool_or({nulls}))")


_STORED_PK = tuple(("orders" if r == "purchases" else r, k) for r, k in _PK)

INTEGRITY_REPORT = _CTE + "SELECT rule_name, violations, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    [_pk_rule(t, k) for t, k in _STORED_PK]
    + ["SELECT 'unique:customers.customer_unique_id', coalesce(sum(c), 0)::BIGINT FROM (SELECT count(*) AS c FROM clean_customers "
       "WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING count(*) >= 2)"]
    + [f"SELECT 'fk:{c}.{col}', count(*)::BIGINT FROM clean_{c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM clean_{p})"
       for c, col, p, pc in _FK]
    + [f"SELECT 'non_negative:{t}.{c}', count(*) FILTER (WHERE {c} < 0)::BIGINT FROM clean_{t}" for t, c in _NN]
    + ["SELECT 'range:reviews.review_score', count(*) FILTER (WHERE review_score < 1 OR review_score > 5)::BIGINT FROM clean_reviews"]
) + "\n)"

KEY_INVENTORY = _CTE + """
SELECT 'categories' AS table_name, (SELECT count(DISTINCT product_category_name) FROM cat0)::BIGINT AS offered_keys,
       (SELECT count(DISTINCT product_category_name) FROM clean_categories)::BIGINT AS stored_keys
UNION ALL SELECT 'sellers', (SELECT count(DISTINCT seller_id) FROM sel0), (SELECT count(DISTINCT seller_id) FROM clean_sellers)
UNION ALL SELECT 'customers', (SELECT count(DISTINCT customer_id) FROM cus0), (SELECT count(DISTINCT customer_id) FROM clean_customers)
UNION ALL SELECT 'products', (SELECT count(DISTINCT product_id) FROM prod0), (SELECT count(DISTINCT product_id) FROM clean_products)
UNION ALL SELECT 'orders', (SELECT count(DISTINCT order_id) FROM ord0 WHERE customer_id IN (SELECT customer_id FROM clean_customer_records)),
                 (SELECT count(DISTINCT order_id) FROM clean_orders)
UNION ALL SELECT 'order_items', (SELECT count(DISTINCT (order_id, order_item_id)) FROM item0 WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL),
                 (SELECT count(DISTINCT (order_id, order_item_id)) FROM clean_order_items)
UNION ALL SELECT 'payments', (SELECT count(DISTINCT (order_id, payment_sequential)) FROM pay0
                               WHERE order_id IN (SELECT order_id FROM clean_orders) AND payment_sequential IS NOT NULL),
                 (SELECT count(DISTINCT (order_id, payment_sequential)) FROM clean_payments)
UNION ALL SELECT 'reviews', (SELECT count(DISTINCT review_id) FROM rev1), (SELECT count(DISTINCT review_id) FROM clean_reviews)
"""


def _dtext(v: str) -> str:
    return f"(CASE WHEN isnan({v}) THEN 'nan' WHEN {v} = 0 THEN '0.0' ELSE CAST({v} AS VARCHAR) END)"


def _q_located(table: str, raw: str, prefix: str, city: str, state: str) -> str:
    padded = _pad(_tok(prefix))
    return f"""
SELECT '{table}' AS table_name, '{prefix}' AS column_name, {prefix} AS bad_value FROM {raw}
WHERE {padded} IS NOT NULL AND NOT regexp_full_match({padded}, '[0-9]{{5}}')
UNION ALL SELECT '{table}', '{city}', {city} FROM {raw} WHERE length({city}) > 64
UNION ALL SELECT '{table}', '{state}', {state} FROM {raw} WHERE length({state}) > 2"""


_Q_PARTS = [
    "SELECT 'categories' AS table_name, 'product_category_name' AS column_name, product_category_name AS bad_value "
    "FROM categories WHERE length(product_category_name) > 64",
    "SELECT 'categories', 'product_category_name_english', product_category_name_english FROM categories "
    "WHERE length(product_category_name_english) > 64",
    _q_located("sellers", "sellers", "seller_zip_code_prefix", "seller_city", "seller_state"),
    _q_located("customers", "customers", "customer_zip_code_prefix", "customer_city", "customer_state"),
    _q_located("geolocation", "geolocation", "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"),
] + [
    f"SELECT 'products', '{m}', {_dtext(m)} FROM products WHERE {_tok('product_category_name')} IS NOT NULL "
    f"AND product_category_name IN (SELECT product_category_name FROM clean_categories) "
    f"AND {m} IS NOT NULL AND NOT isnan({m}) AND TRY_CAST(trunc({m}) AS INTEGER) IS NULL"
    for m in _MEASURES
] + [
    "SELECT 'orders', 'order_status', order_status FROM purchases "
    f"WHERE {_tok('customer_id')} IN (SELECT customer_id FROM clean_customer_records) AND length(order_status) > 16",
] + [
    f"SELECT 'order_items', '{c}', {_dtext(c)} FROM order_items WHERE order_id IN (SELECT order_id FROM clean_orders) "
    f"AND product_id IN (SELECT product_id FROM clean_products) AND seller_id IN (SELECT seller_id FROM clean_sellers) "
    f"AND {c} IS NOT NULL AND (isnan({c}) OR TRY_CAST({c} AS DECIMAL(10,2)) IS NULL)"
    for c in ("price", "freight_value")
] + [
    f"SELECT 'payments', 'payment_value', {_dtext('payment_value')} FROM payments "
    f"WHERE {_tok('order_id')} IN (SELECT order_id FROM clean_orders) AND payment_value IS NOT NULL "
    f"AND (isnan(payment_value) OR TRY_CAST(round(payment_value) AS SMALLINT) IS NULL)",
    f"SELECT 'payments', 'payment_type', payment_type FROM payments "
    f"WHERE {_tok('order_id')} IN (SELECT order_id FROM clean_orders) AND length(payment_type) > 16",
] + [
    f"SELECT 'payments', '{c}', CAST({c} AS VARCHAR) FROM payments WHERE {_tok('order_id')} IN (SELECT order_id FROM clean_orders) "
    f"AND TRY_CAST({c} AS SMALLINT) IS NULL AND {c} IS NOT NULL"
    for c in ("payment_installments", "payment_sequential")
] + [
    "SELECT 'reviews', 'review_comment_title', r.review_comment_title FROM rev1 r WHERE (r.review_id IS NULL OR r.seq = r.first_seq) "
    "AND length(r.review_comment_title) > 256",
]

QUARANTINE_SUMMARY = _CTE + "SELECT table_name, column_name, bad_value, count(*)::BIGINT AS rows FROM (\n" + \
    "\nUNION ALL\n".join(_Q_PARTS) + "\n) GROUP BY 1, 2, 3"

LOAD_PAYMENTS_CENTS = _CTE + f"""
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, try_cast(p.raw_value AS DECIMAL(10,2)) AS payment_value
FROM pay0 p WHERE p.order_id IN (SELECT order_id FROM clean_orders) AND coalesce(length(p.payment_type), 0) <= 16
  AND (p.raw_inst IS NULL OR p.payment_installments IS NOT NULL)
  AND (p.raw_value IS NULL OR try_cast(p.raw_value AS DECIMAL(10,2)) IS NOT NULL)
"""

CUSTOMER_VALUE_SCORES = _CTE + """,
spending AS (SELECT order_id, sum(price + freight_value) AS spent FROM clean_order_items GROUP BY order_id),
buyers AS (
  SELECT r.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(*)::BIGINT AS orders,
         coalesce(sum(s.spent), 0)::DECIMAL(38,2) AS spent
  FROM clean_orders o JOIN clean_customer_records r ON o.customer_id = r.customer_id LEFT JOIN spending s ON o.order_id = s.order_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND r.customer_unique_id IS NOT NULL
  GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spending_score
FROM buyers
"""

CUSTOMER_ADDRESS_HISTORY = _CTE + """,
visits AS (
  SELECT r.customer_unique_id AS person, r.customer_zip_code_prefix AS prefix, r.customer_city AS city, r.customer_state AS state,
         o.order_purchase_timestamp AS bought, row_number() OVER (PARTITION BY r.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS n
  FROM clean_orders o JOIN clean_customer_records r ON o.customer_id = r.customer_id
  WHERE r.customer_unique_id IS NOT NULL AND r.customer_zip_code_prefix IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
starts AS (
  SELECT v.*, row_number() OVER (PARTITION BY v.person ORDER BY v.n) AS period,
         lead(v.n) OVER (PARTITION BY v.person ORDER BY v.n) AS next_n, lead(v.bought) OVER (PARTITION BY v.person ORDER BY v.n) AS valid_to
  FROM visits v LEFT JOIN visits p ON p.person = v.person AND p.n = v.n - 1 WHERE p.n IS NULL OR p.prefix <> v.prefix)
SELECT s.person, s.period::INT, s.prefix, s.city, s.state, s.bought, s.valid_to,
       (SELECT count(*) FROM visits v WHERE v.person = s.person AND v.n >= s.n AND (s.next_n IS NULL OR v.n < s.next_n))::BIGINT AS orders
FROM starts s
"""

_CITY = "nullif(strip_accents(lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))), '')"
_STATE = "nullif(upper(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '')"

ADDRESS_FILL = _CTE + f""",
parties AS (
  SELECT 'seller' AS party, seller_id AS party_id, seller_zip_code_prefix AS prefix, {_CITY.format(c='seller_city')} AS city, {_STATE.format(c='seller_state')} AS state
  FROM clean_sellers UNION ALL
  SELECT 'customer', customer_id, customer_zip_code_prefix, {_CITY.format(c='customer_city')}, {_STATE.format(c='customer_state')} FROM clean_customers),
samples AS (
  SELECT geolocation_zip_code_prefix AS prefix, {_CITY.format(c='geolocation_city')} AS city, {_STATE.format(c='geolocation_state')} AS state FROM clean_geolocation),
cities AS (
  SELECT prefix, city FROM samples WHERE city IS NOT NULL GROUP BY prefix, city
  QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, city) = 1),
states AS (
  SELECT prefix, state FROM samples WHERE state IS NOT NULL GROUP BY prefix, state
  QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, state) = 1)
SELECT p.party, p.party_id, coalesce(p.city, c.city), coalesce(p.state, s.state), p.city IS NULL AND c.city IS NOT NULL, p.state IS NULL AND s.state IS NOT NULL
FROM parties p LEFT JOIN cities c ON p.prefix = c.prefix LEFT JOIN states s ON p.prefix = s.prefix
"""
