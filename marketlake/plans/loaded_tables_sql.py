"""Reference SQL (DuckDB dialect) for the loaded tables, used to test the Spark load plans.

``LOADED_TABLES_CTE`` is a WITH-clause over the raw extracts, registered as
views under their raw names, that defines ``clean_<table>`` for the nine
stored tables plus ``clean_customer_records`` (valid customer records).  File
order is the scan order of each extract.
"""

from marketlake.model import MISSING_TOKENS


def _tok(col: str) -> str:
    quoted = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"(CASE WHEN {col} IN ({quoted}) THEN NULL ELSE {col} END)"


def _pad(col: str) -> str:
    return f"(CASE WHEN length({col}) < 5 THEN lpad({col}, 5, '0') ELSE {col} END)"


def _ok_prefix(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '[0-9]{{5}}'))"


def _len_ok(col: str, n: int) -> str:
    return f"coalesce(length({col}), 0) <= {n}"


def _measure(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN 0 ELSE TRY_CAST(trunc({col}) AS INTEGER) END)"


_MEASURES = ("product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
             "product_length_cm", "product_height_cm", "product_width_cm")

LOADED_TABLES_CTE = f"""
WITH
cat0 AS (
  SELECT {_tok('product_category_name')} AS product_category_name,
         {_tok('product_category_name_english')} AS product_category_name_english
  FROM categories),
clean_categories AS (
  SELECT * FROM cat0 WHERE {_len_ok('product_category_name', 64)} AND {_len_ok('product_category_name_english', 64)}),
sel0 AS (
  SELECT {_tok('seller_id')} AS seller_id, {_pad(_tok('seller_zip_code_prefix'))} AS seller_zip_code_prefix,
         {_tok('seller_city')} AS seller_city, {_tok('seller_state')} AS seller_state
  FROM sellers),
clean_sellers AS (
  SELECT * FROM sel0 WHERE {_ok_prefix('seller_zip_code_prefix')} AND {_len_ok('seller_city', 64)} AND {_len_ok('seller_state', 2)}),
cus0 AS (
  SELECT {_tok('customer_id')} AS customer_id, {_tok('customer_unique_id')} AS customer_unique_id,
         {_pad(_tok('customer_zip_code_prefix'))} AS customer_zip_code_prefix,
         {_tok('customer_city')} AS customer_city, {_tok('customer_state')} AS customer_state,
         row_number() OVER () AS seq
  FROM customers),
clean_customer_records AS (
  SELECT * FROM cus0 WHERE {_ok_prefix('customer_zip_code_prefix')} AND {_len_ok('customer_city', 64)} AND {_len_ok('customer_state', 2)}),
clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM (SELECT *, min(seq) OVER (PARTITION BY customer_unique_id) AS first_seq FROM clean_customer_records)
  WHERE customer_unique_id IS NULL OR seq = first_seq),
geo0 AS (
  SELECT {_pad(_tok('geolocation_zip_code_prefix'))} AS geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         {_tok('geolocation_city')} AS geolocation_city, {_tok('geolocation_state')} AS geolocation_state
  FROM geolocation),
clean_geolocation AS (
  SELECT * FROM geo0 WHERE {_ok_prefix('geolocation_zip_code_prefix')} AND {_len_ok('geolocation_city', 64)} AND {_len_ok('geolocation_state', 2)}),
prod0 AS (
  SELECT product_id, product_category_name, {', '.join(f"{_measure(m)} AS {m}" for m in _MEASURES)},
         ({' OR '.join(f"({m} IS NOT NULL AND NOT isnan({m}) AND TRY_CAST(trunc({m}) AS INTEGER) IS NULL)" for m in _MEASURES)}) AS bad
  FROM products
  WHERE {_tok('product_category_name')} IS NOT NULL
    AND product_category_name IN (SELECT product_category_name FROM clean_categories)),
clean_products AS (
  SELECT product_id, product_category_name, {', '.join(_MEASURES)} FROM prod0 WHERE NOT bad),
ord0 AS (
  SELECT {_tok('order_id')} AS order_id, {_tok('customer_id')} AS customer_id, {_tok('order_status')} AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM purchases),
clean_orders AS (
  SELECT * FROM ord0
  WHERE customer_id IN (SELECT customer_id FROM clean_customer_records) AND {_len_ok('order_status', 16)}),
item0 AS (
  SELECT order_id, TRY_CAST(order_item_id AS SMALLINT) AS order_item_id, product_id, seller_id, shipping_limit_date,
         price AS raw_price, freight_value AS raw_freight,
         TRY_CAST(price AS DECIMAL(10,2)) AS price, TRY_CAST(freight_value AS DECIMAL(10,2)) AS freight_value
  FROM order_items
  WHERE order_id IN (SELECT order_id FROM clean_orders)
    AND product_id IN (SELECT product_id FROM clean_products)
    AND seller_id IN (SELECT seller_id FROM clean_sellers)),
clean_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM item0
  WHERE (raw_price IS NULL OR price IS NOT NULL) AND (raw_freight IS NULL OR freight_value IS NOT NULL)),
pay0 AS (
  SELECT {_tok('order_id')} AS order_id, TRY_CAST(payment_sequential AS SMALLINT) AS payment_sequential,
         {_tok('payment_type')} AS payment_type,
         payment_installments AS raw_inst, TRY_CAST(payment_installments AS SMALLINT) AS payment_installments,
         payment_value AS raw_value,
         (CASE WHEN isnan(payment_value) THEN NULL ELSE TRY_CAST(round(payment_value) AS SMALLINT) END) AS payment_value
  FROM payments),
clean_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM pay0
  WHERE order_id IN (SELECT order_id FROM clean_orders)
    AND {_len_ok('payment_type', 16)}
    AND (raw_inst IS NULL OR payment_installments IS NOT NULL)
    AND (raw_value IS NULL OR payment_value IS NOT NULL)),
rev0 AS (
  SELECT {_tok('review_id')} AS review_id, {_tok('order_id')} AS order_id, TRY_CAST(review_score AS SMALLINT) AS review_score,
         {_tok('review_comment_title')} AS review_comment_title, {_tok('review_comment_message')} AS review_comment_message,
         review_creation_date, review_answer_timestamp, row_number() OVER () AS seq
  FROM reviews),
rev1 AS (
  SELECT *, min(seq) OVER (PARTITION BY review_id) AS first_seq FROM rev0
  WHERE order_id IN (SELECT order_id FROM clean_orders)),
clean_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
         review_answer_timestamp
  FROM rev1 WHERE (review_id IS NULL OR seq = first_seq) AND {_len_ok('review_comment_title', 256)})
"""
