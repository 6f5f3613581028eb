"""Reference SQL (DuckDB dialect) for the reports, used to test the Spark plans.

Each constant is a full statement: the loaded-table CTEs followed by the report.
"""

from marketlake.plans.loaded_tables_sql import LOADED_TABLES_CTE as _CTE

_MEAN2 = "(sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) / 100)::DECIMAL(10,2)"

SELLER_REVENUE = _CTE + """
SELECT seller_id, sum(price)::DECIMAL(38,2) AS revenue
FROM clean_order_items GROUP BY seller_id
ORDER BY revenue DESC NULLS FIRST, seller_id
"""

TOP_CUSTOMERS_BY_SPEND = _CTE + """
SELECT c.customer_unique_id, c.customer_city, c.customer_state,
       count(DISTINCT o.order_id) AS order_count, sum(i.price + i.freight_value)::DECIMAL(38,2) AS total_spent
FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id
JOIN clean_order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
  AND o.order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
  AND o.order_purchase_timestamp < TIMESTAMP '2018-01-01 00:00:00'
GROUP BY 1, 2, 3
ORDER BY total_spent DESC NULLS FIRST, customer_unique_id, customer_city NULLS FIRST, customer_state NULLS FIRST
LIMIT 10
"""

SELLER_RATINGS = _CTE + """
SELECT s.seller_id, s.seller_city, s.seller_state, count(r.review_score) AS review_count,
       """ + _MEAN2.format(s="sum(r.review_score)::HUGEINT", n="count(r.review_score)::HUGEINT") + """ AS avg_score
FROM clean_sellers s JOIN clean_order_items i ON s.seller_id = i.seller_id
JOIN clean_reviews r ON i.order_id = r.order_id
GROUP BY 1, 2, 3
ORDER BY avg_score DESC NULLS FIRST, seller_id
"""

ORDERS_WITH_PAYMENTS = _CTE + """
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, c.customer_unique_id, c.customer_city, c.customer_state,
       sum(p.payment_value)::BIGINT AS total_paid
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
LEFT JOIN clean_payments p ON o.order_id = p.order_id
WHERE o.order_purchase_timestamp BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-01-31 23:59:59'
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY order_purchase_timestamp, order_id
"""

TOP_PRODUCTS = _CTE + """
SELECT p.product_id, p.product_category_name, count(*) AS units_sold
FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
JOIN clean_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp >= TIMESTAMP '2017-06-01 00:00:00'
  AND o.order_purchase_timestamp < TIMESTAMP '2017-07-01 00:00:00'
GROUP BY 1, 2
ORDER BY units_sold DESC, product_id
LIMIT 5
"""

LATE_DELIVERIES = _CTE + """
SELECT order_id, order_purchase_timestamp AS purchased_at, order_estimated_delivery_date AS estimated_at,
       order_delivered_customer_date AS delivered_at,
       epoch_us(order_delivered_customer_date - order_estimated_delivery_date) / 86400000000.0 AS days_late
FROM clean_orders
WHERE order_status = 'delivered'
  AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
  AND order_purchase_timestamp < TIMESTAMP '2018-01-01 00:00:00'
  AND order_delivered_customer_date > order_estimated_delivery_date
ORDER BY days_late DESC, order_id
LIMIT 10
"""

TOP_CUSTOMERS_BY_PAYMENT = _CTE + """
SELECT c.customer_unique_id, c.customer_city, c.customer_state, count(DISTINCT o.order_id) AS order_count,
       sum(p.payment_value)::DECIMAL(38,2) AS total_paid
FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id
JOIN clean_payments p ON o.order_id = p.order_id
GROUP BY 1, 2, 3
ORDER BY total_paid DESC NULLS FIRST, customer_unique_id, customer_city NULLS FIRST, customer_state NULLS FIRST
LIMIT 10
"""

DELIVERY_TIME_BY_STATE = _CTE + """
SELECT customer_state, count(*) AS delivered_orders,
       """ + _MEAN2.format(s="sum(epoch_us(o.order_delivered_customer_date - o.order_delivered_carrier_date))::HUGEINT",
                            n="(count(*) * 86400000000)::HUGEINT") + """ AS avg_delivery_days
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_carrier_date IS NOT NULL
  AND o.order_delivered_customer_date IS NOT NULL
GROUP BY customer_state
ORDER BY avg_delivery_days DESC NULLS FIRST, customer_state NULLS FIRST
"""

_RADIUS = _CTE + """,
centroids AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM clean_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
located AS (
  SELECT s.seller_id, c.lat, c.lng FROM clean_sellers s JOIN centroids c ON s.seller_zip_code_prefix = c.zip {box}),
dist AS (
  SELECT seller_id, 2 * 6371 * asin(sqrt(least(1, greatest(0,
      pow(sin(radians(lat - (-23.545802)) / 2), 2)
      + cos(radians(-23.545802)) * cos(radians(lat)) * pow(sin(radians(lng - (-46.639180)) / 2), 2))))) AS d
  FROM located)
SELECT seller_id, round(d, 2) AS distance_km FROM dist WHERE d <= 50
ORDER BY distance_km, seller_id
"""

SELLERS_WITHIN_RADIUS = _RADIUS.replace("{box}", "")
SELLERS_WITHIN_RADIUS_BOXED = _RADIUS.replace("{box}", 
    "WHERE c.lat BETWEEN -23.545802 - 0.5 AND -23.545802 + 0.5 AND c.lng BETWEEN -46.639180 - 0.5 AND -46.639180 + 0.5")
