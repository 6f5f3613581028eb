"""The nine marketplace reports (and the tuned radius search) over loaded tables.

Each takes a mapping of stored table name to DataFrame (``Warehouse``) plus
parameters with the defaults the business uses, and returns a DataFrame in the
report's order.  Sorts spell out NULL placement and break ties by the first
column so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import elapsed_days, elapsed_micros, exact_mean_2dp, haversine_km
from marketlake.operators.geo import bounding_box
from marketlake.plans.time_layout import orders_in_period

Tables = Mapping[str, DataFrame]

DELIVERED = "delivered"
MICROS_PER_DAY = 86_400_000_000


def seller_revenue(t: Tables) -> DataFrame:
    """Total item price per seller over all orders, highest first (NULL first)."""
    return (
        t["order_items"].groupBy("seller_id")
        .agg(F.sum("price").cast("decimal(38,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("seller_id").asc_nulls_first())
    )


def top_customers_by_spend(t: Tables, start: str = "2017-01-01 00:00:00", end: str = "2018-01-01 00:00:00", k: int = 10) -> DataFrame:
    """The ``k`` persons who spent most (price + freight) on delivered orders bought in [start, end)."""
    orders = orders_in_period(t["orders_by_time"], start, end).filter(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
    items = t["order_items"].select("order_id", (F.col("price") + F.col("freight_value")).alias("_line"))
    customers = t["customers"].select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    joined = orders.join(customers, "customer_id").join(items, "order_id")
    return (
        joined.groupBy("customer_unique_id", "customer_city", "customer_state")
        .agg(F.count_distinct("order_id").alias("order_count"), F.sum("_line").cast("decimal(38,2)").alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_first(), F.col("customer_unique_id").asc_nulls_first(),
                 F.col("customer_city").asc_nulls_first(), F.col("customer_state").asc_nulls_first())
        .limit(k)
    )


def seller_review_pairs(t: Tables) -> DataFrame:
    """Per seller and order: item rows and the order's review score sum and count.

    Items and reviews meet on order_id, a key unique on neither side.  Both
    sides are aggregated to one row per (seller, order) and per order first,
    so the join emits one row per seller-order instead of every item-review pair.
    """
    items = t["order_items"].groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("_items"))
    reviews = t["reviews"].groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_scored"), F.count(F.lit(1)).alias("_reviews")
    )
    return items.join(reviews, "order_id")


def seller_ratings(t: Tables) -> DataFrame:
    """Review count and exact mean score per seller, each review weighted by the seller's items in its order."""
    pairs = seller_review_pairs(t).groupBy("seller_id").agg(
        F.sum(F.col("_items") * F.col("_scored")).alias("review_count"),
        F.sum(F.col("_items") * F.col("_score_sum")).alias("_weighted"),
    )
    sellers = t["sellers"].select("seller_id", "seller_city", "seller_state")
    return (
        sellers.join(pairs, "seller_id")
        .select(
            "seller_id", "seller_city", "seller_state",
            F.col("review_count").cast("bigint").alias("review_count"),
            exact_mean_2dp("_weighted", "review_count").alias("avg_score"),
        )
        .orderBy(F.col("avg_score").desc_nulls_first(), F.col("seller_id").asc_nulls_first())
    )


def orders_with_payments(t: Tables, start: str = "2018-01-01 00:00:00", end: str = "2018-01-31 23:59:59") -> DataFrame:
    """Orders bought in the closed period [start, end] with buyer and total paid; unpaid kept (NULL)."""
    orders = orders_in_period(t["orders_by_time"], start, end, closed=True).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp")
    customers = t["customers"].select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    # only payments of the period's orders are added up
    paid = t["payments"].join(orders, "order_id", "left_semi").groupBy("order_id").agg(F.sum("payment_value").alias("total_paid"))
    return (
        orders.join(customers, "customer_id")
        .join(paid, "order_id", "left")
        .select("order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_city",
                "customer_state", F.col("total_paid").cast("bigint"))
        .orderBy(F.col("order_purchase_timestamp").asc_nulls_last(), F.col("order_id").asc_nulls_first())
    )


def top_products(t: Tables, start: str = "2017-06-01 00:00:00", end: str = "2017-07-01 00:00:00", k: int = 5) -> DataFrame:
    """The ``k`` products with most item rows in orders bought in [start, end)."""
    orders = orders_in_period(t["orders_by_time"], start, end).select("order_id")
    counted = t["order_items"].join(orders, "order_id", "left_semi").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units_sold"))
    products = t["products"].select("product_id", "product_category_name")
    return (
        counted.join(products, "product_id")
        .select("product_id", "product_category_name", "units_sold")
        .orderBy(F.col("units_sold").desc(), F.col("product_id").asc_nulls_first())
        .limit(k)
    )


def late_deliveries(t: Tables, start: str = "2017-01-01 00:00:00", end: str = "2018-01-01 00:00:00", k: int = 10) -> DataFrame:
    """The ``k`` delivered orders of [start, end) that arrived furthest after their estimate."""
    o = orders_in_period(t["orders_by_time"], start, end).filter(
        (F.col("order_status") == DELIVERED)
        & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    )
    return (
        o.select(
            "order_id",
            F.col("order_purchase_timestamp").alias("purchased_at"),
            F.col("order_estimated_delivery_date").alias("estimated_at"),
            F.col("order_delivered_customer_date").alias("delivered_at"),
            elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("days_late"),
        )
        .orderBy(F.col("days_late").desc(), F.col("order_id").asc_nulls_first())
        .limit(k)
    )


def top_customers_by_payment(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` persons with the largest total payments over all orders."""
    paid = t["payments"].groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    orders = t["orders"].select("order_id", "customer_id")
    customers = t["customers"].select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return (
        orders.join(customers, "customer_id").join(paid, "order_id")
        .groupBy("customer_unique_id", "customer_city", "customer_state")
        .agg(F.count_distinct("order_id").alias("order_count"), F.sum("_paid").cast("decimal(38,2)").alias("total_paid"))
        .orderBy(F.col("total_paid").desc_nulls_first(), F.col("customer_unique_id").asc_nulls_first(),
                 F.col("customer_city").asc_nulls_first(), F.col("customer_state").asc_nulls_first())
        .limit(k)
    )


def delivery_time_by_state(t: Tables) -> DataFrame:
    """Delivered orders and exact mean days from carrier hand-off to customer, per customer state."""
    o = t["orders"].filter(
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_carrier_date").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select("customer_id", elapsed_micros("order_delivered_carrier_date", "order_delivered_customer_date").alias("_us"))
    customers = t["customers"].select("customer_id", "customer_state")
    agg = o.join(customers, "customer_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("_us").alias("_us"))
    return (
        agg.select(
            "customer_state", "delivered_orders",
            exact_mean_2dp(F.col("_us"), F.col("delivered_orders").cast("decimal(38,0)") * MICROS_PER_DAY).alias("avg_delivery_days"),
        )
        .orderBy(F.col("avg_delivery_days").desc_nulls_first(), F.col("customer_state").asc_nulls_first())
    )


def seller_centroids(t: Tables) -> DataFrame:
    """Each seller placed at the centroid of its prefix; sellers without samples drop out."""
    cents = t["prefix_centroids"]
    return t["sellers"].select("seller_id", "seller_zip_code_prefix").join(
        cents, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).select("seller_id", "lat", "lng")


def sellers_within_radius(t: Tables, lat: float = -23.545802, lng: float = -46.639180, km: float = 50.0,
                          box: float | None = None) -> DataFrame:
    """Sellers whose centroid lies within ``km`` of the point, nearest first.

    ``box`` first keeps centroids within ±box degrees on both axes, as the tuned
    search does; it may lose sellers when the radius exceeds the box.
    """
    located = seller_centroids(t)
    if box is not None:
        located = bounding_box(located, "lat", "lng", lat, lng, box)
    dist = located.withColumn("_d", haversine_km("lat", "lng", lat, lng)).filter(F.col("_d") <= km)
    return (
        dist.select("seller_id", F.round("_d", 2).alias("distance_km"))
        .orderBy(F.col("distance_km").asc_nulls_last(), F.col("seller_id").asc_nulls_first())
    )


def sellers_within_radius_boxed(t: Tables, lat: float = -23.545802, lng: float = -46.639180, km: float = 50.0,
                                box: float = 0.5) -> DataFrame:
    """The tuned radius search: centroids must first fall inside a ±box-degree square."""
    return sellers_within_radius(t, lat, lng, km, box=box)
