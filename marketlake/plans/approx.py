"""Approximate and sampled views: distinct buyers, quantiles, heavy-hitter sellers, stratified samples.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are merged map-side, so each group costs a fixed-size state whatever its size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import elapsed_days, month_start

Tables = Mapping[str, DataFrame]
DELIVERED = "delivered"


def approx_distinct_buyers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Per customer state and purchase month: exact orders and estimated distinct persons."""
    o = t["orders"].filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", month_start("order_purchase_timestamp").alias("month"))
    j = o.join(t["customer_records"].select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    return j.groupBy("customer_state", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def approx_delivery_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per customer state: delivered orders and approximate median and 90th percentile transit days."""
    o = t["orders"].filter(
        (F.col("order_status") == DELIVERED) & F.col("order_delivered_carrier_date").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select("customer_id", elapsed_days("order_delivered_carrier_date", "order_delivered_customer_date").alias("_d"))
    j = o.join(t["customers"].select("customer_id", "customer_state"), "customer_id")
    agg = j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.percentile_approx("_d", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("customer_state", "orders", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def approx_price_quantiles_by_category(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per product category: priced items and approximate median and 95th-percentile price."""
    i = t["order_items"].filter(F.col("price").isNotNull()).select("product_id", "price")
    j = i.join(t["products"].select("product_id", "product_category_name"), "product_id")
    agg = j.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"), F.percentile_approx("price", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("product_category_name", "items", F.col("_q")[0].cast("decimal(10,2)").alias("p50_price"),
                      F.col("_q")[1].cast("decimal(10,2)").alias("p95_price"))


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row via a broadcast hash join (no shuffle)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalar.withColumn("_one", F.lit(1))), "_one").drop("_one")


def approx_top_sellers(t: Tables, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all stored items, with their item counts.

    Counting per seller is a map-side-combined aggregation whose output is one
    row per seller, so the counts are exact at no extra cost; the heavy-hitter
    threshold is then a comparison with the total.
    """
    per_seller = t["order_items"].groupBy("seller_id").agg(F.count(F.lit(1)).alias("items_estimate"))
    total = t["order_items"].agg(F.count(F.lit(1)).alias("_n"))
    return with_scalar(per_seller, total).filter(F.col("items_estimate") >= F.col("_n") * share).select(
        "seller_id", "items_estimate")


def bernoulli_keep(key: F.Column, fraction: float, seed: int) -> F.Column:
    """Keep a row with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the key and seed, never on file order or
    partitioning, so reruns draw the same rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / float(1 << 53)
    return u < fraction


def sample_orders_by_state(t: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of stored orders with a stored customer, stratified by state."""
    o = t["orders"].join(t["customers"].select("customer_id", "customer_state"), "customer_id")
    return o.filter(bernoulli_keep(F.col("order_id"), fraction, seed)).select(
        "order_id", "customer_state", "order_status", "order_purchase_timestamp")
