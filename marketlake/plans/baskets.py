"""What is bought together: frequent sets of products and categories in orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A set is frequent if at least two baskets, and this share of all baskets, hold all of it.
LEAST_BASKETS, LEAST_SHARE = 2, 10_000


def order_baskets(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per order with items, its products and their categories, each once, as ``product:id`` and ``category:name``."""
    items = t["order_items"].select("order_id", "product_id").distinct().join(t["products"].select("product_id", "product_category_name"), "product_id")
    entry = F.explode(F.array(F.concat(F.lit("product:"), "product_id"), F.concat(F.lit("category:"), "product_category_name")))
    return items.select("order_id", entry.alias("entry")).groupBy("order_id").agg(F.collect_set("entry").alias("items"))


def products_bought_together(t: Mapping[str, DataFrame]) -> DataFrame:
    """Rules between entries of baskets: who buys all of ``antecedent`` also buys ``consequent``.

    Every frequent set of two or more entries gives one rule for each of them.  ``orders`` counts the baskets that hold
    the whole set, ``confidence`` is their share of those that hold the antecedent, and ``lift`` is how much higher that is
    than the consequent's share of all baskets.  A product never stands beside its own category, which it implies.
    """
    baskets = order_baskets(t).select("items").persist()
    n = baskets.count()
    least = max(LEAST_BASKETS, -(-n // LEAST_SHARE))
    # half a basket less than the limit, so that rounding can't raise it
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets)
    found = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")).checkpoint()
    baskets.unpersist()

    own = t["products"].select(F.concat(F.lit("product:"), "product_id").alias("entry"), F.concat(F.lit("category:"), "product_category_name").alias("own"))
    larger = found.where("size(items) > 1").select("items", "orders", F.explode("items").alias("entry"))
    implied = larger.join(own, "entry").where("array_contains(items, own)").select("items").distinct()
    rules = larger.join(implied, "items", "left_anti").select(F.array_remove("items", F.col("entry")).alias("rest"), F.col("entry").alias("consequent"), "orders")
    counted = found.select(F.col("items").alias("rest"), F.col("orders").alias("rest_orders"))
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("orders").alias("consequent_orders"))
    joined = rules.join(counted, "rest").join(single, "consequent")
    confidence = F.col("orders") / F.col("rest_orders")
    return joined.select(
        F.array_join("rest", " + ").alias("antecedent"), "consequent", "orders",
        confidence.alias("confidence"), (confidence / (F.col("consequent_orders") / F.lit(n))).alias("lift"),
    )
