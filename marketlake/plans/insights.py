"""Analytic views over loaded tables: order, seller, category, payment, review and location figures.

Joins between tables whose key is unique on neither side (items and reviews,
items and payments) are made at order grain: each side is aggregated per
order (or per seller and order) before joining, so no item-review pairs are
materialised and a seller holding a large share of items is combined on the
map side first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import elapsed_days, elapsed_micros, exact_mean_2dp, haversine_km, month_start
from marketlake.functions.text import canonical_city
from marketlake.operators.ranking import count_smaller, top_k_per_group

Tables = Mapping[str, DataFrame]
DELIVERED = "delivered"
MICROS_PER_DAY = 86_400_000_000


def order_delivery_durations(t: Tables) -> DataFrame:
    """Per order, signed fractional days between its lifecycle timestamps."""
    o = t["orders"]
    return o.select(
        "order_id",
        elapsed_days("order_purchase_timestamp", "order_approved_at").alias("approval_days"),
        elapsed_days("order_approved_at", "order_delivered_carrier_date").alias("carrier_days"),
        elapsed_days("order_delivered_carrier_date", "order_delivered_customer_date").alias("transit_days"),
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("total_days"),
        elapsed_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("slack_days"),
    )


def order_value_totals(t: Tables) -> DataFrame:
    """Per order with items: item count, price, freight and price-plus-freight totals."""
    return t["order_items"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        _dec_sum("price").alias("price_total"),
        _dec_sum("freight_value").alias("freight_total"),
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(38,2)").alias("order_total"),
    )


def _dec_sum(c: str) -> F.Column:
    return F.sum(c).cast("decimal(38,2)")


def _cents38(c: F.Column) -> F.Column:
    return F.when(~F.isnan(c), c.try_cast("decimal(38,2)"))


def payment_reconciliation(raw_orders: DataFrame, raw_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Per order id in any of the three raw extracts: billed, paid (cents kept) and the difference.

    The three inputs are tagged and unioned, then aggregated once by order id:
    one shuffle instead of a chain of outer joins.
    """
    items = raw_items.select("order_id", (_cents38(F.col("price")) + _cents38(F.col("freight_value"))).alias("_line"),
                             F.lit(1).alias("_item"), F.lit(None).cast("decimal(38,2)").alias("_paid"), F.lit(0).alias("_order"))
    pays = raw_payments.select("order_id", F.lit(None).cast("decimal(38,2)").alias("_line"), F.lit(0).alias("_item"),
                               _cents38(F.col("payment_value")).alias("_paid"), F.lit(0).alias("_order"))
    orders = raw_orders.select("order_id", F.lit(None).cast("decimal(38,2)").alias("_line"), F.lit(0).alias("_item"),
                               F.lit(None).cast("decimal(38,2)").alias("_paid"), F.lit(1).alias("_order"))
    agg = items.unionByName(pays).unionByName(orders).groupBy("order_id").agg(
        (F.max("_order") == 1).alias("in_orders"),
        F.when(F.max("_item") == 1, F.coalesce(F.sum("_line"), F.lit(0))).cast("decimal(38,2)").alias("billed"),
        F.sum("_paid").cast("decimal(38,2)").alias("paid"),
    )
    return agg.select("order_id", "in_orders", "billed", "paid", (F.col("paid") - F.col("billed")).cast("decimal(38,2)").alias("difference"))


def unpaid_orders(t: Tables) -> DataFrame:
    """Loaded orders with no loaded payment row."""
    return t["orders"].join(t["payments"].select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_status", "order_purchase_timestamp")


def _seller_orders(t: Tables) -> DataFrame:
    """Items aggregated to one row per (seller, order)."""
    return t["order_items"].groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_rev"), F.sum("freight_value").alias("_freight"))


def _order_reviews(t: Tables) -> DataFrame:
    return t["reviews"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_scored"))


def review_item_fanout(t: Tables) -> DataFrame:
    """Per seller: distinct reviews reached through its items, and item-review pairs as 5.3 counts them.

    Review ids are unique among loaded reviews and each belongs to one order,
    so distinct reviews of a seller are the reviews of its distinct orders.
    """
    j = _seller_orders(t).join(_order_reviews(t), "order_id")
    return j.groupBy("seller_id").agg(
        F.sum("_reviews").cast("bigint").alias("distinct_reviews"),
        F.sum(F.col("_items") * F.col("_reviews")).cast("bigint").alias("review_item_pairs"),
    )


def seller_monthly_revenue(t: Tables) -> DataFrame:
    """Items, distinct orders, revenue and freight per seller and purchase month."""
    months = t["orders"].filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"))
    j = _seller_orders(t).join(months, "order_id")
    return j.groupBy("seller_id", "month").agg(
        F.sum("_items").cast("bigint").alias("items"), F.count(F.lit(1)).alias("orders"),
        _dec_sum("_rev").alias("revenue"), _dec_sum("_freight").alias("freight"))


def category_revenue_translated(t: Tables) -> DataFrame:
    """Items, distinct orders and revenue per product category, with its English name."""
    per_product_order = t["order_items"].groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_rev"))
    with_cat = per_product_order.join(t["products"].select("product_id", "product_category_name"), "product_id")
    per_cat_order = with_cat.groupBy("product_category_name", "order_id").agg(
        F.sum("_items").alias("_items"), F.sum("_rev").alias("_rev"))
    per_cat = per_cat_order.groupBy("product_category_name").agg(
        F.sum("_items").cast("bigint").alias("items"), F.count(F.lit(1)).alias("orders"), _dec_sum("_rev").alias("revenue"))
    names = t["categories"].select("product_category_name", F.col("product_category_name_english").alias("english_name"))
    return per_cat.join(names, "product_category_name", "left").select(
        "product_category_name", "english_name", "items", "orders", "revenue")


def payment_type_mix(t: Tables) -> DataFrame:
    """Per payment type: rows, distinct orders, total value and exact mean instalments."""
    per_order = t["payments"].groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("payment_value").alias("_v"),
        F.sum("payment_installments").alias("_inst"), F.count("payment_installments").alias("_ninst"))
    agg = per_order.groupBy("payment_type").agg(
        F.sum("_n").cast("bigint").alias("payments"), F.count(F.lit(1)).alias("orders"),
        F.sum("_v").cast("bigint").alias("total_value"), F.sum("_inst").alias("_inst"), F.sum("_ninst").alias("_ninst"))
    return agg.select("payment_type", "payments", "orders", "total_value",
                      exact_mean_2dp("_inst", "_ninst").alias("avg_installments"))


def review_score_distribution(t: Tables) -> DataFrame:
    """Stored reviews per creation month and score."""
    return t["reviews"].groupBy(month_start("review_creation_date").alias("review_month"), "review_score").agg(
        F.count(F.lit(1)).alias("reviews"))


def order_status_by_month(t: Tables) -> DataFrame:
    """Stored orders per purchase month and exact status."""
    return t["orders"].groupBy(month_start("order_purchase_timestamp").alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"))


def _centroids(t: Tables) -> DataFrame:
    """Prefix centroids; at most one row per five-digit prefix (100,000), so always small enough to broadcast."""
    return F.broadcast(t["prefix_centroids"])


def item_shipping_distance(t: Tables) -> DataFrame:
    """Great-circle distance between seller and customer centroids for every stored item."""
    cents = _centroids(t)
    sc = t["sellers"].join(cents, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "seller_id", F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    cc = t["customers"].join(cents, F.col("customer_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "customer_id", "customer_unique_id", F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    buyers = t["orders"].select("order_id", "customer_id").join(cc, "customer_id")
    j = t["order_items"].select("order_id", "order_item_id", "seller_id", "freight_value").join(buyers, "order_id").join(sc, "seller_id")
    return j.select("order_id", "order_item_id", "seller_id", "customer_unique_id",
                    haversine_km("_slat", "_slng", "_clat", "_clng").alias("distance_km"), "freight_value")


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def seller_scorecard(t: Tables) -> DataFrame:
    """One row per loaded seller: sales, weighted review figures and delivery punctuality."""
    o = t["orders"].select(
        "order_id",
        ((F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
         & F.col("order_estimated_delivery_date").isNotNull()).alias("_delivered"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
    )
    so = _seller_orders(t).join(o, "order_id", "left").join(_order_reviews(t), "order_id", "left")
    agg = so.groupBy("seller_id").agg(
        F.sum("_items").cast("bigint").alias("items"), F.count(F.lit(1)).alias("orders"), _dec_sum("_rev").alias("revenue"),
        F.sum(F.col("_items") * F.coalesce(F.col("_scored"), F.lit(0))).cast("bigint").alias("review_count"),
        F.sum(F.col("_items") * F.col("_score_sum")).alias("_weighted"),
        F.count_if(F.coalesce(F.col("_delivered"), F.lit(False))).alias("delivered_orders"),
        F.count_if(F.coalesce(F.col("_delivered") & F.col("_late"), F.lit(False))).alias("late_orders"),
    )
    s = t["sellers"].select("seller_id").join(agg, "seller_id", "left")
    return s.select(
        "seller_id", _zero("items"), _zero("orders"), "revenue", _zero("review_count"),
        exact_mean_2dp("_weighted", "review_count").alias("avg_score"), _zero("delivered_orders"), _zero("late_orders"),
        F.when(F.col("delivered_orders") > 0, F.col("late_orders") / F.col("delivered_orders")).cast("double").alias("late_share"),
    )


def state_flow_matrix(t: Tables) -> DataFrame:
    """Items, revenue and freight from each seller state to each customer state."""
    buyers = t["orders"].select("order_id", "customer_id").join(t["customers"].select("customer_id", "customer_state"), "customer_id")
    j = _seller_orders(t).join(t["sellers"].select("seller_id", "seller_state"), "seller_id").join(buyers, "order_id")
    return j.groupBy("seller_state", "customer_state").agg(
        F.sum("_items").cast("bigint").alias("items"), _dec_sum("_rev").alias("revenue"), _dec_sum("_freight").alias("freight"))


def customer_repeat_purchase(t: Tables) -> DataFrame:
    """Per person: stored orders and the span between first and last purchase."""
    j = t["orders"].select("customer_id", "order_purchase_timestamp").join(
        t["customer_records"].select("customer_id", "customer_unique_id"), "customer_id")
    agg = j.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"))
    return agg.withColumn("span_days", elapsed_days("first_purchase", "last_purchase"))


def cohort_retention(t: Tables) -> DataFrame:
    """Persons by the month of their first purchase: how many buy, and how often, in each month from then on.

    Orders without a purchase time or a known person don't count.  Persons are first counted per month, so a
    person with very many orders is one row per month afterwards.
    """
    people = t["customer_records"].select("customer_id", "customer_unique_id").filter(F.col("customer_unique_id").isNotNull())
    bought = t["orders"].filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("_month"))
    monthly = bought.join(people, "customer_id").groupBy("customer_unique_id", "_month").agg(F.count(F.lit(1)).alias("_orders"))
    first = F.min("_month").over(Window.partitionBy("customer_unique_id"))
    months = F.round(F.months_between("_month", "cohort_month")).cast("int")
    counted = monthly.withColumn("cohort_month", first).groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_orders").cast("bigint").alias("orders"))
    # everybody buys in the month that makes the cohort
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_since", size.alias("cohort_size"), "buyers", "orders")


def customer_value_scores(t: Tables) -> DataFrame:
    """Persons with delivered orders, scored 1 to 5 on how recent, how many and how valuable these are.

    A score is one more than the fifth of all persons, in order of the value, that lies below; equal values score alike.
    """
    people = t["customer_records"].select("customer_id", "customer_unique_id").filter(F.col("customer_unique_id").isNotNull())
    orders = t["orders"].filter((F.col("order_status") == DELIVERED) & F.col("order_purchase_timestamp").isNotNull())
    spent = t["order_items"].groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("_spent"))
    buyers = orders.join(people, "customer_id").join(spent, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_spent"), F.lit(0)).cast("decimal(38,2)").alias("spent")).checkpoint()
    n = max(buyers.count(), 1)
    columns = list(buyers.columns)
    for value, score in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("spent", "spending_score")):
        buyers = count_smaller(buyers, value, "_smaller").withColumn(score, (F.floor(F.col("_smaller") * 5 / n) + 1).cast("int")).drop("_smaller")
        columns.append(score)
    return buyers.select(*columns)


def customer_address_history(t: Tables) -> DataFrame:
    """Where each person's orders went over time: one row per stretch of successive orders with one postal prefix."""
    records = t["customer_records"].filter(F.col("customer_unique_id").isNotNull() & F.col("customer_zip_code_prefix").isNotNull())
    orders = t["orders"].filter(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("_at"))
    w = Window.partitionBy("customer_unique_id").orderBy("_at", "order_id")
    moved = F.coalesce(F.col("customer_zip_code_prefix") != F.lag("customer_zip_code_prefix").over(w), F.lit(True))
    periods = (
        orders.join(records, "customer_id").withColumn("_moved", moved.cast("int"))
        .withColumn("period", F.sum("_moved").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy("customer_unique_id", "period", F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.min_by(F.struct("customer_city", "customer_state"), F.struct("_at", "order_id")).alias("_first"),
             F.min("_at").alias("valid_from"), F.count(F.lit(1)).alias("orders"))
    )
    until = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("period"))
    return periods.select("customer_unique_id", "period", "zip_code_prefix", F.col("_first.customer_city").alias("city"),
                          F.col("_first.customer_state").alias("state"), "valid_from", until.alias("valid_to"), "orders")


def address_fill(t: Tables) -> DataFrame:
    """Every seller and customer with a clean city and state; missing ones are the most frequent of their prefix's samples.

    Samples are counted per prefix and spelling first, and city names are cleaned once per spelling.
    """
    parties = t["sellers"].select(F.lit("seller").alias("party"), F.col("seller_id").alias("party_id"), F.col("seller_zip_code_prefix").alias("_prefix"),
                                  F.col("seller_city").alias("_city"), F.col("seller_state").alias("_state"))
    parties = parties.unionByName(t["customers"].select(
        F.lit("customer").alias("party"), F.col("customer_id").alias("party_id"), F.col("customer_zip_code_prefix").alias("_prefix"),
        F.col("customer_city").alias("_city"), F.col("customer_state").alias("_state")))
    samples = t["geolocation"].filter(F.col("geolocation_zip_code_prefix").isNotNull()).groupBy(
        F.col("geolocation_zip_code_prefix").alias("_prefix"), F.col("geolocation_city").alias("_city"), F.col("geolocation_state").alias("_state")
    ).agg(F.count(F.lit(1)).alias("_n"))
    spellings = parties.select("_city").unionByName(samples.select("_city")).distinct().filter(F.col("_city").isNotNull())
    names = spellings.withColumn("_name", canonical_city("_city"))

    def clean(df: DataFrame) -> DataFrame:
        state = F.upper(F.regexp_replace("_state", r"(?U)^\s+|\s+$", ""))
        return df.join(names, "_city", "left").withColumns({"_name": F.nullif("_name", F.lit("")), "_state": F.nullif(state, F.lit(""))})

    cleaned = clean(samples)

    def most_frequent(value: str, into: str) -> DataFrame:
        counted = cleaned.filter(F.col(value).isNotNull()).groupBy("_prefix", value).agg(F.sum("_n").alias("_n"))
        return counted.groupBy("_prefix").agg(F.min_by(value, F.struct(-F.col("_n"), F.col(value))).alias(into))

    filled = clean(parties).join(most_frequent("_name", "_sample_city"), "_prefix", "left").join(most_frequent("_state", "_sample_state"), "_prefix", "left")
    return filled.select(
        "party", "party_id", F.coalesce("_name", "_sample_city").alias("city"), F.coalesce("_state", "_sample_state").alias("state"),
        (F.col("_name").isNull() & F.col("_sample_city").isNotNull()).alias("city_filled"),
        (F.col("_state").isNull() & F.col("_sample_state").isNotNull()).alias("state_filled"))


def freight_share_by_state(t: Tables) -> DataFrame:
    """Share of freight in what customers of each state paid for items with both amounts known."""
    items = t["order_items"].filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_p"), F.sum("freight_value").alias("_f"))
    buyers = t["orders"].select("order_id", "customer_id").join(t["customers"].select("customer_id", "customer_state"), "customer_id")
    agg = items.join(buyers, "order_id").groupBy("customer_state").agg(
        F.sum("_n").cast("bigint").alias("items"), _dec_sum("_p").alias("price_total"), _dec_sum("_f").alias("freight_total"))
    total = F.col("price_total") + F.col("freight_total")
    return agg.withColumn("freight_share", F.when(total != 0, F.col("freight_total").cast("double") / total.cast("double")))


def geolocation_outliers(t: Tables, km: float = 100.0) -> DataFrame:
    """Samples farther than ``km`` from the centroid of their own prefix."""
    g = t["geolocation"].filter(
        F.col("geolocation_zip_code_prefix").isNotNull() & F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
    j = g.join(_centroids(t), F.col("geolocation_zip_code_prefix") == F.col("zip_code_prefix"))
    d = j.withColumn("distance_km", haversine_km("geolocation_lat", "geolocation_lng", "lat", "lng"))
    return d.filter(F.col("distance_km") > km).select("zip_code_prefix", "geolocation_lat", "geolocation_lng", "distance_km")


def seller_location_coverage(t: Tables) -> DataFrame:
    """Stored sellers whose padded prefix has no location sample (NULL prefixes included)."""
    prefixes = t["geolocation"].select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix")).distinct()
    sellers = t["sellers"].select("seller_id", "seller_zip_code_prefix")
    return sellers.join(prefixes, "seller_zip_code_prefix", "left_anti").select("seller_id", "seller_zip_code_prefix")


def monthly_kpis(t: Tables) -> DataFrame:
    """Monthly orders, delivered orders, buyers, item revenue, payments and exact mean review score."""
    o = t["orders"].filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_status", month_start("order_purchase_timestamp").alias("month"))
    o = o.join(t["customer_records"].select("customer_id", "customer_unique_id"), "customer_id", "left")
    rev = t["order_items"].groupBy("order_id").agg(F.sum("price").alias("_rev"))
    paid = t["payments"].groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    j = o.join(rev, "order_id", "left").join(paid, "order_id", "left").join(_order_reviews(t), "order_id", "left")
    agg = j.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == DELIVERED).alias("delivered"),
        F.count_distinct("customer_unique_id").alias("buyers"), _dec_sum("_rev").alias("revenue"),
        F.sum("_paid").cast("bigint").alias("paid"), F.sum("_score_sum").alias("_s"), F.sum("_scored").alias("_n"))
    return agg.select("month", "orders", "delivered", "buyers", "revenue", "paid", exact_mean_2dp("_s", "_n").alias("avg_score"))


def review_response_time(t: Tables) -> DataFrame:
    """Per score: reviews, answered reviews and the exact mean answer delay in days."""
    r = t["reviews"].select("review_score", "review_answer_timestamp",
                            elapsed_micros("review_creation_date", "review_answer_timestamp").alias("_us"))
    agg = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("review_answer_timestamp").alias("answered"),
        F.sum("_us").alias("_us"), F.count("_us").alias("_n"))
    return agg.select("review_score", "reviews", "answered",
                      exact_mean_2dp(F.col("_us"), F.col("_n").cast("decimal(38,0)") * MICROS_PER_DAY).alias("avg_response_days"))


def top_products_by_month(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` products with most item rows in each purchase month, ranked."""
    months = t["orders"].filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"))
    per_order = t["order_items"].groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_order.join(months, "order_id").groupBy("month", "product_id").agg(F.sum("_n").cast("bigint").alias("units_sold"))
    j = counted.join(t["products"].select("product_id", "product_category_name"), "product_id")
    ranked = top_k_per_group(j, ["month"], [F.col("units_sold").desc(), F.col("product_id").asc()], k)
    return ranked.select("month", F.col("rank").cast("int"), "product_id", "product_category_name", "units_sold")


def top_sellers_by_state(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue sellers within each seller state, ranked."""
    rev = t["order_items"].groupBy("seller_id").agg(F.sum("price").cast("decimal(38,2)").alias("revenue"))
    j = rev.join(t["sellers"].select("seller_id", "seller_state"), "seller_id")
    ranked = top_k_per_group(j, ["seller_state"], [F.col("revenue").desc_nulls_first(), F.col("seller_id").asc()], k)
    return ranked.select("seller_state", F.col("rank").cast("int"), "seller_id", "revenue")


def order_item_facts(t: Tables) -> DataFrame:
    """One wide row per stored item with its order, buyer, seller, product, payment and review context."""
    o = t["orders"].select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    o = o.join(t["customer_records"].select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
    paid = t["payments"].groupBy("order_id").agg(F.sum("payment_value").cast("bigint").alias("order_paid"))
    score = t["reviews"].groupBy("order_id").agg(F.avg("review_score").cast("double").alias("order_score"))
    prod = t["products"].select("product_id", "product_category_name").join(
        t["categories"].select("product_category_name", F.col("product_category_name_english").alias("english_name")),
        "product_category_name", "left")
    j = (t["order_items"].join(o, "order_id", "left").join(t["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
         .join(prod, "product_id", "left").join(paid, "order_id", "left").join(score, "order_id", "left"))
    return j.select("order_id", "order_item_id", "price", "freight_value", "order_status", "order_purchase_timestamp",
                    "customer_unique_id", "customer_state", "seller_id", "seller_state", "product_id",
                    "product_category_name", "english_name", "order_paid", "order_score")


def sellers_near_customers(t: Tables, km: float = 50.0) -> DataFrame:
    """Per stored customer with a centroid: sellers within ``km`` and the nearest seller with its distance.

    Work is done per postal prefix (customers and sellers sharing a prefix
    share a centroid): a grid search counts sellers in range and a ring search
    finds the nearest prefix, whose smallest seller id wins ties.
    """
    from marketlake.operators.geo import count_within, nearest_target

    cents = t["prefix_centroids"].filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    sp = t["sellers"].join(cents, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).groupBy("zip_code_prefix").agg(
        F.first("lat").alias("lat"), F.first("lng").alias("lng"), F.count(F.lit(1)).alias("weight"), F.min("seller_id").alias("tid"))
    cust = t["customers"].join(cents, F.col("customer_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "customer_id", "zip_code_prefix", "lat", "lng")
    cp = cust.select(F.col("zip_code_prefix").alias("qid"), "lat", "lng").distinct()
    within = count_within(cp, sp, km)
    near = nearest_target(cp, sp.select("tid", "lat", "lng"))
    per_prefix = within.join(near, "qid", "left")
    return cust.join(per_prefix, cust["zip_code_prefix"] == per_prefix["qid"]).select(
        "customer_id", F.col("within").alias("sellers_within"), F.col("nearest_tid").alias("nearest_seller_id"), "nearest_km")
