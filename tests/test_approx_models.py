"""Approximate views against exact answers, samples, and held-out model quality."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake.functions import elapsed_days, month_start
from marketlake.plans import approx
from marketlake.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse.from_extracts(spark, sf001)


def test_distinct_buyers_within_error(wh):
    got = {(r.customer_state, r.month): (r.orders, r.buyers) for r in approx.approx_distinct_buyers(wh).collect()}
    o = wh["orders"].filter(F.col("order_purchase_timestamp").isNotNull()).join(wh["customer_records"], "customer_id")
    exact = o.groupBy("customer_state", month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("b")).collect()
    assert len(exact) == len(got)
    for r in exact:
        orders, buyers = got[(r.customer_state, r.month)]
        assert orders == r.n and abs(buyers - r.b) <= max(2, 0.05 * r.b)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_delivery_quantiles_are_ranked_values(wh):
    o = wh["orders"].filter((F.col("order_status") == "delivered") & F.col("order_delivered_carrier_date").isNotNull()
                            & F.col("order_delivered_customer_date").isNotNull()).join(wh["customers"], "customer_id")
    vals = {}
    for r in o.select("customer_state", elapsed_days("order_delivered_carrier_date", "order_delivered_customer_date").alias("d")).collect():
        vals.setdefault(r.customer_state, []).append(r.d)
    for r in approx.approx_delivery_quantiles(wh).collect():
        assert r.orders == len(vals[r.customer_state])
        assert _rank_ok(vals[r.customer_state], r.p50_days, 0.5) and _rank_ok(vals[r.customer_state], r.p90_days, 0.9)


def test_top_sellers_heavy_hitters(wh):
    items = wh["order_items"]
    n = items.count()
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.items_estimate for r in approx.approx_top_sellers(wh).collect()}
    assert all(s in got for s, c in exact.items() if c >= 0.01 * n)
    assert all(exact[s] >= 0.009 * n and abs(exact[s] - e) <= 0.001 * n for s, e in got.items())


def test_sample_is_reproducible_and_sized(spark, wh):
    a = approx.sample_orders_by_state(wh)
    b = approx.sample_orders_by_state(wh.replace(orders=wh["orders"].repartition(5)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per = {r.customer_state: r["count"] for r in wh["orders"].join(wh["customers"], "customer_id").groupBy("customer_state").count().collect()}
    kept = {r.customer_state: r["count"] for r in a.groupBy("customer_state").count().collect()}
    for s, n in per.items():
        assert abs(kept.get(s, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def _auc(df, p, y):
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y")
    return ev.evaluate(df.select(F.col(p).alias("p"), F.col(y).cast("double").alias("y")))
