"""Storage and maintenance laws on the sf0.01 extracts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from marketlake.operators.keys import KeyCheckError
from marketlake.plans import maintenance, time_layout
from marketlake.plans.warehouse import Warehouse, load_all


@pytest.fixture(scope="module")
def stored(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    load_all(spark, sf001, root)
    return Warehouse.read(spark, root)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_time_layout_period_read_equals_filter(spark, stored):
    path = tempfile.mkdtemp(prefix="bytime-") + "/orders"
    time_layout.write_orders_by_time(stored["orders"], path)
    laid = time_layout.read_orders_by_time(spark, path)
    assert laid.count() == stored["orders"].count()
    got = time_layout.orders_in_period(laid, "2017-06-01 00:00:00", "2017-07-01 00:00:00").drop("purchase_month", "purchase_date")
    ts = F.col("order_purchase_timestamp")
    want = stored["orders"].filter((ts >= F.lit("2017-06-01").cast("timestamp_ntz")) & (ts < F.lit("2017-07-01").cast("timestamp_ntz")))
    assert rows(got) == rows(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan


def test_delete_cascade_laws(spark, stored):
    d1 = stored["orders"].filter(F.col("order_status") == "canceled").select("order_id")
    d2 = stored["orders"].filter(F.col("order_status") == "unavailable").select("order_id")
    once = maintenance.delete_orders(stored, d1)
    twice = maintenance.delete_orders(stored.replace(**once), d1)
    assert all(once[t].count() == twice[t].count() for t in once)
    step = maintenance.delete_orders(stored.replace(**once), d2)
    union = maintenance.delete_orders(stored, d1.unionByName(d2))
    assert all(rows(step[t]) == rows(union[t]) for t in union)
    left = step["order_items"].join(d1.unionByName(d2), "order_id", "left_semi").count()
    assert left == 0


def test_restrict_refuses_referenced_sellers(spark, stored):
    used = stored["order_items"].select("seller_id").distinct().limit(3)
    blockers, new_parent = maintenance.delete_restricted(stored, "sellers", used)
    assert new_parent is None and blockers.count() == 3
    unused = stored["sellers"].join(stored["order_items"], "seller_id", "left_anti").select("seller_id")
    blockers, new_parent = maintenance.delete_restricted(stored, "sellers", unused)
    assert blockers.count() == 0 and new_parent.count() == stored["sellers"].count() - unused.count()


def test_rekey_then_inverse_restores(spark, stored):
    m = stored["orders"].select(F.col("order_id").alias("old_key"), F.concat(F.lit("x-"), "order_id").alias("new_key"))
    changed, counts = maintenance.rekey(stored, "orders", m)
    c = {(r.table_name, r.column_name): r.rows_changed for r in counts.collect()}
    assert c[("order_items", "order_id")] == stored["order_items"].count()
    inverse = m.select(F.col("new_key").alias("old_key"), F.col("old_key").alias("new_key"))
    back, _ = maintenance.rekey(stored.replace(**changed), "orders", inverse)
    for t in back:
        assert rows(back[t]) == rows(stored[t])


def test_rekey_clash_fails(spark, stored):
    two = stored["orders"].limit(2).select(F.col("order_id").alias("old_key"), F.lit("same").alias("new_key"))
    with pytest.raises(KeyCheckError):
        maintenance.rekey(stored, "orders", two)
    onto = stored["orders"].limit(2).collect()
    clash = spark.createDataFrame([(onto[0].order_id, onto[1].order_id)], "old_key string, new_key string")
    with pytest.raises(KeyCheckError):
        maintenance.rekey(stored, "orders", clash)


def test_rekeyed_customers_keep_their_persons(stored):
    people = lambda t: rows(t["orders"].join(t["customer_records"], "customer_id").select("order_id", "customer_unique_id"))
    mapping = stored["customer_records"].select(F.col("customer_id").alias("old_key"), F.concat(F.lit("new-"), "customer_id").alias("new_key"))
    changed, _ = maintenance.rekey(stored, "customers", mapping)
    assert people({"orders": changed["orders"], "customer_records": changed["customer_records"]}) == people(stored)
