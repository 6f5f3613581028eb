"""Merging a newer extract, restoring snapshots, and reading by period."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake.model import TABLES
from marketlake.operators.keys import KeyCheckError, table_fingerprint
from marketlake.plans import reports, time_layout
from marketlake.plans.merge import merge_extract
from marketlake.plans.warehouse import Warehouse, current_manifest, load_all
from marketlake.sources.extracts import extract_path, read_extract


def fingerprints(spark, root):
    wh = Warehouse.read(spark, root)
    return {t: table_fingerprint(wh[t]) for t in (*TABLES, "customer_records")}


@pytest.fixture(scope="module")
def loaded(spark, odd):
    root = tempfile.mkdtemp(prefix="wh-")
    load_all(spark, odd, root)
    return root


def test_fingerprints_tell_rows_apart(spark):
    made = lambda *rows: table_fingerprint(spark.createDataFrame(rows, "a string, b string, c int"))
    one, two = ("x", None, 1), (None, "x", 1)
    assert made(one, two) == made(two, one)
    assert len({made(one)[1], made(two)[1], made(one, one)[1], made(one, two)[1], made()[1]}) == 5


def test_merged_tables_equal_a_full_load(spark, odd, loaded):
    """Changed, new and missing rows at once: first a part of the extracts, then all of them, then the part again."""
    part = tempfile.mkdtemp(prefix="part-")
    for t in TABLES:
        df = read_extract(spark, odd, t, with_seq=False)
        keep = F.abs(F.xxhash64(df.columns[0])) % 5 > 0
        if t == "orders":
            df = df.withColumn("order_status", F.when(F.abs(F.xxhash64("order_id")) % 7 == 0, "created").otherwise(F.col("order_status")))
        df.where(keep if t in ("orders", "geolocation", "products") else F.lit(True)).write.parquet(extract_path(part, t))
    root, part_root = tempfile.mkdtemp(prefix="wh-"), tempfile.mkdtemp(prefix="a folder ")
    load_all(spark, part, root)
    load_all(spark, part, part_root)
    before, full = {t: Warehouse.read(spark, root)[t].count() for t in TABLES}, fingerprints(spark, loaded)

    changes = {r.table_name: r for r in merge_extract(spark, odd, root).collect()}
    assert fingerprints(spark, root) == full
    for t, r in changes.items():
        assert r.deleted + r.updated + r.unchanged == before[t]
        assert r.inserted + r.updated + r.unchanged == full[t][0]
    assert changes["orders"].updated and changes["order_items"].inserted

    stored = current_manifest(spark, root)["tables"]
    again = merge_extract(spark, odd, root).collect()
    assert all(r.inserted == r.updated == r.deleted == 0 and r.unchanged == full[r.table_name][0] for r in again)
    assert {t: current_manifest(spark, root)["tables"][t] for t in TABLES} == {t: [p] if isinstance(p := stored[t], str) else p for t in TABLES}

    back = {r.table_name: r for r in merge_extract(spark, part, root).collect()}
    assert fingerprints(spark, root) == fingerprints(spark, part_root)
    assert back["orders"].deleted == changes["orders"].inserted and back["order_items"].deleted == changes["order_items"].inserted


def test_a_merge_with_repeated_keys_changes_nothing(spark, odd, loaded):
    doubled = tempfile.mkdtemp(prefix="doubled-")
    for t in TABLES:
        df = read_extract(spark, odd, t, with_seq=False)
        (df.unionAll(df) if t == "orders" else df).write.parquet(extract_path(doubled, t))
    before = current_manifest(spark, loaded)
    with pytest.raises(KeyCheckError):
        merge_extract(spark, doubled, loaded)
    assert current_manifest(spark, loaded) == before


def test_period_reads_open_only_their_months(spark, odd, loaded):
    wh, base = Warehouse.read(spark, loaded), tempfile.mkdtemp(prefix="scan-")
    time_layout.write_orders_by_time(wh["orders"], f"{base}/laid")
    wh["orders"].write.parquet(f"{base}/plain")
    rows = time_layout.period_scan(spark, f"{base}/laid", f"{base}/plain").collect()
    bought = wh["orders"].where("order_purchase_timestamp is not null")
    assert sum(r.orders for r in rows) == bought.count()
    assert len(rows) == bought.select(F.trunc("order_purchase_timestamp", "month")).distinct().count()
    assert all(r.laid_rows == r.orders and r.plain_rows == wh["orders"].count() for r in rows)
    plan = reports.top_products(wh)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
