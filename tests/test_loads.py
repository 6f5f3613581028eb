"""Load rules on small rows built here (all ids and values are made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake.model import RAW_NAME, RAW_SCHEMAS, TABLES
from marketlake.operators.keys import Exceptions, KeyCheckError, assert_key, packed_key
from marketlake.plans import integrity, loads, reports
from marketlake.plans.warehouse import Warehouse, audit_from_annotations, current_manifest, load_all, stored_quarantine
from marketlake.sources import fs
from marketlake.sources.csv import read_csv_extract
from marketlake.sources.extracts import read_extracts

T0 = dt.datetime(2017, 3, 1, 10, 0, 0)

BASE = {
    "categories": [("cat_a", "a"), ("cat_b", "b")],
    "sellers": [("s1", "1037", "City", "SP"), ("s2", "20000", "Other", "RJ")],
    "customers": [("c1", "u1", "1037", "x", "SP"), ("c2", "u1", "2000", "y", "RJ"), ("c3", "u3", "123456", "z", "SP"),
                  ("c4", "u4", "01037", "w", "SP")],
    "geolocation": [("1037", -23.5, -46.6, "x", "SP"), ("01037", -23.5, -46.6, "x", "SP"), ("1037", -23.8, -46.6, "x", "SP")],
    "products": [("p1", "cat_a") + (1.0,) * 7, ("p2", None) + (None,) * 7, ("p3", "") + (1.0,) * 7,
                 ("p4", "unknown") + (1.0,) * 7, ("p5", "cat_b", 40.9, None, -2.7, 1.0, 1.0, 1.0, 3e9)],
    "orders": [("o1", "c1", "delivered", T0, None, None, None, None), ("o2", "c2", "delivered", T0, None, None, None, None),
               ("o3", "missing", "delivered", T0, None, None, None, None), ("o4", "c4", "NA", T0, None, None, None, None)],
    "order_items": [("o1", 1, "p1", "s1", T0, 10.0, 1.0), ("o1", 2, "p1", "s1", T0, 10.0, 1.0), ("o1", 3, "p1", "s1", T0, 10.0, 1.0),
                    ("o2", 1, "p1", "s1", T0, 5.0, None), ("o2", 2, "p4", "zz", T0, 5.0, 1.0), ("o3", 1, "p1", "s1", T0, 1.0, 1.0)],
    "payments": [("o1", 1, "voucher", 1, 10.5), ("o1", 2, "voucher", 1, 10.5), ("o2", 1, "boleto", 1, 32767.5)],
    "reviews": [("r1", "o3", 5, None, "ignored", T0, T0), ("r1", "o1", 5, None, 'he said "fine", then\r\nleft', T0, T0),
                ("r2", "o2", 1, None, "NA", T0, T0), ("r1", "o1", 2, None, None, T0, T0)],
}


def write_extracts(spark, tables, folder):
    for t in TABLES:
        spark.createDataFrame(tables[t], RAW_SCHEMAS[t]).coalesce(1).write.parquet(os.path.join(folder, RAW_NAME[t] + ".parquet"))
    return folder


@pytest.fixture(scope="module")
def wh(spark):
    src = write_extracts(spark, BASE, tempfile.mkdtemp(prefix="loads-"))
    return Warehouse.from_extracts(spark, src), src


def ids(df, col):
    return sorted(r[col] for r in df.select(col).collect())


def test_customers_keep_first_person_record(wh):
    w, _ = wh
    assert ids(w["customers"], "customer_id") == ["c1", "c4"]
    assert ids(w["customer_records"], "customer_id") == ["c1", "c2", "c4"]


def test_orders_of_deduplicated_customers_load_and_violate_reference(wh):
    w, _ = wh
    assert ids(w["orders"], "order_id") == ["o1", "o2", "o4"]
    assert w["orders"].filter("order_id = 'o4'").first().order_status is None
    fk = integrity.check_foreign_keys(w).collect()
    assert [(r.child_table, r.missing_value, r.rows) for r in fk] == [("orders", "c2", 1)]


def test_products_blank_orphan_and_measures(wh):
    w, _ = wh
    assert ids(w["products"], "product_id") == ["p1"]
    counts = {r.table_name: r for r in audit_from_annotations(w.annotated).collect()}
    p = counts["products"]
    assert (p.blank, p.orphans, p.invalid, p.loaded) == (2, 1, 1, 1)


def test_items_orphan_counts_once_and_revenue(wh):
    w, _ = wh
    counts = {r.table_name: r for r in audit_from_annotations(w.annotated).collect()}
    assert counts["order_items"].orphans == 2
    breakdown = {(r.child_table, r.missing): r.rows for r in integrity.orphan_breakdown(w.annotated).collect()}
    assert breakdown[("order_items", "product+seller")] == 1 and breakdown[("order_items", "order")] == 1


def test_payments_round_and_quarantine(wh):
    w, _ = wh
    assert sorted(r.payment_value for r in w["payments"].collect()) == [11, 11]
    q = {(r.table_name, r.column_name, r.bad_value) for r in integrity.quarantine_summary(w.annotated).collect()}
    assert ("payments", "payment_value", "32767.5") in q
    assert ("customers", "customer_zip_code_prefix", "123456") in q


def test_reviews_orphans_before_first_wins(wh):
    w, _ = wh
    r = {x.review_id: x for x in w["reviews"].collect()}
    assert sorted(r) == ["r1", "r2"]
    assert r["r1"].review_score == 5 and r["r1"].review_comment_message.startswith('he said "fine"')
    assert r["r2"].review_comment_message is None


def test_audit_law(wh):
    w, _ = wh
    for r in audit_from_annotations(w.annotated).collect():
        assert r.rows_read == r.blank + r.orphans + r.duplicates + r.invalid + r.loaded


def test_seller_ratings_weighted_by_items(wh):
    w, _ = wh
    row = reports.seller_ratings(w).filter("seller_id = 's1'").first()
    assert (row.review_count, str(row.avg_score)) == (4, "4.00")


def test_load_all_writes_and_publishes(spark, wh):
    _, src = wh
    root = tempfile.mkdtemp(prefix="wh-")
    audit = {r.table_name: r.loaded for r in load_all(spark, src, root).collect()}
    stored = Warehouse.read(spark, root)
    assert {t: stored[t].count() for t in TABLES} == audit
    again = {r.table_name: r.loaded for r in load_all(spark, src, root).collect()}
    assert again == audit


def test_repeated_key_fails_and_publishes_nothing(spark):
    bad = dict(BASE)
    bad["sellers"] = BASE["sellers"] + [("s1", "1037", "Dup", "SP")]
    src = write_extracts(spark, bad, tempfile.mkdtemp(prefix="badload-"))
    root = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(KeyCheckError):
        load_all(spark, src, root)
    assert current_manifest(spark, root) is None


def test_results_do_not_depend_on_partitioning(spark, wh):
    w, _ = wh
    a = sorted(map(tuple, reports.seller_revenue(w).collect()))
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, reports.seller_revenue(w).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    assert a == b


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_direct_stored_rows_equal_annotated(spark, name):
    from marketlake.plans import loads as L
    from tests.support import data_dir

    src = data_dir(name)
    lazy = Warehouse.from_extracts(spark, src)
    for t in TABLES:
        direct = lazy[t]
        labelled = L.stored(lazy.annotated[t], t)
        assert direct.exceptAll(labelled).count() == 0 and labelled.exceptAll(direct).count() == 0, t
    records = L.valid_customer_records(lazy.annotated["customers"])
    assert lazy["customer_records"].exceptAll(records).count() == 0 and records.exceptAll(lazy["customer_records"]).count() == 0


def test_period_and_lateness_boundaries(spark):
    edge = {k: list(v) for k, v in BASE.items()}
    end = dt.datetime(2018, 1, 31, 23, 59, 59)
    est = dt.datetime(2017, 5, 20)
    edge["orders"] += [
        ("o_end", "c4", "delivered", end, None, None, None, None),
        ("o_after", "c4", "delivered", end + dt.timedelta(microseconds=500000), None, None, None, None),
        ("o_on_time", "c4", "delivered", dt.datetime(2017, 5, 1), None, None, est, est),
        ("o_late", "c4", "delivered", dt.datetime(2017, 5, 2), None, None, est + dt.timedelta(hours=36), est),
    ]
    src = write_extracts(spark, edge, tempfile.mkdtemp(prefix="edges-"))
    w = Warehouse.from_extracts(spark, src)
    paid = {r.order_id: r.total_paid for r in reports.orders_with_payments(w).collect()}
    assert paid == {"o_end": None}
    late = {r.order_id: r.days_late for r in reports.late_deliveries(w).collect()}
    assert late == {"o_late": 1.5}


def test_constrained_load_satisfies_every_rule(spark):
    odd = {k: list(v) for k, v in BASE.items()}
    odd["payments"] = BASE["payments"] + [("o1", 3, "voucher", -1, 5.0), ("o1", 4, "voucher", 1, -0.4)]
    odd["reviews"] = BASE["reviews"] + [("r3", "o1", 6, None, None, T0, T0)]
    src, root = write_extracts(spark, odd, tempfile.mkdtemp(prefix="rules-")), tempfile.mkdtemp(prefix="wh-")
    audit = {r.table_name: r for r in load_all(spark, src, root, constrained=True).collect()}
    # o2 names a record of c2 that was dropped as a repeated person; -0.4 is stored as 0
    assert (audit["orders"].orphans, audit["orders"].loaded) == (2, 2)
    assert (audit["payments"].orphans, audit["payments"].invalid, audit["payments"].loaded) == (1, 1, 3)
    assert audit["reviews"].invalid == 1
    assert integrity.integrity_report(Warehouse.read(spark, root)).where("NOT passed").count() == 0


def test_quarantine_keeps_raw_rows(spark, wh):
    _, src = wh
    root = tempfile.mkdtemp(prefix="wh-")
    load_all(spark, src, root)
    rows = {r.table_name: (r.failing_columns, r.raw_values) for r in stored_quarantine(spark, root).collect()}
    assert rows["products"] == (["product_width_cm"], ["p5", "cat_b", "40.9", None, "-2.7", "1.0", "1.0", "1.0", "3000000000.0"])
    assert rows["customers"] == (["customer_zip_code_prefix"], ["c3", "u3", "123456", "z", "SP"])


def test_csv_extracts_load_like_parquet(spark):
    """Both kinds of extracts give the same tables; values that their type can't hold go to the quarantine with their text."""
    plain, text = (tempfile.mkdtemp(prefix="loads-") for _ in range(2))
    write_extracts(spark, BASE, plain)
    for t in TABLES:
        df = spark.createDataFrame(BASE[t], RAW_SCHEMAS[t])
        if t == "order_items":  # one more item, with a price made unreadable for the test
            df = df.select(*[F.col(c).cast("string") for c in df.columns]).unionByName(spark.createDataFrame(
                [("o2", "9", "p1", "s1", "2017-03-01 10:00:00", "12,x", "NA")], df.columns))
        # columns are found by name, in any order
        df.select(*reversed(df.columns)).coalesce(1).write.options(header=True, escape='"').csv(os.path.join(text, RAW_NAME[t] + ".csv"))
    roots = [tempfile.mkdtemp(prefix="loads-") for _ in range(2)]
    audits = [{r.table_name: r for r in load_all(spark, src, root).collect()} for src, root in zip((plain, text), roots)]
    a, b = (Warehouse.read(spark, root) for root in roots)
    for t in TABLES:
        one, other = (sorted(tuple("" if v is None else str(v).replace("\r\n", "\n") for v in r) for r in w[t].collect()) for w in (a, b))
        assert one == other and len(one) == audits[1][t].loaded
    assert audits[1]["order_items"].invalid == audits[0]["order_items"].invalid + 1
    bad = [r for r in stored_quarantine(spark, roots[1]).collect() if r.table_name == "order_items" and "12,x" in r.raw_values]
    assert [r.failing_columns for r in bad] == [["price"]]


def test_csv_rows_keep_their_order(spark):
    folder = tempfile.mkdtemp(prefix="loads-")
    names = [f"{i:05d}" for i in range(500)]
    for at in (0, 250):
        with open(os.path.join(folder, f"part-{at:03d}.csv"), "w") as file:
            file.write("﻿product_category_name,product_category_name_english\n" + "".join(f"{n},x\n" for n in names[at : at + 250]))
    rows = read_csv_extract(spark, folder, "categories").orderBy("_seq").collect()
    assert [r.product_category_name for r in rows] == names


@pytest.mark.parametrize("most", [0, 300_000])
def test_whole_rows_stay_in_place_if_few_keys_break_a_rule(spark, wh, monkeypatch, most):
    w, src = wh
    monkeypatch.setattr(Exceptions, "MOST", most)
    raw = read_extracts(spark, src)
    parents = {t: w[t] for t in w}
    for t in ("customers", "products", "orders", "order_items", "payments", "reviews"):
        exceptions = Exceptions()
        ann = loads.annotate_table(t, raw, parents, exceptions=exceptions)
        joins = [line for line in ann._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
        assert joins and (most == 0 or all("strategy=broadcast" in line for line in joins))
        columns = [c for c in ann.columns if c != loads.RAW]
        assert sorted(map(str, ann.select(columns).collect())) == sorted(map(str, w.annotated[t].select(columns).collect()))
        exceptions.release()


def test_rows_left_out_keep_their_raw_values(spark, wh):
    w, _ = wh
    orphan = loads.orphaned_raw(w.annotated["reviews"]).first()
    assert (orphan.review_id, orphan.order_id, orphan.review_comment_message) == ("r1", "o3", "ignored")
    assert loads.quarantined_raw(w.annotated["customers"]).first().customer_zip_code_prefix == "123456"


def test_key_check_names_repeated_and_missing_keys(spark):
    rows = lambda *keys: spark.createDataFrame(keys, "a string, b int")
    assert_key(rows(("x", 1), ("x", 2), ("y", 1)), ["a", "b"], "t")
    for bad in (("x", 1), (None, 1), ("x", None)):
        with pytest.raises(KeyCheckError, match="repeats or is NULL"):
            assert_key(rows(("x", 1), ("y", 2), bad), ["a", "b"], "t")


def test_packed_keys_are_short_and_differ_as_keys_do(spark):
    keys = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "abc", "0abc", "", "NA", "é", "\x01", "01", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", packed_key("k").alias("packed")).collect()
    assert len({r.packed for r in rows}) == len(keys)
    assert [r.packed is None for r in rows] == [k is None for k in keys]
    assert len(rows[0].packed) == 17


def test_loaded_ids_take_half_their_length_on_disk(spark):
    folder = tempfile.mkdtemp(prefix="loads-")
    ids = spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    fs.write_rows(ids, f"{folder}/ids")
    assert fs.size_bytes(spark, f"{folder}/ids") < 20_000 * 32 * 0.7
