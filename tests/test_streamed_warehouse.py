"""A warehouse fed by nine streams equals one loaded at once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake.model import RAW_SCHEMAS, TABLES
from marketlake.operators.keys import table_fingerprint
from marketlake.plans.warehouse import Warehouse, current_manifest, load_all
from marketlake.sources.extracts import read_extract
from marketlake.streaming.warehouse_load import Arrivals, load_arrived


@pytest.fixture(scope="module")
def pieces(spark, odd):
    """Orders and reviews in two files each, all other extracts in one."""
    base = tempfile.mkdtemp(prefix="pieces-")
    for t in TABLES:
        df = read_extract(spark, odd, t, with_seq=False).select("*", F.col("_metadata.row_index").alias("_i"))
        half = df.count() // 2 if t in ("orders", "reviews") else 0
        df.where(F.col("_i") >= half).drop("_i").coalesce(1).write.parquet(f"{base}/{t}/piece-1")
        if half:
            df.where(F.col("_i") < half).drop("_i").coalesce(1).write.parquet(f"{base}/{t}/piece-0")
    return base


def test_any_order_and_stops_give_a_full_load(spark, odd, pieces):
    full, root = tempfile.mkdtemp(prefix="wh-"), tempfile.mkdtemp(prefix="wh-")
    audit = {r.table_name: r for r in load_all(spark, odd, full).collect()}
    # the later halves first, so that earlier reviews replace stored ones
    load_arrived(spark, {t: f"{pieces}/{t}/piece-1" for t in TABLES if t not in ("customers", "products")}, root, TABLES[::-1])
    rest = {t: f"{pieces}/{t}/piece-*" for t in TABLES}
    out = {r.table_name: r for r in load_arrived(spark, rest, root, files_per_batch=1).collect()}
    a, b = Warehouse.read(spark, full), Warehouse.read(spark, root)
    for t in TABLES:
        assert table_fingerprint(b[t]) == table_fingerprint(a[t]), t
        assert (out[t].loaded, out[t].waiting) == (audit[t].loaded, audit[t].orphans)
    assert table_fingerprint(b["customer_records"]) == table_fingerprint(a["customer_records"])

    arrivals = Arrivals(spark, f"{root}/arrivals")
    for row in current_manifest(spark, full)["audit"]:
        t, quarantined = row["table_name"], arrivals.quarantined(row["table_name"])
        path = row["paths"].get("_quarantine")
        assert quarantined.count() == row["invalid"]
        if path:
            assert table_fingerprint(quarantined.drop("_problems")) == table_fingerprint(spark.read.schema(RAW_SCHEMAS[t]).parquet(path))

    # a batch that is handed over again, as after a stop, changes nothing
    before = arrivals.read("sellers").count()
    arrivals.add_batch("sellers", read_extract(spark, odd, "sellers"), 0)
    assert arrivals.read("sellers").count() == before
