"""Integrity jobs: key, uniqueness, reference and value rules, and load diagnostics.

Checks never mutate anything; each returns a DataFrame of violations so a
writer can gate on it and every rule is evaluated even after another fails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import zip_pad
from marketlake.model import (
    NON_NEGATIVE_RULES,
    PREFIX_COLUMN,
    PRIMARY_KEYS,
    RANGE_RULES,
    REFERENCES,
    TABLES,
)
from marketlake.operators.keys import key_text, key_violations
from marketlake.plans import loads as L

Tables = Mapping[str, DataFrame]

MISSING_ORDER = ("order", "product", "seller", "customer", "category")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_primary_key(raw: Tables) -> DataFrame:
    """Key values that repeat or have a NULL part in the raw extracts of the eight keyed tables."""
    parts = []
    for t, key in PRIMARY_KEYS.items():
        bad = key_violations(raw[t], key)
        parts.append(bad.select(F.lit(t).alias("table_name"), key_text(key).alias("key_value"), F.col("rows").cast("bigint")))
    return _union(parts)


def check_unique(raw_customers: DataFrame) -> DataFrame:
    """Person ids on two or more raw customer records, with distinct padded prefixes among them."""
    prefix = PREFIX_COLUMN["customers"]
    return (
        raw_customers.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(zip_pad(F.col(prefix))).alias("distinct_prefixes"))
        .filter(F.col("records") >= 2)
    )


def reference_violations(t: Tables) -> DataFrame:
    """Per declared reference, non-NULL child values with no stored parent and their row counts."""
    parts = []
    for ref in REFERENCES:
        child = t[ref.child].filter(F.col(ref.column).isNotNull()).groupBy(F.col(ref.column).alias("missing_value")).agg(
            F.count(F.lit(1)).alias("rows"))
        parent = t[ref.parent].select(F.col(ref.parent_column).alias("missing_value"))
        bad = child.join(parent, "missing_value", "left_anti")
        parts.append(bad.select(F.lit(ref.child).alias("child_table"), F.lit(ref.column).alias("child_column"),
                                "missing_value", F.col("rows").cast("bigint")))
    return _union(parts)


def check_foreign_keys(t: Tables) -> DataFrame:
    return reference_violations(t)


def _rule_counts(t: Tables, rules, kind_cond) -> DataFrame:
    by_table: dict[str, list] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    parts = []
    for table, rs in by_table.items():
        aggs = [F.count_if(kind_cond(r)).alias(r.column) for r in rs]
        row = t[table].agg(*aggs)
        stack = ", ".join(f"'{r.column}', `{r.column}`" for r in rs)
        parts.append(row.select(F.lit(table).alias("table_name"),
                                F.expr(f"stack({len(rs)}, {stack}) AS (column_name, violations)")))
    return _union(parts).select("table_name", "column_name", F.col("violations").cast("bigint"))


def check_non_negative(t: Tables) -> DataFrame:
    """Rows breaking each of the eleven non-negative rules (NULL passes); one scan per table."""
    return _rule_counts(t, NON_NEGATIVE_RULES, lambda r: F.col(r.column) < 0)


def check_range(t: Tables) -> DataFrame:
    """Stored reviews whose score is outside 1..5 (NULL passes)."""
    r = RANGE_RULES[0]
    return t["reviews"].filter(~F.col(r.column).between(r.low, r.high)).select("review_id", "order_id", "review_score")


def integrity_report(t: Tables) -> DataFrame:
    """All 28 rules with violation counts; a failing rule never stops the others."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        bad = key_violations(t[table], key).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
        parts.append(bad.select(F.lit(f"pk:{table}.{'+'.join(key)}").alias("rule_name"), "violations"))
    uniq = check_unique(t["customers"]).agg(F.coalesce(F.sum("records"), F.lit(0)).alias("violations"))
    parts.append(uniq.select(F.lit("unique:customers.customer_unique_id").alias("rule_name"), "violations"))
    fk = reference_violations(t).groupBy("child_table", "child_column").agg(F.sum("rows").alias("v"))
    spark = t["orders"].sparkSession
    refs = spark.createDataFrame([(r.child, r.column, i) for i, r in enumerate(REFERENCES)], "child_table string, child_column string, ord int")
    parts.append(
        refs.join(fk, ["child_table", "child_column"], "left").select(
            F.concat(F.lit("fk:"), F.col("child_table"), F.lit("."), F.col("child_column")).alias("rule_name"),
            F.coalesce(F.col("v"), F.lit(0)).alias("violations"))
    )
    nn = check_non_negative(t)
    parts.append(nn.select(F.concat(F.lit("non_negative:"), F.col("table_name"), F.lit("."), F.col("column_name")).alias("rule_name"),
                           "violations"))
    r = RANGE_RULES[0]
    rng = t[r.table].agg(F.count_if(~F.col(r.column).between(r.low, r.high)).alias("violations"))
    parts.append(rng.select(F.lit(f"range:{r.table}.{r.column}").alias("rule_name"), "violations"))
    out = _union([p.select("rule_name", F.col("violations").cast("bigint")) for p in parts])
    return out.withColumn("passed", F.col("violations") == 0)


def orphan_breakdown(annotated: Mapping[str, DataFrame]) -> DataFrame:
    """Rows dropped for missing parents, by child table and combination of missing parents."""
    parts = []
    for t in TABLES:
        a = annotated[t].filter(F.col(L.FATE) == L.ORPHAN)
        parts.append(a.groupBy(F.col(L.MISSING).alias("missing")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(t).alias("child_table"), "missing", "rows"))
    return _union(parts)


def key_inventory(annotated: Mapping[str, DataFrame], t: Tables) -> DataFrame:
    """Distinct keys offered to each keyed table's write step versus distinct keys stored."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        cols = list(key)
        reached = annotated[table].filter(~F.col(L.FATE).isin(L.BLANK, L.ORPHAN))
        nn = F.lit(True)
        for c in cols:
            nn = nn & F.col(c).isNotNull()
        offered = reached.filter(nn).select(*cols).distinct().agg(F.count(F.lit(1)).alias("offered_keys"))
        stored = t[table].select(*cols).filter(nn).distinct().agg(F.count(F.lit(1)).alias("stored_keys"))
        offered = offered.select(F.lit(table).alias("table_name"), "offered_keys")
        stored = stored.select(F.lit(table).alias("table_name"), "stored_keys")
        parts.append(offered.join(stored, "table_name"))
    return _union(parts)


def customer_dangling_orders(t: Tables) -> DataFrame:
    """Loaded orders whose customer record was dropped as a repeated person, with the kept record."""
    records = t["customer_records"].select("customer_id", "customer_unique_id")
    kept = t["customers"].select(F.col("customer_id").alias("kept_customer_id"), F.col("customer_unique_id").alias("_uid"))
    dangling = t["orders"].select("order_id", "customer_id").join(t["customers"].select("customer_id"), "customer_id", "left_anti")
    with_person = dangling.join(records, "customer_id", "left")
    return with_person.join(kept, with_person["customer_unique_id"] == kept["_uid"], "left").select(
        "order_id", "customer_id", "customer_unique_id", "kept_customer_id")


def quarantine_summary(annotated: Mapping[str, DataFrame]) -> DataFrame:
    """Quarantined rows per table, failing column and raw offending value."""
    parts = []
    for t in TABLES:
        q = annotated[t].filter(F.col(L.FATE) == L.INVALID).select(F.explode(L.PROBLEMS).alias("p"))
        parts.append(q.groupBy(F.col("p.column").alias("column_name"), F.col("p.value").alias("bad_value"))
                     .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "column_name", "bad_value", "rows"))
    return _union(parts)
