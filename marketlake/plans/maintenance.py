"""Maintenance jobs: cascaded deletes, restricted deletes, key changes and chained key changes.

Parquet tables cannot be updated in place, so each job computes new versions
of the affected tables as DataFrames (anti-joins and left joins against the
key set, which may be of any size) and ``apply`` writes them as a new
warehouse version.  Key sets and mappings are DataFrames, never collected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.model import PRIMARY_KEYS, REFERENCES, column_names
from marketlake.operators.keys import KeyCheckError

Tables = Mapping[str, DataFrame]
ORDER_CHILDREN = ("order_items", "payments", "reviews")


def delete_orders(t: Tables, order_ids: DataFrame) -> dict[str, DataFrame]:
    """New orders, items, payments and reviews without the given orders (NULL ids match nothing)."""
    ids = order_ids.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return {name: t[name].join(ids, "order_id", "left_anti").select(*column_names(name))
            for name in ("orders", *ORDER_CHILDREN)}


def change_counts(before: Tables, after: Mapping[str, DataFrame]) -> DataFrame:
    """rows_before and rows_deleted per changed table, from one aggregation per table."""
    parts = []
    for name, new in after.items():
        b = before[name].agg(F.count(F.lit(1)).alias("rows_before"))
        a = new.agg(F.count(F.lit(1)).alias("_after"))
        parts.append(b.withColumn("_k", F.lit(1)).join(F.broadcast(a.withColumn("_k", F.lit(1))), "_k")
                     .select(F.lit(name).alias("table_name"), "rows_before",
                             (F.col("rows_before") - F.col("_after")).alias("rows_deleted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BLOCKING = {
    "customers": ("orders", "customer_id"),
    "products": ("order_items", "product_id"),
    "sellers": ("order_items", "seller_id"),
    "categories": ("products", "product_category_name"),
}


def delete_blockers(t: Tables, parent: str, keys: DataFrame) -> DataFrame:
    """Stored keys of ``parent`` in ``keys`` that child rows still reference, with the referencing row counts."""
    child, column = BLOCKING[parent]
    pk = PRIMARY_KEYS[parent][0]
    wanted = keys.select(F.col(keys.columns[0]).alias("parent_key")).filter(F.col("parent_key").isNotNull()).distinct()
    stored = t[parent].select(F.col(pk).alias("parent_key")).join(wanted, "parent_key", "left_semi")
    refs = t[child].groupBy(F.col(column).alias("parent_key")).agg(F.count(F.lit(1)).alias("referencing_rows"))
    return stored.join(refs, "parent_key").select(
        F.lit(parent).alias("parent_table"), "parent_key", F.lit(child).alias("child_table"), "referencing_rows")


def delete_restricted(t: Tables, parent: str, keys: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Blockers and, when there are none, the parent without the keys (else None: nothing is deleted)."""
    blockers = delete_blockers(t, parent, keys)
    if blockers.limit(1).count() > 0:
        return blockers, None
    pk = PRIMARY_KEYS[parent][0]
    k = keys.select(F.col(keys.columns[0]).alias(pk)).filter(F.col(pk).isNotNull()).distinct()
    return blockers, t[parent].join(k, pk, "left_anti").select(*column_names(parent))


PARENT_OF_KEYS = {"orders", "customers", "products", "sellers", "categories"}


def _check_mapping(t: Tables, parent: str, mapping: DataFrame) -> None:
    """Fail when two old keys map to one new key, or a new key equals a stored key that is not changed."""
    pk = PRIMARY_KEYS[parent][0]
    many = mapping.groupBy("new_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).count()
    if many:
        raise KeyCheckError(f"{parent}: two old keys map to one new key")
    unchanged = t[parent].select(F.col(pk).alias("new_key")).join(
        mapping.select(F.col("old_key").alias("new_key")), "new_key", "left_anti")
    if mapping.join(unchanged, "new_key", "left_semi").limit(1).count():
        raise KeyCheckError(f"{parent}: a new key equals an existing unchanged key")


def rekey(t: Tables, parent: str, mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Change keys of ``parent`` by ``mapping`` (old_key, new_key) and carry them into every referring column.

    Returns the new tables and a frame of rows changed per (table, column).
    Raises KeyCheckError (and changes nothing) on a key clash.
    """
    if parent not in PARENT_OF_KEYS:
        raise ValueError(parent)
    m = mapping.select("old_key", "new_key").filter(F.col("old_key").isNotNull())
    _check_mapping(t, parent, m)
    targets = [(parent, PRIMARY_KEYS[parent][0])] + [(r.child, r.column) for r in REFERENCES if r.parent == parent]
    if parent == "customers":  # orders find their person through the records
        targets.append(("customer_records", "customer_id"))
    new_tables: dict[str, DataFrame] = {}
    counts = []
    for table, column in targets:
        base = new_tables.get(table, t[table])
        j = base.join(m.withColumnRenamed("old_key", "_old"), F.col(column) == F.col("_old"), "left")
        changed = F.col("new_key").isNotNull()
        cols = [F.when(changed, F.col("new_key")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
                for c in t[table].columns]
        new_tables[table] = j.select(*cols, changed.alias("_changed_" + column))
        counts.append((table, column))
    out_counts = None
    for table, column in counts:
        c = new_tables[table].agg(F.count_if(F.col("_changed_" + column)).alias("rows_changed")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows_changed")
        out_counts = c if out_counts is None else out_counts.unionByName(c)
    final = {k: v.select(*t[k].columns) for k, v in new_tables.items()}
    return final, out_counts


def resolve_chains(spark: SparkSession, mapping: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Resolve chained key changes (a to b, b to c) to (old_id, final_id, hops).

    Pointer doubling: each round replaces a target that is itself an old id by
    that id's current target and adds the hops, so chains of length L resolve
    in about log2(L) rounds of one join each.  Lineage is cut every round with
    a checkpoint.  A cycle never resolves; it is detected when a target's hops
    exceed the number of pairs, and the job fails.
    """
    pairs = mapping.select(F.col("old_id"), F.col("new_id")).filter(F.col("old_id").isNotNull())
    dup = pairs.groupBy("old_id").count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise KeyCheckError("old ids must be distinct")
    n = pairs.count()
    olds = pairs.select(F.col("old_id").alias("_o"))
    cur = pairs.select("old_id", F.col("new_id").alias("final_id"), F.lit(1).alias("hops"))
    for _ in range(max_rounds):
        flagged = cur.join(olds, cur["final_id"] == olds["_o"], "left").withColumn("_open", F.col("_o").isNotNull()).drop("_o")
        flagged = flagged.checkpoint()
        open_rows = flagged.filter("_open")
        if open_rows.limit(1).count() == 0:
            return flagged.drop("_open")
        if open_rows.filter(F.col("hops") > n).limit(1).count():
            raise KeyCheckError("key changes contain a cycle")
        step = cur.select(F.col("old_id").alias("_via"), F.col("final_id").alias("_next"), F.col("hops").alias("_h"))
        cur = (flagged.join(step, flagged["final_id"] == step["_via"], "left")
               .select("old_id", F.coalesce("_next", "final_id").alias("final_id"),
                       (F.col("hops") + F.coalesce(F.col("_h"), F.lit(0))).alias("hops")))
    raise KeyCheckError("key chains did not resolve; a cycle is likely")
