"""Merge a newer full extract into the stored warehouse: add new rows, replace changed ones, remove those that are gone.

The new extract goes through the same load rules as any other, parents first, so a row that a parent no longer
carries disappears with it.  Each table's new rows then meet the stored ones on their key, where hashes tell changed
rows from unchanged ones.  Files in which nothing changed stay part of the warehouse; only rows of the other files, and new
rows, are written.  The merged tables are published together, or not at all.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.model import PRIMARY_KEYS, column_names
from marketlake.operators.keys import assert_key, row_hashes
from marketlake.plans.warehouse import CUSTOMER_RECORDS, current_manifest, left_out, load_into, publish, read_table, source_fingerprint
from marketlake.sources.fs import write_rows

INSERTED, UPDATED, DELETED, UNCHANGED = CHANGES = ("inserted", "updated", "deleted", "unchanged")


def _as_list(paths: object) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _spelt(uri: str) -> str:
    """A file's address in one spelling: Spark writes ``file:/a`` or ``file:///a``."""
    scheme, rest = uri.split(":", 1)
    return f"{scheme}:/{rest.lstrip('/')}"


def _untouched(spark: SparkSession, table: str, paths: list[str], touched: set[str]) -> list[str]:
    """What stays of ``paths``: whole folders where no file is touched, else the other files one by one."""
    kept = []
    for path in paths:
        files = read_table(spark, table, path).inputFiles()
        rest = [f for f in files if _spelt(f) not in touched]
        kept += [path] if len(rest) == len(files) else map(unquote, rest)
    return kept


def merge_keyed(spark: SparkSession, table: str, rows: DataFrame, paths: list[str], folder: str) -> tuple[list[str], dict[str, int]]:
    """Bring a stored table with a key to the state of ``rows``; returns its new paths and the changes by kind.

    Rows of a key are equal if all their columns are, NULL equal to NULL.  ``folder`` takes what has to be written.
    """
    key, columns = PRIMARY_KEYS["customers" if table == CUSTOMER_RECORDS else table], rows.columns
    a, b = row_hashes(columns)
    assert_key(rows, key, table)
    new = rows.withColumns({"_new": F.lit(True), "_a": a, "_b": b})
    old = read_table(spark, table, paths)
    old = old.select(*[F.col(k).alias(f"_old_{k}") for k in key], a.alias("_old_a"), b.alias("_old_b"), F.col("_metadata.file_path").alias("_file"))
    met = new.join(old, reduce(and_, [F.col(k) == F.col(f"_old_{k}") for k in key]), "full")
    same = (F.col("_a") == F.col("_old_a")) & (F.col("_b") == F.col("_old_b"))
    change = F.when(F.col("_file").isNull(), INSERTED).when(F.col("_new").isNull(), DELETED).when(same, UNCHANGED).otherwise(UPDATED)
    met = met.select(*columns, "_file", change.alias("_change")).persist(StorageLevel.MEMORY_AND_DISK)
    counts, touched = dict.fromkeys(CHANGES, 0), set()
    for r in met.groupBy("_change", "_file").count().collect():  # a few rows for each stored file
        counts[r["_change"]] += r["count"]
        if r["_change"] in (UPDATED, DELETED):
            touched.add(r["_file"])
    if counts[INSERTED] or touched:
        moved = F.col("_change").isin(INSERTED, UPDATED) | (F.col("_change") == UNCHANGED) & F.col("_file").isin(list(touched))
        write_rows(met.where(moved).select(columns), folder)
        paths = [*_untouched(spark, table, paths, set(map(_spelt, touched))), folder]
    met.unpersist()
    return paths, counts


def merge_unkeyed(spark: SparkSession, table: str, rows: DataFrame, paths: list[str], folder: str) -> tuple[list[str], dict[str, int]]:
    """As `merge_keyed` for a table without a key: whole rows are compared, each copy counting once."""
    stored, columns = read_table(spark, table, paths), rows.columns
    both = stored.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionAll(rows.select(*columns, F.lit(0), F.lit(1)))
    per_row = both.groupBy(columns).agg(F.sum("_old").alias("old"), F.sum("_new").alias("new"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    inserted, deleted, unchanged = per_row.agg(
        total(F.greatest(F.col("new") - F.col("old"), F.lit(0))), total(F.greatest(F.col("old") - F.col("new"), F.lit(0))), total(F.least("old", "new"))).first()
    if deleted:
        write_rows(rows, folder)
        paths = [folder]
    elif inserted:
        write_rows(rows.exceptAll(stored), folder)
        paths = [*paths, folder]
    return paths, {INSERTED: inserted, UPDATED: 0, DELETED: deleted, UNCHANGED: unchanged}


def merge_extract(spark: SparkSession, src_dir: str, root: str) -> DataFrame:
    """Make the warehouse at ``root`` equal to a load of the full extracts in ``src_dir``; count the changes per table.

    Returns rows inserted (new key), updated (same key, other values), deleted (key gone) and unchanged.  A merge that was
    stopped resumes after its last finished table, and one repeated finds all rows unchanged and writes none.  A repeated or
    missing key in the new extract fails the merge, and the stored tables stay as they were.
    """
    manifest = current_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no warehouse at {root}")
    label = f"merge-{source_fingerprint(spark, src_dir)}"

    def store(table: str, rows: DataFrame, folder: str) -> tuple[list[str], dict]:
        name = "customers" if table == CUSTOMER_RECORDS else table
        merge = merge_keyed if name in PRIMARY_KEYS else merge_unkeyed
        paths, changes = merge(spark, table, rows.select(column_names(name)), _as_list(manifest["tables"][table]), folder)
        return paths, {"changes": changes}

    counts, paths = load_into(spark, src_dir, f"{root}/{label}-onto-{manifest['number']}", store=store)
    publish(spark, root, paths, note=label, audit=counts, replace=True, parked=left_out(counts))
    rows = [(c["table_name"], *(c["changes"][kind] for kind in CHANGES)) for c in counts]
    return spark.createDataFrame(rows, "table_name string, " + ", ".join(f"{kind} bigint" for kind in CHANGES))
