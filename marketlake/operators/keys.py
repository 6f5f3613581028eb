"""Key operators: violations, first-wins marking and parent matching."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class KeyCheckError(ValueError):
    """A table's primary key repeats or is NULL; nothing was written."""


class Exceptions:
    """Keeps small tables of keys that break a rule, so that the rows of a large table meet them without a shuffle.

    They stay until ``release``.
    """

    MOST = 2_000_000  # keys, packed or hashed, that every executor can hold

    def __init__(self):
        self._kept: list[DataFrame] = []

    def few(self, keys: DataFrame) -> DataFrame | None:
        """``keys`` computed and marked for broadcast, or None if there are too many."""
        keys = keys.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(keys)
        return F.broadcast(keys) if keys.count() <= self.MOST else None

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()


def key_text(cols: Sequence[str]) -> Column:
    """Key as text, composite parts joined by '|', a NULL part as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def packed_key(key: str | Column) -> Column:
    """A text key in fewer bytes to shuffle or hold: an id of lower-case hexadecimal digits takes half its length.

    Different keys stay different, as the first byte tells whether digits were packed.
    """
    key = F.col(key) if isinstance(key, str) else key
    digits = F.unhex(key)
    return F.when(F.lower(F.hex(digits)) == key, F.concat(F.lit(b"\x01"), digits)).otherwise(F.concat(F.lit(b"\x00"), key.cast("binary")))


def row_hashes(cols: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row, which together tell different rows apart; NULLs count by their place."""
    nulls = [F.col(c).isNull() for c in cols]
    return [F.xxhash64(*cols, *nulls), F.xxhash64(*nulls, *reversed(list(cols)))]


def table_fingerprint(df: DataFrame) -> tuple[int, str]:
    """Row count and fingerprint of a table: equal for equal rows, repeats counted, in any order."""
    first, second = (F.sum(h.cast("decimal(20,0)")) for h in row_hashes(df.columns))
    row = df.agg(F.count("*").alias("rows"), first.alias("a"), second.alias("b")).first()
    return row["rows"], f"{row['rows']}:{row['a']}:{row['b']}"


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part, with their row counts.

    Partial aggregation combines rows of a hot key before the shuffle.
    """
    key = list(key)
    any_null = F.greatest(*[F.col(c).isNull() for c in key]) if len(key) > 1 else F.col(key[0]).isNull()
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter((F.col("rows") > 1) | any_null)


def assert_key(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise KeyCheckError when ``key`` repeats or is NULL in ``df``.

    Keys are compared themselves only if a NULL or a repeated hash, much shorter to shuffle, gives a reason.
    """
    any_null = reduce(or_, [F.col(c).isNull() for c in key])
    hashes = df.groupBy(F.xxhash64(*key).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"), F.max(any_null).alias("_null"))
    if hashes.filter("_rows > 1 OR _null").isEmpty():
        return
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{[r[c] for c in key]} x{r['rows']}" for r in bad)
        raise KeyCheckError(f"{table}: key {'+'.join(key)} repeats or is NULL: {shown}")


def first_in_order(df: DataFrame, key: str, order: str) -> DataFrame:
    """(key, order) of the first row per non-NULL key, ordered by ``order``.

    Planned as a row_number filter, which Spark trims to one row per key on
    the map side before shuffling, so a key holding a large share of rows
    does not land in a single task.
    """
    w = Window.partitionBy(key).orderBy(order)
    return (
        df.filter(F.col(key).isNotNull())
        .select(key, order)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def mark_first(df: DataFrame, key: str, order: str, eligible: Column, flag: str = "_first",
               exceptions: Exceptions | None = None) -> DataFrame:
    """Add boolean ``flag``: True on the first eligible row per key in ``order``.

    Rows that are not eligible, or have a NULL key, get NULL.  The join back
    is on (key, order), which is unique per row, so it spreads evenly however
    skewed ``key`` is.  With ``exceptions``, only keys whose hash repeats are looked up,
    and whole rows stay where they are if these are few.
    """
    if exceptions:
        named = df.filter(eligible & F.col(key).isNotNull()).select(key, order, F.xxhash64(key).alias("_hash"))
        repeated = exceptions.few(named.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_hash"))
        if repeated is not None:
            # a hash tells the places of a key's few rows apart, and is shorter to hold than the name of a file
            firsts = first_in_order(named.join(repeated, "_hash", "left_semi"), key, order)
            firsts = exceptions.few(firsts.select(packed_key(key).alias("_key"), F.xxhash64(order).alias("_first_at")))
            if firsts is not None:
                joined = df.join(firsts, packed_key(key) == F.col("_key"), "left")
                first = F.when(eligible & F.col(key).isNotNull(), F.coalesce(F.xxhash64(order) == F.col("_first_at"), F.lit(True)))
                return joined.withColumn(flag, first).drop("_key", "_first_at")
    firsts = first_in_order(df.filter(eligible), key, order).withColumn(flag, F.lit(True))
    joined = df.join(firsts, on=[key, order], how="left")
    return joined.withColumn(flag, F.when(eligible & F.col(key).isNotNull(), F.coalesce(F.col(flag), F.lit(False))))


def flag_parent(df: DataFrame, column: str, parent_keys: DataFrame, parent_column: str, flag: str,
                exceptions: Exceptions | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``df[column]`` equals some parent key exactly; NULL never matches.

    Parent keys are unique, which the loads check.  Joining them as they are, without another aggregation
    below the join, lets adaptive execution split the partition of a key that very many rows share.
    With ``exceptions``, only keys without a parent are looked up, and whole rows stay where they are if these are few.
    """
    if exceptions:
        offered = df.select(packed_key(column).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
        missing = exceptions.few(offered.join(parent_keys.select(packed_key(parent_column).alias("_pk")), "_pk", "left_anti"))
        if missing is not None:
            out = df.join(missing, packed_key(df[column]) == missing["_pk"], "left")
            return out.withColumn(flag, F.col(column).isNotNull() & F.col("_pk").isNull()).drop("_pk")
    keys = parent_keys.select(F.col(parent_column).alias("_pk"), F.lit(True).alias(flag)).filter(F.col("_pk").isNotNull())
    out = df.join(keys, df[column] == keys["_pk"], "left").drop("_pk")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
