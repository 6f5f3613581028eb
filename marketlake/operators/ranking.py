"""Ordering helpers: explicit NULL placement, top-k and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of each group with their rank 1..k.

    A row_number filter lets Spark keep only k rows per group on each map-side
    partition before the shuffle, so a large group costs little to rank.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def count_smaller(df: DataFrame, column: str, into: str) -> DataFrame:
    """Add ``into``: how many rows of ``df`` have a strictly smaller ``column`` (which must not be NULL).

    Distinct values are dealt out by range, so many tasks rank them: each counts within its range, and one total
    per range says what lies before it.
    """
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    # kept, so that a lost task cannot draw the ranges anew
    ranged = counted.repartitionByRange(column).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_total")).select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    smaller = ranged.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(totals, "_range")
    return df.join(smaller.select(column, (F.col("_before") + F.col("_within")).alias(into)), column)
