"""Cleaning views over raw extracts: missing tokens, postal prefixes, product measures, city names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import canonical_city, is_valid_prefix, measure_to_int, null_if_missing, zip_pad
from marketlake.model import MISSING_TOKENS, PREFIX_COLUMN, PRODUCT_MEASURES


def null_normalize(df: DataFrame) -> DataFrame:
    """Every string column whose value is a missing token becomes NULL; all else unchanged.

    Idempotent: a NULL stays NULL and other values are untouched.
    """
    return df.select(*[null_if_missing(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def null_normalize_reviews(raw_reviews: DataFrame) -> DataFrame:
    cols = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
            "review_creation_date", "review_answer_timestamp"]
    return null_normalize(raw_reviews.select(*cols))


def zip_pad_normalize(sellers: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per distinct raw prefix across the three tables: padded form, validity, uses.

    Each table is counted by prefix first (partial aggregation), so only
    distinct prefixes cross the shuffle.
    """
    counted = None
    for table, df in (("sellers", sellers), ("customers", customers), ("geolocation", geolocation)):
        part = df.select(F.col(PREFIX_COLUMN[table]).alias("raw_prefix")).filter(F.col("raw_prefix").isNotNull())
        counted = part if counted is None else counted.unionByName(part)
    agg = counted.groupBy("raw_prefix").agg(F.count(F.lit(1)).alias("uses"))
    padded = zip_pad(F.col("raw_prefix"))
    return agg.select("raw_prefix", padded.alias("padded"), is_valid_prefix(padded).alias("valid"), "uses")


def product_measure_fill(raw_products: DataFrame) -> DataFrame:
    """Seven measures as integers: NULL or NaN to 0, truncated toward zero, NULL outside int range."""
    return raw_products.select("product_id", *[measure_to_int(m).alias(m) for m in PRODUCT_MEASURES])


def city_name_variants(sellers: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Canonical city names with two or more distinct raw spellings across the three tables.

    Rows are first counted per raw spelling; the canonical form (a Python
    helper for Unicode decomposition) is then computed once per spelling.
    """
    spellings = None
    for col, df in (("seller_city", sellers), ("customer_city", customers), ("geolocation_city", geolocation)):
        part = df.select(F.col(col).alias("raw"))
        spellings = part if spellings is None else spellings.unionByName(part)
    spellings = spellings.filter(F.col("raw").isNotNull() & ~F.col("raw").isin(list(MISSING_TOKENS)))
    per_spelling = spellings.groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
    canon = per_spelling.withColumn("canonical", canonical_city(F.col("raw")))
    return (
        canon.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
        .filter(F.col("variants") >= 2)
        .select("canonical", "variants", F.col("rows").cast("bigint"))
    )
