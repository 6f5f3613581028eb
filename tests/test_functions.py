"""Hand-computed cases for the column expressions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.functions import (
    canonical_city,
    decimal_text,
    elapsed_days,
    exact_mean_2dp,
    is_valid_prefix,
    measure_to_int,
    money_cents,
    null_if_missing,
    whole_units,
    zip_pad,
)


def test_zip_pad_and_validity(spark):
    df = spark.createDataFrame([("1037",), ("123456",), ("1037.0",), (" 1037",), ("01037",), (None,)], "p string")
    rows = df.select(zip_pad("p").alias("z"), is_valid_prefix(zip_pad("p")).alias("v")).collect()
    assert [(r.z, r.v) for r in rows] == [
        ("01037", True), ("123456", False), ("1037.0", False), (" 1037", False), ("01037", True), (None, None)]


def test_missing_tokens_are_exact(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("",), ("null",), ("São",)], "t string")
    assert [r.t for r in df.select(null_if_missing("t").alias("t")).collect()] == [None, " NA", "na", None, None, "São"]


def test_measures_truncate_toward_zero(spark):
    df = spark.createDataFrame([(None,), (40.0,), (40.9,), (-2.7,), (float("nan"),), (3e9,)], "m double")
    assert [r.m for r in df.select(measure_to_int("m").alias("m")).collect()] == [0, 40, 40, -2, 0, None]


def test_whole_units_round_half_away_and_fit_smallint(spark):
    df = spark.createDataFrame([(10.5,), (2.49,), (-0.5,), (32767.5,), (32767.49,), (None,)], "v double")
    assert [r.v for r in df.select(whole_units("v").alias("v")).collect()] == [11, 2, -1, None, 32767, None]


def test_money_cents(spark):
    df = spark.createDataFrame([(2.675,), (10.0,), (123456789.5,), (None,)], "v double")
    assert [r.v for r in df.select(money_cents("v").alias("v")).collect()] == [Decimal("2.68"), Decimal("10.00"), None, None]


def test_exact_mean_rounds_once(spark):
    df = spark.createDataFrame([(202, 201), (3, 2), (-3, 2), (201, 200), (5, 0)], "s long, n long")
    got = [r.m for r in df.select(exact_mean_2dp("s", "n").alias("m")).collect()]
    assert got == [Decimal("1.00"), Decimal("1.50"), Decimal("-1.50"), Decimal("1.01"), None]


def test_elapsed_days_ignore_daylight_saving(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2017, 10, 15), dt.datetime(2017, 10, 16)),
                                    (dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2, 12))], "a timestamp_ntz, b timestamp_ntz")
        assert [r.d for r in df.select(elapsed_days("a", "b").alias("d")).collect()] == [1.0, 1.5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_decimal_text_shortest_form(spark):
    df = spark.createDataFrame([(40.9,), (1e10,), (32768.5,), (-2.0,), (float("nan"),), (1.25e-7,), (-1.5e20,)], "v double")
    assert [r.t for r in df.select(decimal_text("v").alias("t")).collect()] == ["40.9", "10000000000.0", "32768.5", "-2.0", "nan", "0.000000125", "-150000000000000000000.0"]


@pytest.mark.parametrize("raw,canon", [("  SÃO  Rita ", "sao rita"), ("São Paulo", "sao paulo"), ("SAO\tPAULO", "sao paulo")])
def test_canonical_city(spark, raw, canon):
    df = spark.createDataFrame([(raw,)], "c string")
    assert df.select(canonical_city(F.col("c")).alias("c")).first().c == canon


def test_filters_on_city_names_stay_above_distinct_spellings(spark):
    spellings = spark.createDataFrame([("A",), ("A",), ("B",)], "c string").distinct()
    plan = spellings.select(canonical_city("c").alias("name")).filter("name <> 'b'")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.rfind("ArrowEvalPython") < plan.find("Aggregate")


def test_means_are_rounded_once_and_prefixes_have_no_line_break(spark):
    from decimal import Decimal

    from marketlake.functions.numeric import exact_mean_2dp
    from marketlake.functions.text import is_valid_prefix

    df = spark.createDataFrame([(4004999999, 1000000000, "12345\n"), (-801, 200, "12345"), (1, 0, "1234")], "t long, n long, p string")
    got = [tuple(r) for r in df.select(exact_mean_2dp("t", "n"), is_valid_prefix("p")).collect()]
    assert got == [(Decimal("4.00"), False), (Decimal("-4.01"), True), (None, False)]
