"""Orders laid out by purchase time, so that a report on a period opens only the files of its months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import month_start
from marketlake.model import column_names, ddl
from marketlake.sources.fs import write_rows

LAYOUT_SCHEMA = ddl("orders") + ", purchase_date date, purchase_month date"
ORDER_LAYOUT_COLUMNS = column_names("orders") + ["purchase_month", "purchase_date"]


def with_purchase_partitions(orders: DataFrame) -> DataFrame:
    """Orders plus purchase_month (first day of month) and purchase_date."""
    return orders.withColumns({
        "purchase_month": month_start("order_purchase_timestamp"),
        "purchase_date": F.to_date("order_purchase_timestamp"),
    })


def write_orders_by_time(orders: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write orders partitioned by purchase month, sorted by status, time and customer within a month.

    Range partitioning on (month, status, time) splits a busy month across
    several tasks instead of sending it to one, and keeps each file's rows in
    layout order so file statistics let readers skip data.
    """
    df = with_purchase_partitions(orders)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["purchase_month", "order_status", "order_purchase_timestamp", "customer_id"]
    write_rows(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys), path, "purchase_month")


def read_orders_by_time(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LAYOUT_SCHEMA).parquet(path).select(*ORDER_LAYOUT_COLUMNS)


def in_months(laid_out: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of all months that [start, end] touches: exactly what the files of these months hold."""
    first, last = (F.trunc(F.lit(t).cast("timestamp_ntz").cast("date"), "month") for t in (start, end))
    return laid_out.filter((F.col("purchase_month") >= first) & (F.col("purchase_month") <= last))


def orders_in_period(laid_out: DataFrame, start: str, end: str, closed: bool = False) -> DataFrame:
    """Orders bought in [start, end) (or [start, end] when ``closed``) from the time layout.

    Adds predicates on the partition and date columns so the scan reads only
    matching months and skips row groups by date; the timestamp predicate alone
    prunes nothing.
    """
    ts = F.col("order_purchase_timestamp")
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    last = e if closed else e - F.expr("INTERVAL '0.000001' SECOND")
    months = (F.col("purchase_month") >= F.trunc(F.to_date(s), "month")) & (F.col("purchase_month") <= F.trunc(F.to_date(last), "month"))
    dates = (F.col("purchase_date") >= F.to_date(s)) & (F.col("purchase_date") <= F.to_date(last))
    return laid_out.filter(months & dates & (ts >= s) & (ts <= last))


def _measured(df: DataFrame) -> tuple[int, int]:
    """Rows that a plain filtered read returns, and files that its scan opens."""
    counted = df.agg(F.count("*"))
    rows = counted.collect()[0][0]
    scan = counted._jdf.queryExecution().executedPlan().collectLeaves().head()
    return rows, scan.metrics().apply("numFiles").value()


def period_scan(spark: SparkSession, laid_path: str, plain_path: str) -> DataFrame:
    """Read both copies of the orders month by month and compare what the reads open.

    One row per month with an order: its orders, and for the time layout and the
    plain copy the number of files opened and of all rows that these hold.
    """
    session = spark.newSession()  # without re-planning, a read's plan holds the counters of its own scan
    session.conf.set("spark.sql.adaptive.enabled", "false")
    laid = read_orders_by_time(session, laid_path)
    plain = session.read.schema(ddl("orders")).parquet(plain_path)
    plain_rows, all_files = _measured(plain)
    out = []
    months = laid.where("purchase_month is not null").select("purchase_month", F.add_months("purchase_month", 1).alias("next")).distinct()
    for month, following in months.collect():
        start, end = f"{month} 00:00:00", f"{following} 00:00:00"
        ts = F.col("order_purchase_timestamp")
        orders, laid_files = _measured(orders_in_period(laid, start, end))
        same, plain_files = _measured(plain.filter((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))))
        held, month_files = _measured(in_months(laid, start, start))
        if (same, plain_files, month_files) != (orders, all_files, laid_files):
            raise RuntimeError(f"{month}: the two copies differ, or a read opened files of another month")
        out.append((month, orders, held, laid_files, plain_rows, plain_files))
    return spark.createDataFrame(out, "month date, orders bigint, laid_rows bigint, laid_files bigint, plain_rows bigint, plain_files bigint")
