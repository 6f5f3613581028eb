"""Runnable jobs: each takes a Spark session and the folder holding the raw extracts.

Report-style jobs build the loaded tables as lazy plans over the extracts
(``Warehouse.from_extracts``) and return a DataFrame; jobs that must write
(loads, layouts, snapshots, cascades) write under the session's work folder
(``spark.checkpoint.dir``) and return what they wrote or a summary of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import reports
from marketlake.plans.warehouse import Warehouse


def _wh(spark: SparkSession, src_dir: str) -> Warehouse:
    """The stored tables of the extracts: loaded once per work folder, then read from storage."""
    return stored_warehouse(spark, src_dir)


def _annotated(spark: SparkSession, src_dir: str) -> Warehouse:
    """Lazy plans over the extracts that keep every raw row with its load fate."""
    return Warehouse.from_extracts(spark, src_dir)


# Reports ------------------------------------------------------------------

def seller_revenue(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.seller_revenue(_wh(spark, src_dir))


def top_customers_by_spend(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.top_customers_by_spend(_wh(spark, src_dir))


def seller_ratings(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.seller_ratings(_wh(spark, src_dir))


def orders_with_payments(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.orders_with_payments(_wh(spark, src_dir))


def top_products(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.top_products(_wh(spark, src_dir))


def late_deliveries(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.late_deliveries(_wh(spark, src_dir))


def top_customers_by_payment(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.top_customers_by_payment(_wh(spark, src_dir))


def delivery_time_by_state(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.delivery_time_by_state(_wh(spark, src_dir))


def sellers_within_radius(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.sellers_within_radius(_wh(spark, src_dir))


def sellers_within_radius_boxed(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.sellers_within_radius_boxed(_wh(spark, src_dir))


# Cleaning views over raw extracts -------------------------------------------

def _raw(spark: SparkSession, src_dir: str, table: str) -> DataFrame:
    from marketlake.sources.extracts import read_extract

    return read_extract(spark, src_dir, table, with_seq=False)


def null_normalize(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import cleaning

    return cleaning.null_normalize_reviews(_raw(spark, src_dir, "reviews"))


def zip_pad_normalize(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import cleaning

    return cleaning.zip_pad_normalize(*[_raw(spark, src_dir, t) for t in ("sellers", "customers", "geolocation")])


def product_measure_fill(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import cleaning

    return cleaning.product_measure_fill(_raw(spark, src_dir, "products"))


def city_name_variants(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import cleaning

    return cleaning.city_name_variants(*[_raw(spark, src_dir, t) for t in ("sellers", "customers", "geolocation")])


# Integrity ----------------------------------------------------------------

def check_primary_key(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.model import PRIMARY_KEYS
    from marketlake.plans import integrity

    return integrity.check_primary_key({t: _raw(spark, src_dir, t) for t in PRIMARY_KEYS})


def check_unique(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import integrity

    return integrity.check_unique(_raw(spark, src_dir, "customers"))


def check_foreign_keys(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import integrity

    return integrity.check_foreign_keys(_wh(spark, src_dir))


def check_non_negative(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import integrity

    return integrity.check_non_negative(_wh(spark, src_dir))


def check_range(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import integrity

    return integrity.check_range(_wh(spark, src_dir))


def integrity_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Write the report on all declared rules, and return what was written."""
    from marketlake.plans import integrity
    from marketlake.session import new_run_dir

    path = new_run_dir(spark, "integrity-report")
    report = integrity.integrity_report(_wh(spark, src_dir))
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def orphan_breakdown(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import integrity

    return integrity.orphan_breakdown(_annotated(spark, src_dir).annotated)


def key_inventory(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import integrity

    wh = _annotated(spark, src_dir)
    return integrity.key_inventory(wh.annotated, wh)


def customer_dangling_orders(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import integrity

    return integrity.customer_dangling_orders(_wh(spark, src_dir))


def quarantine_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import integrity

    return integrity.quarantine_summary(_annotated(spark, src_dir).annotated)


# Analytic views -----------------------------------------------------------

def order_delivery_durations(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.order_delivery_durations(_wh(spark, src_dir))


def order_value_totals(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.order_value_totals(_wh(spark, src_dir))


def payment_reconciliation(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.payment_reconciliation(*[_raw(spark, src_dir, t) for t in ("orders", "order_items", "payments")])


def unpaid_orders(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.unpaid_orders(_wh(spark, src_dir))


def review_item_fanout(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.review_item_fanout(_wh(spark, src_dir))


def seller_monthly_revenue(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.seller_monthly_revenue(_wh(spark, src_dir))


def category_revenue_translated(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.category_revenue_translated(_wh(spark, src_dir))


def payment_type_mix(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.payment_type_mix(_wh(spark, src_dir))


def review_score_distribution(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.review_score_distribution(_wh(spark, src_dir))


def order_status_by_month(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.order_status_by_month(_wh(spark, src_dir))


def item_shipping_distance(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.item_shipping_distance(_wh(spark, src_dir))


def seller_scorecard(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.seller_scorecard(_wh(spark, src_dir))


def state_flow_matrix(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.state_flow_matrix(_wh(spark, src_dir))


def cohort_retention(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.cohort_retention(_wh(spark, src_dir))


def products_bought_together(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import baskets
    from marketlake.session import work_root

    work_root(spark)  # sets the checkpoint folder
    return baskets.products_bought_together(_wh(spark, src_dir))


def customer_repeat_purchase(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.customer_repeat_purchase(_wh(spark, src_dir))


def customer_value_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.customer_value_scores(_wh(spark, src_dir))


def customer_address_history(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.customer_address_history(_wh(spark, src_dir))


def address_fill(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.address_fill(_wh(spark, src_dir))


def freight_share_by_state(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.freight_share_by_state(_wh(spark, src_dir))


def geolocation_outliers(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.geolocation_outliers(_wh(spark, src_dir))


def seller_location_coverage(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.seller_location_coverage(_wh(spark, src_dir))


def monthly_kpis(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.monthly_kpis(_wh(spark, src_dir))


def review_response_time(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.review_response_time(_wh(spark, src_dir))


def top_products_by_month(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.top_products_by_month(_wh(spark, src_dir))


def top_sellers_by_state(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import insights

    return insights.top_sellers_by_state(_wh(spark, src_dir))


# Approximate and sampled views ---------------------------------------------

def approx_distinct_buyers(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import approx

    return approx.approx_distinct_buyers(_wh(spark, src_dir))


def approx_delivery_quantiles(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import approx

    return approx.approx_delivery_quantiles(_wh(spark, src_dir))


def approx_price_quantiles_by_category(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import approx

    return approx.approx_price_quantiles_by_category(_wh(spark, src_dir))


def approx_top_sellers(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import approx

    return approx.approx_top_sellers(_wh(spark, src_dir))


def sample_orders_by_state(spark: SparkSession, src_dir: str) -> DataFrame:
    from marketlake.plans import approx

    return approx.sample_orders_by_state(_wh(spark, src_dir))


# Loads and storage ----------------------------------------------------------

def warehouse_root(spark: SparkSession, src_dir: str) -> str:
    """The warehouse folder for one set of extracts under the session's work folder."""
    from marketlake.plans.warehouse import source_fingerprint
    from marketlake.session import work_root

    return f"{work_root(spark)}/warehouse-{source_fingerprint(spark, src_dir)}"


def stored_warehouse(spark: SparkSession, src_dir: str) -> Warehouse:
    """Load the extracts once per work folder (resuming if stopped) and read the stored tables."""
    from marketlake.plans.warehouse import load_all as _load_all

    root = warehouse_root(spark, src_dir)
    _load_all(spark, src_dir, root)
    return Warehouse.read(spark, root)


def load_all(spark: SparkSession, src_dir: str) -> DataFrame:
    """Load all nine extracts into a new warehouse folder and return the audit."""
    from marketlake.plans.warehouse import load_all as _load_all
    from marketlake.session import new_run_dir

    return _load_all(spark, src_dir, new_run_dir(spark, "warehouse"))


def load_all_constrained(spark: SparkSession, src_dir: str) -> DataFrame:
    """Load a new warehouse on which every declared rule holds and return the audit."""
    from marketlake.plans.warehouse import load_all as _load_all
    from marketlake.session import new_run_dir

    return _load_all(spark, src_dir, new_run_dir(spark, "constrained"), constrained=True)


def load_all_with_quarantine(spark: SparkSession, src_dir: str) -> DataFrame:
    """Load all nine extracts into a new warehouse folder and return every quarantined row."""
    from marketlake.plans.warehouse import load_all as _load_all, stored_quarantine
    from marketlake.session import new_run_dir

    root = new_run_dir(spark, "warehouse")
    _load_all(spark, src_dir, root)
    return stored_quarantine(spark, root)


def load_payments_cents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Payments of stored orders with their cents."""
    from marketlake.plans.warehouse import load_payments_with_cents
    from marketlake.session import new_run_dir

    return load_payments_with_cents(spark, src_dir, stored_warehouse(spark, src_dir)["orders"], new_run_dir(spark, "payments_cents"))


def load_categories(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["categories"]


def load_sellers(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["sellers"]


def load_customers(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["customers"]


def load_geolocation(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["geolocation"]


def load_products(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["products"]


def load_orders(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["orders"]


def load_order_items(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["order_items"]


def load_payments(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["payments"]


def load_reviews(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_warehouse(spark, src_dir)["reviews"]


def warehouse_rebuild(spark: SparkSession, src_dir: str) -> DataFrame:
    """Reload everything into a new version of the extracts' warehouse and return the audit."""
    from marketlake.plans import storage

    root = warehouse_root(spark, src_dir)
    stored_warehouse(spark, src_dir)
    return storage.warehouse_rebuild(spark, src_dir, root)


def load_restart(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stop a load part-way, resume it, and compare each table with an uninterrupted load."""
    from marketlake.plans import storage
    from marketlake.session import new_run_dir

    return storage.load_restart(spark, src_dir, new_run_dir(spark, "restarted"), new_run_dir(spark, "uninterrupted"))


def prefix_centroids(spark: SparkSession, src_dir: str) -> DataFrame:
    """The centroid table that the load stores for distance reports."""
    return stored_warehouse(spark, src_dir)["prefix_centroids"]


def order_item_facts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Write the wide item fact table partitioned by purchase month and return it as stored."""
    from marketlake.plans import insights
    from marketlake.session import new_run_dir

    path = f"{new_run_dir(spark, 'facts')}/order_item_facts"
    facts = insights.order_item_facts(stored_warehouse(spark, src_dir))
    (facts.withColumn("purchase_month", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
     .repartitionByRange("purchase_month", "order_id").write.partitionBy("purchase_month").parquet(path))
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def layout_by_time(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rewrite stored orders by purchase month and return the laid-out copy."""
    from marketlake.plans import time_layout
    from marketlake.session import new_run_dir

    path = f"{new_run_dir(spark, 'orders_by_time')}/orders"
    time_layout.write_orders_by_time(stored_warehouse(spark, src_dir)["orders"], path)
    return time_layout.read_orders_by_time(spark, path)


def layout_period_scan(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store loaded orders by time and in file order, and compare what a read of each month opens."""
    from marketlake.operators.keys import Exceptions
    from marketlake.plans import loads, time_layout
    from marketlake.session import new_run_dir
    from marketlake.sources.extracts import SEQ, read_extract
    from marketlake.sources.fs import write_rows

    base, wh, exceptions = new_run_dir(spark, "period_scan"), stored_warehouse(spark, src_dir), Exceptions()
    orders = loads.annotate_orders(read_extract(spark, src_dir, "orders"), wh.customer_records, exceptions)
    write_rows(loads.stored(orders.orderBy(SEQ), "orders"), f"{base}/plain")
    exceptions.release()
    time_layout.write_orders_by_time(wh["orders"], f"{base}/laid")
    return time_layout.period_scan(spark, f"{base}/laid", f"{base}/plain")


def layout_by_key(spark: SparkSession, src_dir: str) -> DataFrame:
    """Bucket items, payments and reviews alike by order id and return their counts."""
    from marketlake.plans import storage
    from marketlake.session import new_run_dir

    return storage.layout_by_key(spark, stored_warehouse(spark, src_dir), new_run_dir(spark, "by_order"))


def snapshot_export(spark: SparkSession, src_dir: str) -> DataFrame:
    """Copy every stored table to a time-stamped snapshot and return its manifest."""
    from marketlake.plans import storage
    from marketlake.session import new_run_dir

    return storage.snapshot_export(spark, stored_warehouse(spark, src_dir), new_run_dir(spark, "snapshots"))


def bi_extract(spark: SparkSession, src_dir: str) -> DataFrame:
    """Publish the seven BI tables to a separate target and return their row counts."""
    from marketlake.plans import storage
    from marketlake.session import new_run_dir

    return storage.bi_extract(spark, stored_warehouse(spark, src_dir), new_run_dir(spark, "bi"))


# Maintenance ------------------------------------------------------------------

def delete_orders_cascade(spark: SparkSession, src_dir: str) -> DataFrame:
    """Purge canceled orders with their items, payments and reviews, as a new warehouse version."""
    from marketlake.plans import maintenance
    from marketlake.plans.warehouse import write_version
    from marketlake.session import new_run_dir

    wh = stored_warehouse(spark, src_dir)
    doomed = wh["orders"].filter(F.col("order_status") == "canceled").select("order_id")
    after = write_version(spark, wh, maintenance.delete_orders(wh, doomed), new_run_dir(spark, "purged"), "delete canceled orders")
    return maintenance.change_counts(wh, {t: after[t] for t in ("orders", *maintenance.ORDER_CHILDREN)})


def delete_restrict_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Try to delete sellers that have no location sample; list what blocks it (delete only if nothing does)."""
    from marketlake.plans import insights, maintenance
    from marketlake.plans.warehouse import write_version
    from marketlake.session import new_run_dir

    wh = stored_warehouse(spark, src_dir)
    keys = insights.seller_location_coverage(wh).select("seller_id")
    blockers, new_parent = maintenance.delete_restricted(wh, "sellers", keys)
    if new_parent is not None:
        write_version(spark, wh, {"sellers": new_parent}, new_run_dir(spark, "sellers_pruned"), "delete unlocated sellers")
    return blockers


def update_key_cascade(spark: SparkSession, src_dir: str) -> DataFrame:
    """Re-key orders bought before 2017 as legacy ids and carry the new ids into items, payments and reviews."""
    from marketlake.plans import maintenance
    from marketlake.plans.warehouse import write_version
    from marketlake.session import new_run_dir

    wh = stored_warehouse(spark, src_dir)
    legacy = wh["orders"].filter(F.col("order_purchase_timestamp") < F.lit("2017-01-01 00:00:00").cast("timestamp_ntz"))
    mapping = legacy.select(F.col("order_id").alias("old_key"), F.concat(F.lit("legacy-"), F.col("order_id")).alias("new_key"))
    new_tables, counts = maintenance.rekey(wh, "orders", mapping)
    counts = counts.checkpoint()
    write_version(spark, wh, new_tables, new_run_dir(spark, "rekeyed"), "legacy order ids")
    return counts


# Streaming ------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    from marketlake.session import new_run_dir

    base = new_run_dir(spark, label)
    return f"{base}/target", f"{base}/checkpoint"


def stream_orders_ingest(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stream the orders extract into an orders table, dropping unknown customers."""
    from marketlake.sources.extracts import extract_path
    from marketlake.streaming import jobs as sj, sinks

    wh = stored_warehouse(spark, src_dir)
    target, ck = _stream_dirs(spark, "stream_orders")
    sj.orders_ingest(spark, extract_path(src_dir, "orders"), wh.customer_records, target, ck)
    return sinks.read_appended(spark, f"{target}/orders", sj.RESULT_SCHEMAS["orders"])


def stream_reviews_dedup(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stream the reviews extract, writing the first row ever seen per review id."""
    from marketlake.sources.extracts import extract_path
    from marketlake.streaming import jobs as sj, sinks

    wh = stored_warehouse(spark, src_dir)
    target, ck = _stream_dirs(spark, "stream_reviews")
    sj.reviews_dedup(spark, extract_path(src_dir, "reviews"), wh["orders"], target, ck)
    return sinks.read_appended(spark, f"{target}/reviews", sj.RESULT_SCHEMAS["reviews"])


def stream_seller_revenue(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stream order items and keep revenue per seller current."""
    from marketlake.sources.extracts import extract_path
    from marketlake.streaming import jobs as sj, sinks

    wh = stored_warehouse(spark, src_dir)
    target, ck = _stream_dirs(spark, "stream_seller_revenue")
    sj.seller_revenue(spark, extract_path(src_dir, "order_items"), wh["orders"], wh["products"], wh["sellers"], target, ck)
    return sinks.read_result(spark, target, sj.RESULT_SCHEMAS["seller_revenue"])


def stream_daily_orders(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stream raw orders and keep a running count per purchase date."""
    from marketlake.sources.extracts import extract_path
    from marketlake.streaming import jobs as sj, sinks

    target, ck = _stream_dirs(spark, "stream_daily_orders")
    sj.daily_orders(spark, extract_path(src_dir, "orders"), target, ck)
    return sinks.read_result(spark, target, sj.RESULT_SCHEMAS["daily_orders"])


def stream_hourly_orders_watermarked(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stream raw orders and emit closed purchase hours one day behind the latest purchase time."""
    from marketlake.sources.extracts import extract_path
    from marketlake.streaming import jobs as sj, sinks

    target, ck = _stream_dirs(spark, "stream_hourly_orders")
    sj.hourly_orders_watermarked(spark, extract_path(src_dir, "orders"), target, ck)
    return sinks.read_appended(spark, target, sj.RESULT_SCHEMAS["hourly_orders"])


def stream_payment_totals(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stream payments and keep each loaded order's payment count and total."""
    from marketlake.sources.extracts import extract_path
    from marketlake.streaming import jobs as sj, sinks

    wh = stored_warehouse(spark, src_dir)
    target, ck = _stream_dirs(spark, "stream_payment_totals")
    sj.payment_totals(spark, extract_path(src_dir, "payments"), wh["orders"], target, ck)
    return sinks.read_result(spark, target, sj.RESULT_SCHEMAS["payment_totals"])


def stream_late_delivery_alerts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stream orders and emit one alert per loaded order delivered after its estimate."""
    from marketlake.sources.extracts import extract_path
    from marketlake.streaming import jobs as sj, sinks

    wh = stored_warehouse(spark, src_dir)
    target, ck = _stream_dirs(spark, "stream_late_alerts")
    sj.late_delivery_alerts(spark, extract_path(src_dir, "orders"), wh.customer_records, target, ck)
    return sinks.read_appended(spark, target, sj.RESULT_SCHEMAS["late_alerts"])


def stream_geolocation_centroids(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stream location samples and keep per-prefix centroids current."""
    from marketlake.sources.extracts import extract_path
    from marketlake.streaming import jobs as sj, sinks

    target, ck = _stream_dirs(spark, "stream_centroids")
    sj.geolocation_centroids(spark, extract_path(src_dir, "geolocation"), target, ck)
    return sinks.read_result(spark, target, sj.RESULT_SCHEMAS["centroids"])


# Models -----------------------------------------------------------------------

def _model_path(spark: SparkSession, label: str) -> str:
    from marketlake.session import new_run_dir

    return f"{new_run_dir(spark, label)}/model"


def late_delivery_model(spark: SparkSession, src_dir: str) -> DataFrame:
    """Train on orders bought before 2018 and score later delivered orders for lateness."""
    from marketlake.plans import models

    return models.late_delivery_model(_wh(spark, src_dir), model_path=_model_path(spark, "late_model")).checkpoint()


def review_score_model(spark: SparkSession, src_dir: str) -> DataFrame:
    """Train on reviews created before April 2018 and score later ones for a poor score."""
    from marketlake.plans import models

    return models.review_score_model(_wh(spark, src_dir), model_path=_model_path(spark, "review_model")).checkpoint()


def freight_value_model(spark: SparkSession, src_dir: str) -> DataFrame:
    """Train on items of orders before 2018 and predict freight for later items."""
    from marketlake.plans import models

    return models.freight_value_model(_wh(spark, src_dir), model_path=_model_path(spark, "freight_model")).checkpoint()


def seller_location_clusters(spark: SparkSession, src_dir: str) -> DataFrame:
    """Cluster located sellers into eight geographic groups with a hub each."""
    from marketlake.plans import models

    return models.seller_location_clusters(_wh(spark, src_dir), model_path=_model_path(spark, "seller_clusters")).checkpoint()


def sellers_near_customers(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per customer: sellers within 50 km and the nearest seller."""
    from marketlake.plans import insights

    return insights.sellers_near_customers(_wh(spark, src_dir))
