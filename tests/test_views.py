"""Loads, cleaning, integrity and analytic jobs compared with reference SQL (order-insensitive)."""

import pytest

from marketlake import jobs
from marketlake.plans import views_sql
from tests.support import compare, data_dir, duck

VIEWS = [
    "load_categories", "load_sellers", "load_customers", "load_geolocation", "load_products", "load_orders",
    "load_order_items", "load_payments", "load_reviews", "null_normalize", "zip_pad_normalize", "product_measure_fill",
    "check_primary_key", "check_unique", "check_foreign_keys", "check_non_negative", "check_range", "orphan_breakdown",
    "customer_dangling_orders", "prefix_centroids", "order_delivery_durations", "order_value_totals",
    "payment_reconciliation", "unpaid_orders", "review_item_fanout", "seller_monthly_revenue",
    "category_revenue_translated", "payment_type_mix", "review_score_distribution", "order_status_by_month",
    "item_shipping_distance", "seller_scorecard", "state_flow_matrix", "customer_repeat_purchase", "cohort_retention",
    "freight_share_by_state", "geolocation_outliers", "seller_location_coverage", "monthly_kpis",
    "review_response_time", "top_products_by_month", "top_sellers_by_state", "order_item_facts", "sellers_near_customers", "integrity_report", "key_inventory", "quarantine_summary",
    "load_payments_cents", "customer_value_scores", "customer_address_history", "address_fill",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql(spark, src, name):
    d, con = src
    df = getattr(jobs, name)(spark, d)
    ok, msg = compare(df, con, getattr(views_sql, name.upper()))
    assert ok, msg
