"""Reports compared with reference SQL over the same extracts, in report order."""

import pytest

from marketlake.plans import reports, reports_sql
from marketlake.plans.warehouse import Warehouse
from tests.support import compare, duck

REPORTS = [
    "seller_revenue", "top_customers_by_spend", "seller_ratings", "orders_with_payments", "top_products",
    "late_deliveries", "top_customers_by_payment", "delivery_time_by_state", "sellers_within_radius",
    "sellers_within_radius_boxed",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark):
    from tests.support import data_dir

    src = data_dir(request.param)
    return Warehouse.from_extracts(spark, src), duck(src)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(setup, name):
    wh, con = setup
    ok, msg = compare(getattr(reports, name)(wh), con, getattr(reports_sql, name.upper()), ordered=True)
    assert ok, msg


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(setup, name):
    wh, _ = setup
    plan = getattr(reports, name)(wh)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
