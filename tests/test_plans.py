"""Plan checks: no Python UDFs and no nested-loop or cartesian joins in the report plans."""

from __future__ import annotations

import pytest

from shoplake import jobs
from tests.conftest import data_dir

LAZY_JOBS = [
    "current_orders", "sales_daily", "sales_weekly", "sales_monthly", "sales_by_status",
    "sales_by_product", "sales_by_region", "new_vs_returning_monthly", "cohort_retention",
    "delivery_performance", "top_products_monthly", "customer_report", "customer_segment_counts",
    "duplicate_emails", "session_summary", "conversion_funnel_daily", "product_funnel",
    "abandoned_carts", "late_arrivals", "demand_lines", "demand_daily", "demand_weekly",
    "demand_monthly", "budget_vs_actual", "inventory_turnover", "demand_forecast",
    "negative_stock_check", "promo_orders", "promo_performance", "promo_timeline",
    "promo_customer_type", "promo_product_mix", "promo_top_products", "promo_report",
    "check_not_null", "check_unique", "check_range", "quality_summary", "source_freshness",
    "referential_integrity", "approx_daily_visitors", "approx_order_value_quantiles",
    "approx_top_viewed_products",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
             "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_stays_in_the_jvm_with_equi_joins(spark, name, capsys):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    plan = physical_plan(df, capsys)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"


def test_windowed_report_pushes_the_window_into_the_scan(spark, capsys):
    plan = physical_plan(jobs.demand_daily(spark, data_dir("sf0.01")), capsys)
    assert "GreaterThanOrEqual(created_at" in plan
    assert "Or(IsNull(_fivetran_deleted)" in plan
