"""Laws between reports, the data-test summary and the whole build."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.plans import inventory
from shoplake.sources.tables import TableStore
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_weekly_sums_equal_daily_sums(spark, scale):
    daily = jobs.sales_daily(spark, data_dir(scale)).where("date_period is not null")
    daily = daily.withColumn("week", F.trunc(F.to_date("date_period"), "week").cast("timestamp_ntz"))
    by_week = {r.week: r.s for r in daily.groupBy("week").agg(F.sum("total_sales").alias("s")).collect()}
    weekly = {r.week_start: r.total_sales
              for r in jobs.sales_weekly(spark, data_dir(scale)).where("week_start is not null").collect()}
    assert set(by_week) == set(weekly)
    for k in weekly:
        assert weekly[k] == pytest.approx(by_week[k], rel=1e-9, abs=1e-6) or (weekly[k] is None)


@pytest.mark.parametrize("scale", SCALES)
def test_segment_counts_sum_to_report_rows(spark, scale):
    report_rows = jobs.customer_report(spark, data_dir(scale)).count()
    counts = jobs.customer_segment_counts(spark, data_dir(scale)).agg(F.sum("customers")).first()[0]
    assert counts == report_rows


@pytest.mark.parametrize("scale", SCALES)
def test_new_plus_returning_equals_buyers(spark, scale):
    b = jobs.Build(spark, data_dir(scale))
    buyers = (b.orders().where("user_id is not null")
              .groupBy(F.trunc(F.to_date("created_at"), "month").cast("timestamp_ntz").alias("month"))
              .agg(F.count_distinct("user_id").alias("n")))
    want = {r.month: r.n for r in buyers.collect()}
    got = {r.month: r.new_customers + r.returning_customers
           for r in jobs.new_vs_returning_monthly(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_size_bands_cover_every_promo_order_row(spark, scale):
    b = jobs.Build(spark, data_dir(scale))
    rows = Counter()
    for r in jobs._promo_orders(b).groupBy("promo_id", "promo_discount_percent", "promo_status").count().collect():
        rows[(r.promo_id, r.promo_discount_percent, r.promo_status)] = r["count"]
    for r in jobs.promo_performance(spark, data_dir(scale)).collect():
        key = (r.promo_id, r.discount_percentage, r.promo_status)
        assert r.small_orders + r.medium_orders + r.large_orders == rows[key]


@pytest.mark.parametrize("scale", SCALES)
def test_alerts_are_the_critical_rows_of_the_report(spark, scale, tmp_path):
    store = str(tmp_path / "store")
    report = jobs.inventory_report(spark, data_dir(scale), store_root=store)
    alerts = jobs.inventory_alerts(spark, data_dir(scale), store_root=store).collect()
    critical = report.where(F.col("inventory_status") == inventory.CRITICAL).collect()
    assert len(alerts) == len(critical)
    assert all(a.days_of_inventory_remaining < 15 for a in alerts)


@pytest.mark.parametrize("scale", SCALES)
def test_quality_summary_agrees_with_the_checks(spark, scale):
    loc = data_dir(scale)
    summary = {(r.model, r.column_name, r.test): r.failures
               for r in jobs.quality_summary(spark, loc).collect()}
    assert len(summary) == 26
    nn = Counter((r.model, r.column_name) for r in jobs.check_not_null(spark, loc).collect())
    rng = Counter((r.model, r.column_name) for r in jobs.check_range(spark, loc).collect())
    uq = Counter(r.model for r in jobs.check_unique(spark, loc).collect())
    for (model, col, test), failures in summary.items():
        if test == "not_null":
            assert failures == nn[(model, col)]
        elif test == "min_0":
            assert failures == rng[(model, col)]
        elif test == "unique":
            assert failures == uq[model]
    neg = jobs.negative_stock_check(spark, loc).count()
    assert summary[("inventory_report", "current_stock", "no_negative_stock")] == neg


def test_planted_faults_are_found(spark, tmp_path):
    from tests.landing_rows import utc, write_landing
    land = str(tmp_path / "land")
    sync = utc(2001, 7, 30)
    # Made-up faulty rows: a NULL user, a negative total, a repeated order id.
    write_landing(spark, land, {"shop_orders": [
        {"order_id": "a", "user_id": None, "created_at": sync, "address_id": "x", "order_total": -1.0,
         "_fivetran_synced": sync},
        {"order_id": "a", "user_id": "u", "created_at": sync, "address_id": "x", "order_total": 1.0,
         "_fivetran_synced": sync}],
        "shop_products": [{"product_id": "p", "name": "n", "price": 1.0, "inventory": -3,
                           "_fivetran_synced": sync}]})
    summary = {(r.model, r.column_name, r.test): r.failures
               for r in jobs.quality_summary(spark, land).collect()}
    assert summary[("orders", "user_id", "not_null")] == 1
    assert summary[("orders", "order_total", "min_0")] == 1
    assert summary[("orders", "order_id", "unique")] == 1
    assert summary[("products", "inventory", "min_0")] == 1
    assert summary[("inventory_report", "current_stock", "no_negative_stock")] == 1
    reasons = {tuple(r.reasons) for r in jobs.order_validation(spark, land, str(tmp_path / "s")).collect()}
    assert reasons == {("duplicate_order_id", "negative_order_total", "null_user_id"),
                       ("duplicate_order_id",)}
    with pytest.raises(AssertionError):
        jobs.run_data_tests(spark, land)


@pytest.mark.parametrize("scale", SCALES)
def test_parts_of_the_inventory_report_agree_with_it(spark, scale, tmp_path):
    report = jobs.inventory_report(spark, data_dir(scale), store_root=str(tmp_path))
    for part in (jobs.inventory_turnover(spark, data_dir(scale)), jobs.demand_forecast(spark, data_dir(scale))):
        of_report = report.select(*part.columns).distinct()       # several budget rows repeat a product
        assert of_report.exceptAll(part.distinct()).count() == part.distinct().exceptAll(of_report).count() == 0
    stored = TableStore(spark, str(tmp_path)).read("tests/negative_stock").first()
    failing = jobs.negative_stock_check(spark, data_dir(scale), store_root=str(tmp_path)).count()
    assert (stored.failures, stored.passed) == (failing, failing == 0)


def test_a_build_with_a_failed_data_test_stores_the_outcomes_and_fails(spark, tmp_path):
    from tests.landing_rows import utc, write_landing
    land, store = str(tmp_path / "land"), str(tmp_path / "store")
    # A made-up product with negative stock.
    write_landing(spark, land, {"shop_products": [{"product_id": "p", "name": "n", "price": 1.0, "inventory": -3,
                                                   "_fivetran_synced": utc(2001, 7, 30)}]})
    with pytest.raises(AssertionError, match="no_negative_stock"):
        jobs.full_build(spark, land, store_root=store)
    failed = TableStore(spark, store).read("tests/quality_summary").where("not passed").collect()
    assert {(r.model, r.failures) for r in failed} == {("products", 1), ("inventory_report", 1)}


def test_full_build_publishes_every_layer(spark, tmp_path):
    loc, store = data_dir("sf0.01"), str(tmp_path / "store")
    manifest = {r.table: r.row_count for r in jobs.build_tables(spark, loc, store_root=store).collect()}
    for name in ("staging/orders", "gold/dim_users", "gold/fact_orders", "gold/fact_order_items",
                 "gold/fact_events", "gold/rpt_inventory", "gold/rpt_promotions", "gold/rpt_customers",
                 "gold/dim_products_history"):
        assert manifest[name] > 0
    assert manifest["tests/quality_summary"] == 26
    assert sum(1 for k in manifest if k.startswith("tests/") and k.count("/") == 3) == 26
    built = TableStore(spark, store).read("gold/rpt_sales_daily").drop("dbt_updated_at")
    direct = jobs.sales_daily(spark, loc).drop("dbt_updated_at")
    assert built.exceptAll(direct).count() == 0 and direct.exceptAll(built).count() == 0
