"""Hand-computed cases for thresholds, windows, NULLs and labels (as_of 2001-07-31)."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.plans import customers, inventory
from tests.landing_rows import utc, write_landing

AS_OF = date(2001, 7, 31)
RUN_TS = datetime(2001, 7, 31, 12, 0)
SYNC = utc(2001, 7, 30)


def test_segments_first_match(spark):
    rows = [(30, 3, 300.0), (30, 3, 299.0), (91, 1, 10.0), (30, 1, 10.0), (31, 1, 10.0),
            (None, None, None)]
    df = spark.createDataFrame(rows, "r int, f int, m double")
    seg = customers.SegmentRules().segment(F.col("r"), F.col("f"), F.col("m"))
    got = [r.s for r in df.select(seg.alias("s")).collect()]
    assert got == ["Champions", "Loyal Customers", "At Risk", "New Customers", "Inactive", "Inactive"]


def test_conversion_rates_and_user_without_activity(spark, tmp_path):
    land = str(tmp_path / "land")
    events = [{"event_id": f"e{i}", "event_type": t, "user_id": "u1", "session_id": "s1",
               "created_at": datetime(2001, 7, 1), "_fivetran_synced": SYNC}
              for i, t in enumerate(["purchase", "purchase", "page_view"])]
    users = [{"user_id": u, "email": f"{u}@x", "created_at": utc(2001, 1, 1), "_fivetran_synced": SYNC}
             for u in ("u1", "u2")]
    write_landing(spark, land, {"shop_events": events, "shop_users": users})
    got = {r.user_id: r for r in jobs.customer_report(spark, land, AS_OF, RUN_TS).collect()}
    assert (got["u1"].view_to_purchase_rate, got["u1"].cart_to_purchase_rate) == (200.0, 0.0)
    u2 = got["u2"]
    assert u2.total_orders == 0 and u2.customer_segment == "Inactive"
    assert all(getattr(u2, c) is None for c in
               ("first_purchase_date", "lifetime_value", "recency_days", "frequency",
                "total_events", "view_to_purchase_rate"))


def test_delivery_day_counts_midnights(spark, tmp_path):
    land = str(tmp_path / "land")
    write_landing(spark, land, {"shop_orders": [
        {"order_id": "o", "status": "delivered", "created_at": utc(2001, 7, 1, 23, 59),
         "delivered_at": utc(2001, 7, 2, 0, 1), "order_total": 1.0, "_fivetran_synced": SYNC}]})
    row = jobs.sales_by_status(spark, land, AS_OF, RUN_TS).collect()[0]
    assert row.avg_delivery_days == 1.0


def _turnover_rows(spark, cases):
    products = spark.createDataFrame(
        [(f"p{i}", 1.0, f"n{i}", stock) for i, (stock, _) in enumerate(cases)],
        "product_id string, price double, name string, inventory bigint")
    lines = spark.createDataFrame(
        [(f"o{i}", f"p{i}", units, datetime(2001, 7, 15)) for i, (_, units) in enumerate(cases) if units],
        "order_id string, product_id string, quantity bigint, order_date timestamp_ntz")
    lines = lines.withColumn("month", F.lit(datetime(2001, 7, 1)).cast("timestamp_ntz"))
    out = inventory.inventory_turnover(products, lines, AS_OF).orderBy("product_id").collect()
    return out


def test_days_of_cover_thresholds_are_exact(spark):
    rows = _turnover_rows(spark, [(9, 60), (10, 60), (10, 30), (40, 30), (41, 30)])
    assert [r.days_of_inventory_remaining for r in rows] == [13.5, 15.0, 30.0, 120.0, 123.0]
    assert [r.inventory_status for r in rows] == [
        inventory.CRITICAL, inventory.LOW, inventory.NORMAL, inventory.NORMAL, inventory.EXCESS]


def test_reorder_tops_up_to_thirty_units(spark):
    rows = _turnover_rows(spark, [(50, 900), (9, 60)])
    assert [r.inventory_status for r in rows] == [inventory.CRITICAL, inventory.CRITICAL]
    assert [r.recommended_reorder_qty for r in rows] == [0, 21]


def test_unsold_products_velocity_and_status(spark):
    rows = _turnover_rows(spark, [(0, 0), (5, 0)])
    assert [r.product_velocity for r in rows] == [inventory.NO_RECENT_SALES, inventory.SLOW]
    assert [r.inventory_status for r in rows] == [inventory.NORMAL, inventory.NORMAL]
    assert [r.units_sold_90days for r in rows] == [0, 0]


def _inventory_landing(spark, land, orders, budget=()):
    write_landing(spark, land, {
        "shop_products": [{"product_id": "p", "price": 2.0, "name": "n", "inventory": 100,
                           "_fivetran_synced": SYNC}],
        "shop_orders": [{"order_id": oid, "status": "shipped", "created_at": ts,
                         "_fivetran_synced": SYNC} for oid, ts in orders],
        "shop_order_items": [{"order_id": oid, "product_id": "p", "quantity": 1,
                              "_fivetran_synced": SYNC} for oid, _ in orders],
        "shop_budget": list(budget)})


def test_ninety_day_and_four_week_windows(spark, tmp_path):
    land = str(tmp_path / "land")
    _inventory_landing(spark, land, [("a", utc(2001, 5, 1, 23, 59)), ("b", utc(2001, 5, 2)),
                                     ("c", utc(2001, 7, 1)), ("d", utc(2001, 7, 2))])
    row = jobs.inventory_report(spark, land, AS_OF, RUN_TS, str(tmp_path / "store")).collect()[0]
    assert row.units_sold_90days == 3          # b, c, d
    assert row.units_sold_last_4weeks == 1     # only d (week of 07-30 minus 4 weeks = 07-02)


def test_this_months_units_leave_out_later_months(spark, tmp_path):
    land = str(tmp_path / "land")
    _inventory_landing(spark, land, [("a", utc(2001, 6, 30)), ("b", utc(2001, 7, 1)), ("c", utc(2001, 8, 1))],
                       [{"_row": 1, "product_id": "p", "quantity": 4, "month": date(2001, 7, 1), "_fivetran_synced": SYNC}])
    row = jobs.inventory_report(spark, land, date(2001, 7, 10), RUN_TS, str(tmp_path / "store")).first()
    assert (row.current_month_target, row.current_month_actual, row.current_month_target_pct) == (4, 1, 25.0)


@pytest.mark.parametrize("month, sales_in_july, expected", [
    (date(2001, 7, 31), True, None),   # not dated on the 1st
    (date(2001, 7, 1), False, None),   # no July sales
    (date(2001, 7, 1), True, 5),
])
def test_budget_target_matches_first_of_month_only(spark, tmp_path, month, sales_in_july, expected):
    land = str(tmp_path / "land")
    when = utc(2001, 7, 10) if sales_in_july else utc(2001, 6, 10)
    _inventory_landing(spark, land, [("a", when)],
                       [{"_row": 1, "product_id": "p", "quantity": 5, "month": month,
                         "_fivetran_synced": SYNC}])
    row = jobs.inventory_report(spark, land, AS_OF, RUN_TS, str(tmp_path / "store")).collect()[0]
    assert row.current_month_target == expected


def test_recent_promo_activity_counts_days(spark, tmp_path):
    land = str(tmp_path / "land")
    write_landing(spark, land, {
        "shop_promos": [{"promo_id": "x", "discount": 10, "status": "active", "_fivetran_synced": SYNC}],
        "shop_orders": [{"order_id": f"o{i}", "promo_id": "x", "status": "shipped", "user_id": "u",
                         "created_at": utc(2001, 7, 20, i), "order_total": 100.0, "order_cost": 90.0,
                         "_fivetran_synced": SYNC} for i in range(3)]})
    row = jobs.promo_report(spark, land, AS_OF, RUN_TS).collect()[0]
    assert row.orders_last_30_days == 1 and row.revenue_last_30_days == 300.0
    assert row.total_orders == 3


def test_top_three_is_stable_under_repartitioning(spark):
    from tests.conftest import data_dir
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "31"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = jobs.promo_top_products(spark, data_dir("sf0.01")).collect()
            results.append(sorted((r.promo_id, r.top_products) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


@pytest.fixture(scope="module")
def two_buyers(spark, tmp_path_factory):
    """One 20% promotion with an order of a new and of an old customer, and a cancelled one."""
    land = str(tmp_path_factory.mktemp("land"))
    order = {"promo_id": "x", "status": "delivered", "delivered_at": utc(2001, 7, 15), "_fivetran_synced": SYNC}
    steps = [("page_view", "s1"), ("page_view", "s2"), ("add_to_cart", "s2"), ("purchase", "s2")]
    return write_landing(spark, land, {
        "shop_promos": [{"promo_id": "x", "discount": 20, "status": "active", "_fivetran_synced": SYNC}],
        "shop_users": [{"user_id": "new", "created_at": utc(2001, 7, 9, 12), "_fivetran_synced": SYNC},
                       {"user_id": "old", "created_at": utc(2001, 1, 1), "_fivetran_synced": SYNC}],
        "shop_products": [{"product_id": "p", "price": 10.0, "name": "Pen", "inventory": 5, "_fivetran_synced": SYNC}],
        "shop_orders": [
            order | {"order_id": "a", "user_id": "new", "created_at": utc(2001, 7, 10), "order_cost": 80.0,
                     "order_total": 100.0},
            order | {"order_id": "b", "user_id": "old", "created_at": utc(2001, 7, 10, 9), "order_cost": 150.0,
                     "order_total": 200.0},
            order | {"order_id": "c", "user_id": "old", "created_at": utc(2001, 7, 12), "order_total": 900.0,
                     "status": "cancelled"}],
        "shop_order_items": [{"order_id": o, "product_id": "p", "quantity": q, "_fivetran_synced": SYNC}
                             for o, q in (("a", 2), ("b", 3))],
        "shop_events": [{"event_id": f"e{i}", "event_type": kind, "user_id": "new", "session_id": session,
                         "created_at": datetime(2001, 7, 1), "_fivetran_synced": SYNC}
                        for i, (kind, session) in enumerate(steps)]})


# 20% of the costs 80 and 150 is 46; the two orders bring 300.
@pytest.mark.parametrize("job, key, expected", [
    ("promo_orders", "order_id", {
        "a": {"estimated_discount_value": 16.0, "order_margin": 20.0, "order_size_category": "mediano"},
        "b": {"estimated_discount_value": 30.0, "order_margin": 50.0, "order_size_category": "grande"}}),
    ("promo_performance", "promo_id", {
        "x": {"total_orders": 2, "unique_customers": 2, "total_revenue": 300.0, "total_discount_value": 46.0,
              "avg_order_value": 150.0, "small_orders": 0, "avg_small_order_value": None}}),
    ("promo_timeline", "promo_id", {
        "x": {"day": datetime(2001, 7, 10), "week": datetime(2001, 7, 9), "month": datetime(2001, 7, 1), "orders": 2}}),
    ("promo_customer_type", "user_id", {"new": {"customer_type": "nuevo"}, "old": {"customer_type": "recurrente"}}),
    ("promo_product_mix", "promo_id", {"x": {"orders": 2, "units_sold": 5, "revenue": 50.0}}),
    ("promo_top_products", "promo_id", {"x": {"top_products": "Pen"}}),
    ("promo_acquisition", "promo_id", {"x": {"new_customers": 1, "new_customer_percentage": 50.0, "promo_cac": 46.0}}),
    ("promo_roi", "promo_id", {"x": {"revenue_per_discount_dollar": 300 / 46, "promotion_effectiveness": "Muy efectiva"}}),
    ("promo_recent", "promo_id", {"x": {"orders_last_30_days": 1, "revenue_last_30_days": 300.0}}),
    ("promo_report", "promo_id", {"x": {"total_orders": 2, "revenue_last_30_days": 300.0, "top_products": "Pen"}}),
    ("customer_lifetime", "user_id", {
        "new": {"total_orders": 1, "lifetime_value": 100.0, "customer_tenure_days": 0},
        "old": {"total_orders": 2, "lifetime_value": 1100.0, "customer_tenure_days": 2}}),
    ("customer_rfm", "user_id", {
        "new": {"recency_days": 21, "frequency": 1, "customer_segment": "New Customers"},
        "old": {"recency_days": 19, "frequency": 2, "customer_segment": "Loyal Customers"}}),
    ("customer_activity", "user_id", {
        "new": {"total_events": 4, "total_sessions": 2, "view_to_purchase_rate": 50.0, "cart_to_purchase_rate": 100.0}}),
    ("customer_report", "user_id", {
        "new": {"lifetime_value": 100.0, "recency_days": 21, "total_events": 4},
        "old": {"lifetime_value": 1100.0, "recency_days": 19, "total_events": None}}),
])
def test_promotion_and_customer_figures(spark, two_buyers, job, key, expected):
    dated = {"promo_recent", "promo_report", "customer_lifetime", "customer_rfm", "customer_report"}
    rows = getattr(jobs, job)(spark, two_buyers, *([AS_OF] if job in dated else [])).collect()
    assert {r[key]: {c: r[c] for c in expected[r[key]]} for r in rows} == expected


@pytest.mark.parametrize("job", ["sales_daily", "sales_monthly", "sales_by_status", "sales_by_product",
                                 "customer_report", "promo_report"])
def test_reports_replace_their_table(spark, two_buyers, tmp_path, job):
    run = getattr(jobs, job)
    first = run(spark, two_buyers, AS_OF, RUN_TS, str(tmp_path / "store")).count()
    empty = write_landing(spark, str(tmp_path / "empty"), {})
    assert first > 0
    assert run(spark, empty, AS_OF, RUN_TS, str(tmp_path / "store")).count() == 0


def test_a_line_without_product_fails_the_line_fact(spark):
    from shoplake.operators.incremental import NullKeyError, new_keys_only
    from shoplake.plans import star
    lines = spark.createDataFrame([("o", None, 1)], "order_id string, product_id string, quantity bigint")
    products = spark.createDataFrame([("p", 1.0)], "product_id string, price double")
    with pytest.raises(NullKeyError):
        star.new_fact_order_items(lines, products, None)
    assert new_keys_only(None, products, ["product_id"]).count() == 1
