"""Erasing deleted customers, merging accounts, and looks before a purchase, on small hand-made tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from shoplake import jobs
from shoplake.plans import erasure
from tests.landing_rows import utc, write_landing

DAY = [utc(2001, 7, d) for d in range(1, 10)]


def test_erased_customers_leave_no_trace_and_a_second_run_erases_nothing(spark, tmp_path):
    users = [{"user_id": "gone", "address_id": "own", "_fivetran_synced": DAY[0]},
             {"user_id": "gone", "address_id": "shared", "_fivetran_deleted": True, "_fivetran_synced": DAY[1]},
             {"user_id": "back", "address_id": "back", "_fivetran_deleted": True, "_fivetran_synced": DAY[0]},
             {"user_id": "back", "address_id": "back", "_fivetran_synced": DAY[1]}]
    orders = [{"order_id": "1", "user_id": "gone", "address_id": "own", "tracking_id": "t", "status": "x", "_fivetran_synced": DAY[0]},
              {"order_id": "2", "user_id": None, "address_id": "shared", "tracking_id": "t", "_fivetran_synced": DAY[0]}]
    land = write_landing(spark, str(tmp_path / "land"), {
        "shop_users": users, "shop_orders": orders,
        "shop_addresses": [{"address_id": a, "_fivetran_synced": DAY[0]} for a in ("own", "shared", "back", "unused")],
        "shop_events": [{"event_id": str(i), "user_id": u, "_fivetran_synced": DAY[0]} for i, u in enumerate(["gone", "back", None])]})
    clean = str(tmp_path / "clean")
    report = {r.table_name: tuple(r)[1:] for r in jobs.customer_erasure(spark, land, clean).collect()}
    assert report == {"shop_users": (4, 2, 0, 2), "shop_addresses": (4, 1, 0, 3), "shop_orders": (2, 0, 1, 2),
                      "shop_events": (3, 0, 1, 3)}
    kept = {r.order_id: (r.user_id, r.address_id, r.tracking_id, r.status) for r in spark.read.parquet(f"{clean}/shop_orders.parquet").collect()}
    assert kept == {"1": (None, None, None, "x"), "2": (None, "shared", "t", None)}
    again = jobs.customer_erasure(spark, clean).collect()
    assert all(r.rows_removed == r.rows_blanked == 0 for r in again)


def test_a_copy_that_still_names_an_erased_customer_fails(spark):
    erased = spark.createDataFrame([("gone",)], "erased_id string")
    copies = {"shop_events": spark.createDataFrame([("1", "gone")], "event_id string, user_id string")}
    with pytest.raises(ValueError, match="shop_events"):
        erasure.assert_erased(copies, erased)


def test_person_keeps_the_newest_contact_data_that_is_not_blank(spark, tmp_path):
    # Names and addresses are made up for the test.
    users = [{"user_id": "a", "email": "X@x", "first_name": "Old", "last_name": "Only", "updated_at": DAY[0]},
             {"user_id": "b", "email": " x@X ", "first_name": "New", "last_name": " ", "updated_at": DAY[1]},
             {"user_id": "c", "email": "x@x", "first_name": "Tie", "last_name": None, "updated_at": DAY[1]},
             {"user_id": "d", "email": "x@x", "first_name": "Undated", "phone_number": "1"},
             {"user_id": "e", "email": None}]
    orders = [{"order_id": str(i), "user_id": u, "order_total": t, "created_at": DAY[i]} for i, (u, t) in enumerate(
        [("a", 2.0), ("d", None), ("c", 3.0), ("nobody", 9.0)])]
    land = write_landing(spark, str(tmp_path), {"shop_users": [r | {"_fivetran_synced": DAY[0]} for r in users],
                                                "shop_orders": [r | {"_fivetran_synced": DAY[0]} for r in orders]})
    one, lone = sorted(jobs.customer_master(spark, land, str(tmp_path / "store")).collect())
    assert tuple(one)[:6] == ("a", 4, " x@X ", "New", "Only", "1")
    assert tuple(one)[7:] == (3, 5.0, datetime(2001, 7, 1), datetime(2001, 7, 3))
    assert tuple(lone) == ("e", 1, *[None] * 5, 0, *[None] * 3)


def test_views_count_for_the_next_purchase_only(spark, tmp_path):
    views = [datetime(2001, 7, 1, 0), datetime(2001, 7, 1, 12), datetime(2001, 7, 2, 0), datetime(2001, 7, 2, 1), datetime(2001, 7, 9)]
    orders = [{"order_id": o, "user_id": "u", "created_at": at} for o, at in
              [("1", utc(2001, 7, 2, 0)), ("2", utc(2001, 7, 2, 5)), ("3", utc(2001, 7, 2, 5)), ("4", utc(2001, 7, 4))]]
    land = write_landing(spark, str(tmp_path), {
        "shop_events": [{"event_id": str(i), "event_type": "page_view", "user_id": "u", "product_id": "p", "created_at": at,
                         "_fivetran_synced": DAY[0]} for i, at in enumerate(views)],
        "shop_orders": [r | {"_fivetran_synced": DAY[0]} for r in orders],
        "shop_order_items": [{"order_id": o, "product_id": "p", "_fivetran_synced": DAY[0]} for o in "1234"]})
    # Order 1 follows three views over 24 hours; orders 2 and 3 share one of four hours before; order 4 has none.
    assert [tuple(r) for r in jobs.conversion_cycle(spark, land).collect()] == [("p", 4, 3, 5 / 3, 4.0)]


def test_lines_keep_the_price_and_category_of_their_time(spark, tmp_path):
    def landed(table: str, rows: list[tuple]) -> list[dict]:
        return [{"product_id": "p", table: value, "_fivetran_synced": at} for value, at in rows]

    land = write_landing(spark, str(tmp_path), {
        "shop_products": landed("price", [(1.0, DAY[2]), (1.0, DAY[3]), (5.0, DAY[5])]),
        "shop_product_details": landed("category", [(" Toys\n", DAY[2]), ("games", DAY[4])]),
        "shop_orders": [{"order_id": str(i), "created_at": DAY[i], "_fivetran_synced": DAY[8]} for i in (0, 3, 4, 5)],
        "shop_order_items": [{"order_id": str(i), "product_id": "p", "quantity": 10 ** n, "_fivetran_synced": DAY[8]}
                             for n, i in enumerate((0, 3, 4, 5))]})
    got = {r.category: (r.units_sold, r.revenue, r.units_by_latest_category)
           for r in jobs.category_sales_history(spark, land).collect()}
    assert got == {"toys": (11, 11.0, 0), "games": (1100, 5100.0, 1111)}
