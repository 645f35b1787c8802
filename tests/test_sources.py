"""Landing readers, the data clock and table publishing."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from shoplake import jobs
from shoplake.clock import Clock
from shoplake.sources.landing import read_budget_csv, read_landed
from shoplake.sources.tables import TableStore, publish_table
from tests.conftest import data_dir
from tests.landing_rows import utc, write_landing


def test_budget_sheet_export_reads_as_csv(spark, tmp_path):
    path = tmp_path / "budget.csv"
    # Made-up sheet export with a padded id and an empty quantity.
    path.write_text("_row,product_id,quantity,month,_fivetran_synced\n"
                    "1, P1 ,5,2024-01-01,2024-01-02T00:00:00Z\n"
                    "2,p2,,2024-02-01,2024-01-02T00:00:00Z\n")
    rows = read_budget_csv(spark, str(path)).orderBy("_row").collect()
    assert [(r.product_id, r.quantity, r.month) for r in rows] == [
        (" P1 ", 5, date(2024, 1, 1)), ("p2", None, date(2024, 2, 1))]


def test_unknown_table_is_rejected(spark):
    with pytest.raises(KeyError):
        read_landed(spark, data_dir("sf0.001"), "shop_nothing")


def test_clock_comes_from_the_newest_live_order(spark, tmp_path):
    land = str(tmp_path / "land")
    write_landing(spark, land, {"shop_orders": [
        {"order_id": "a", "created_at": utc(2001, 7, 30, 23, 0), "_fivetran_synced": utc(2001, 7, 31)},
        {"order_id": "b", "created_at": utc(2001, 8, 5), "_fivetran_deleted": True,
         "_fivetran_synced": utc(2001, 8, 6)}]})
    clock = jobs.Build(spark, land).clock
    assert clock == Clock(date(2001, 7, 30), datetime(2001, 7, 31, tzinfo=timezone.utc))
    assert jobs.Build(spark, land, as_of=date(2001, 1, 1)).clock.as_of == date(2001, 1, 1)


def test_clock_is_independent_of_the_session_zone(spark, tmp_path):
    land = str(tmp_path / "land")
    write_landing(spark, land, {"shop_orders": [
        {"order_id": "a", "created_at": utc(2001, 7, 30, 23, 30), "_fivetran_synced": utc(2001, 7, 31)}]})
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = jobs.sales_daily(spark, land, as_of=date(2001, 7, 31)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.date_period == datetime(2001, 7, 30)


def test_table_versions_are_published_in_order(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.read("gold/t") is None
    publish_table(store, spark.range(2), "gold", "t")
    publish_table(store, spark.range(4), "gold", "t")
    assert store.current_version("gold/t") == 2 and store.read("gold/t").count() == 4
