"""Two-run incremental loads on small hand-made landing tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shoplake import jobs
from shoplake.operators.incremental import (DuplicateKeyError, NullKeyError, SchemaDriftError,
                                            append_new_keys, upsert_by_key)
from shoplake.plans import star
from shoplake.sources.tables import PartitionedTable, TableStore
from tests.landing_rows import utc, write_landing

AS_OF = date(2001, 7, 31)
RUN_TS = datetime(2001, 7, 31, 12, 0)


def order(oid, synced, deleted=None, status="shipped", created=utc(2001, 7, 1), total=10.0):
    return {"order_id": oid, "status": status, "created_at": created, "order_total": total,
            "user_id": "u1", "_fivetran_deleted": deleted, "_fivetran_synced": synced}


def item(oid, pid, qty, synced, deleted=None):
    return {"order_id": oid, "product_id": pid, "quantity": qty, "_fivetran_deleted": deleted,
            "_fivetran_synced": synced}


def event(eid, created, synced):
    return {"event_id": eid, "event_type": "page_view", "session_id": "s", "created_at": created,
            "_fivetran_synced": synced}


PRODUCTS = [{"product_id": "p1", "price": 2.0, "name": "one", "inventory": 5,
             "_fivetran_synced": utc(2001, 6, 1)}]


@pytest.fixture()
def folders(tmp_path):
    return str(tmp_path / "land1"), str(tmp_path / "land2"), str(tmp_path / "store")


def test_tombstone_filter_keeps_false_and_null(spark, folders):
    land, _, store = folders
    write_landing(spark, land, {"shop_orders": [order("a", utc(2001, 7, 1), True),
                                                order("b", utc(2001, 7, 1), False),
                                                order("c", utc(2001, 7, 1), None)]})
    got = jobs.stage_orders(spark, land, store)
    assert sorted(r.order_id for r in got.collect()) == ["b", "c"]


def test_second_run_keeps_tombstoned_order_and_skips_mark(spark, folders):
    land1, land2, store = folders
    mark = utc(2001, 7, 10)
    write_landing(spark, land1, {"shop_orders": [order("a", mark), order("b", utc(2001, 7, 5))]})
    first = jobs.fact_orders(spark, land1, AS_OF, RUN_TS, store)
    assert first.count() == 2
    # second landing: a is tombstoned later, c arrives exactly at the mark, d after it
    write_landing(spark, land2, {"shop_orders": [
        order("a", mark), order("b", utc(2001, 7, 5)),
        order("a", utc(2001, 7, 12), deleted=True),
        order("c", mark), order("d", utc(2001, 7, 11), status="delivered")]})
    staged = jobs.stage_orders(spark, land2, store)
    assert sorted(r.order_id for r in staged.collect()) == ["a", "b", "d"]
    fact = jobs.fact_orders(spark, land2, AS_OF, RUN_TS, store)
    assert sorted(r.order_id for r in fact.collect()) == ["a", "b", "d"]


def test_rerun_on_unchanged_input_changes_nothing(spark, folders):
    land, _, store = folders
    write_landing(spark, land, {"shop_orders": [order("a", utc(2001, 7, 1)),
                                                order("a", utc(2001, 7, 1))]})
    first = sorted(map(tuple, jobs.stage_orders(spark, land, store).collect()))
    again = sorted(map(tuple, jobs.stage_orders(spark, land, store).collect()))
    assert first == again and len(first) == 2


def test_item_fact_is_insert_only(spark, folders):
    land1, land2, store = folders
    write_landing(spark, land1, {"shop_order_items": [item("o1", "p1", 2, utc(2001, 7, 1))],
                                 "shop_products": PRODUCTS})
    jobs.fact_order_items(spark, land1, store)
    write_landing(spark, land2, {"shop_order_items": [item("o1", "p1", 2, utc(2001, 7, 1)),
                                                      item("o1", "p1", 5, utc(2001, 7, 2))],
                                 "shop_products": PRODUCTS})
    fact = jobs.fact_order_items(spark, land2, store).collect()
    staged = PartitionedTable(TableStore(spark, store), "staging/order_items").read(
        "order_id string, product_id string, quantity bigint, _fivetran_synced timestamp_ntz").collect()
    assert [r.quantity for r in staged] == [5]
    assert [(r.quantity, r.item_revenue_total) for r in fact] == [(2, 4.0)]


def test_event_reload_window_is_seven_days(spark, folders):
    land1, land2, store = folders
    write_landing(spark, land1, {"shop_events": [event("e0", datetime(2001, 7, 1), utc(2001, 7, 1))]})
    jobs.fact_events(spark, land1, AS_OF, RUN_TS, store)
    write_landing(spark, land2, {"shop_events": [
        event("e0", datetime(2001, 7, 1), utc(2001, 7, 1)),
        event("e1", datetime(2001, 7, 23, 23, 0), utc(2001, 7, 30)),
        event("e2", datetime(2001, 7, 24, 0, 0), utc(2001, 7, 30))]})
    fact = jobs.fact_events(spark, land2, AS_OF, RUN_TS, store)
    assert sorted(r.event_id for r in fact.collect()) == ["e0", "e2"]


def test_schema_drift_fails_merge(spark):
    target = spark.createDataFrame([("o", "p", 1)], "order_id string, product_id string, quantity bigint")
    batch = spark.createDataFrame([("o", "p", 2, "x")],
                                  "order_id string, product_id string, quantity bigint, extra string")
    with pytest.raises(SchemaDriftError):
        upsert_by_key(target, batch, ["order_id", "product_id"])


def test_repeated_batch_key_present_in_target_fails(spark):
    schema = "order_id string, product_id string, quantity bigint"
    target = spark.createDataFrame([("o", "p", 1)], schema)
    batch = spark.createDataFrame([("o", "p", 2), ("o", "p", 3)], schema)
    with pytest.raises(DuplicateKeyError):
        upsert_by_key(target, batch, ["order_id", "product_id"])
    fresh = spark.createDataFrame([("n", "p", 2), ("n", "p", 3)], schema)
    assert upsert_by_key(target, fresh, ["order_id", "product_id"]).count() == 3


def test_null_key_fails_insert_only_load(spark):
    schema = "order_id string, product_id string, quantity bigint"
    batch = spark.createDataFrame([(None, "p", 2)], schema)
    with pytest.raises(NullKeyError):
        append_new_keys(None, batch, ["order_id", "product_id"])


def test_failed_write_is_not_published(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(3))
    # a half-written version folder without the success marker is ignored
    (tmp_path / "store" / "t" / "v00000002").mkdir()
    assert store.read("t").count() == 3
    assert store.write("t", spark.range(5)).count() == 5
    assert store.current_version("t") == 3


def test_changed_orders_rules(spark):
    cols = "order_id string, status string, created_at timestamp_ntz, delivered_at timestamp_ntz"
    fact = spark.createDataFrame([("a", "shipped", datetime(2001, 7, 1), None),
                                  ("b", "shipped", datetime(2001, 7, 2), datetime(2001, 7, 3))], cols)
    staged = spark.createDataFrame([
        ("a", "delivered", datetime(2001, 7, 1), None),          # status changed
        ("b", "shipped", datetime(2001, 7, 2), datetime(2001, 7, 3)),  # unchanged
        ("c", "preparing", datetime(2001, 7, 5), None),          # created later
        ("d", "shipped", datetime(2001, 6, 1), datetime(2001, 7, 4)),  # delivered later
        ("e", None, datetime(2001, 6, 1), None)], cols)           # unknown, nothing new
    got = sorted(r.order_id for r in star.changed_orders(staged, fact).collect())
    assert got == ["a", "c", "d"]


def test_orders_are_compared_with_what_had_landed_a_month_before(spark, folders):
    land, _, _ = folders
    orders = [order("known", utc(2001, 6, 1), created=utc(2001, 5, 30)),
              order("late", utc(2001, 7, 5), created=utc(2001, 5, 31)),          # created early, landed late
              order("known", utc(2001, 7, 6), status="delivered", created=utc(2001, 5, 30))]
    write_landing(spark, land, {"shop_orders": orders})
    got = sorted((r.order_id, r.status) for r in jobs.changed_orders(spark, land, AS_OF).collect())
    assert got == [("known", "delivered"), ("late", "shipped")]


def product(synced, name="one", inventory=5, deleted=None, pid="p1"):
    return {"product_id": pid, "price": 2.0, "name": name, "inventory": inventory, "_fivetran_deleted": deleted,
            "_fivetran_synced": synced}


def test_product_history_is_the_same_in_one_run_or_several(spark, tmp_path):
    rows = [product(utc(2001, 6, 1)), product(utc(2001, 6, 1)),                    # landed twice
            product(utc(2001, 6, 1, 12)),                                         # nothing changed
            product(utc(2001, 6, 2), inventory=None), product(utc(2001, 6, 3), inventory=None),
            product(utc(2001, 7, 1), deleted=True), product(utc(2001, 7, 2), deleted=True),
            product(utc(2001, 7, 3), inventory=None),                             # back again
            product(utc(2001, 6, 15), pid="p2", deleted=True), product(utc(2001, 7, 2), pid="p3", name="x")]
    want = [("p1", 5, datetime(2001, 6, 1), datetime(2001, 6, 2), False),
            ("p1", None, datetime(2001, 6, 2), datetime(2001, 7, 1), False),
            ("p1", None, datetime(2001, 7, 3), None, True), ("p3", 5, datetime(2001, 7, 2), None, True)]
    for name, ends in (("once", [8]), ("often", [(1), 2, 3, 5, 8])):
        for day, end in enumerate(ends):
            until = utc(2001, 7, 31) if end == 8 else utc(2001, 6, end)
            land = str(tmp_path / f"{name}{day}")
            write_landing(spark, land, {"shop_products": [r for r in rows if r["_fivetran_synced"] <= until]})
            history = jobs.dim_products_history(spark, land, str(tmp_path / name))
        got = history.orderBy("product_id", "valid_from").collect()
        assert [(r.product_id, r.inventory, r.valid_from, r.valid_to, r.is_current) for r in got] == want


def test_item_fact_run_writes_only_new_lines(spark, folders):
    from shoplake.sources.tables import BatchLog
    land1, land2, store = folders
    write_landing(spark, land1, {"shop_order_items": [item("o1", "p1", 2, utc(2001, 7, 1))],
                                 "shop_products": PRODUCTS})
    jobs.fact_order_items(spark, land1, store)
    write_landing(spark, land2, {"shop_order_items": [item("o1", "p1", 2, utc(2001, 7, 1)),
                                                      item("o2", "p1", 3, utc(2001, 7, 2))],
                                 "shop_products": PRODUCTS})
    fact = jobs.fact_order_items(spark, land2, store)
    parts = BatchLog(TableStore(spark, store), "gold/fact_order_items").committed()
    assert len(parts) == 2
    assert spark.read.parquet(parts[1]).count() == 1
    assert sorted((r.order_id, r.quantity) for r in fact.collect()) == [("o1", 2), ("o2", 3)]


def test_second_run_rewrites_only_touched_months(spark, folders):
    from shoplake.sources.tables import PartitionedTable
    land1, land2, store = folders
    first = [order("jan", utc(2001, 7, 1), created=utc(2001, 1, 10)),
             order("feb", utc(2001, 7, 1), created=utc(2001, 2, 10)),
             order("mar", utc(2001, 7, 1), created=utc(2001, 3, 10))]
    write_landing(spark, land1, {"shop_orders": first})
    jobs.stage_orders(spark, land1, store)
    table = PartitionedTable(TableStore(spark, store), "staging/orders")
    before = table.manifest()
    # second landing: "feb" is re-created in April, "new" arrives in March
    write_landing(spark, land2, {"shop_orders": first + [
        order("feb", utc(2001, 7, 5), created=utc(2001, 4, 1)),
        order("new", utc(2001, 7, 5), created=utc(2001, 3, 20))]})
    staged = jobs.stage_orders(spark, land2, store)
    after = table.manifest()
    assert after["2001-01"] == before["2001-01"]          # untouched month reused
    assert after["2001-03"] != before["2001-03"]          # the batch's own month
    assert "2001-02" not in after                         # the replaced order's old month emptied
    assert sorted((r.order_id, r.created_at.month) for r in staged.collect()) == [
        ("feb", 4), ("jan", 1), ("mar", 3), ("new", 3)]


@pytest.mark.parametrize("change", [lambda df: df.drop("quantity"), lambda df: df.withColumn("colour", df["order_id"]),
                                    lambda df: df.withColumn("quantity", df["quantity"].cast("int"))])
def test_line_load_fails_on_changed_columns_and_keeps_the_table(spark, folders, change):
    land1, land2, store = folders
    write_landing(spark, land1, {"shop_order_items": [item("o1", "p1", 2, utc(2001, 7, 1))]})
    jobs.stage_order_items(spark, land1, store)
    table = PartitionedTable(TableStore(spark, store), "staging/order_items")
    before = table.manifest()
    write_landing(spark, land2, {"shop_order_items": [item("o2", "p1", 3, utc(2001, 7, 2))]})
    rows = change(spark.read.parquet(f"{land2}/shop_order_items.parquet"))
    rows.write.parquet(f"{land2}-changed/shop_order_items.parquet")
    with pytest.raises(SchemaDriftError):
        jobs.stage_order_items(spark, f"{land2}-changed", store)
    assert table.manifest() == before


def test_some_months_are_read_from_their_own_folders(spark, folders):
    land, _, store = folders
    write_landing(spark, land, {"shop_orders": [order("jan", utc(2001, 7, 1), created=utc(2001, 1, 10)),
                                                order("feb", utc(2001, 7, 1), created=utc(2001, 2, 10))]})
    jobs.stage_orders(spark, land, store)
    table = PartitionedTable(TableStore(spark, store), "staging/orders")
    january = table.read(star.STAGED_ORDER_SCHEMA, {"2001-01", "2001-05"})
    assert [r.order_id for r in january.collect()] == ["jan"]
    assert all("_part=2001-01" in f for f in january.inputFiles())
    assert table.read(star.STAGED_ORDER_SCHEMA, {"2001-05"}).count() == 0


def test_validated_orders_are_the_staged_orders(spark, folders):
    land, _, store = folders
    good = order("a", utc(2001, 7, 1)) | {"address_id": "x"}
    write_landing(spark, land, {"shop_orders": [good, good | {"order_id": "b", "order_total": -1.0,
                                                              "_fivetran_synced": utc(2001, 7, 3)}]})
    verdicts = {r.order_id: (r.is_valid, r.reasons) for r in jobs.order_validation(spark, land, store).collect()}
    assert verdicts == {"a": (True, []), "b": (False, ["negative_order_total"])}
    assert [r.order_id for r in jobs.stage_orders(spark, land, store).collect()] == ["a"]
