"""Streaming loads equal their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shoplake import jobs
from shoplake.operators.latest import latest_per_key
from shoplake.plans import sales, staging, star
from shoplake.sources.tables import PartitionedTable, TableStore
from shoplake.streaming.pipelines import (daily_sales_state, merge_daily_sales, session_state,
                                          upsert_latest)
from tests.conftest import assert_same_rows, data_dir, spark_rows


def split_landing(src_folder: str, name: str, dest: str, parts: int, upto: int | None = None) -> None:
    """Copy one landed table into a folder of ``parts`` files (only the first ``upto``)."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    n = table.num_rows
    folder = f"{dest}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    # Rows arrive out of sync order: files take every parts-th row.
    for i in range(parts if upto is None else upto):
        idx = list(range(i, n, parts))
        pq.write_table(table.take(idx), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture(scope="module")
def source():
    return data_dir("odd")


def test_order_upserts_equal_latest_live_rows(spark, tmp_path, source):
    split_landing(source, "shop_orders", str(tmp_path / "land"), parts=4)
    got = jobs.stream_order_upserts(spark, str(tmp_path / "land"), str(tmp_path / "store"),
                                    max_files_per_trigger=1)
    raw = jobs.Build(spark, source).land.orders
    want = latest_per_key(staging.stage_orders_all(raw), ["order_id"])
    assert_same_rows(spark_rows(got), spark_rows(want))
    # a batch that comes again changes nothing
    table = PartitionedTable(TableStore(spark, str(tmp_path / "store")), "staging/orders")
    upsert_latest(table, staging.stage_orders_all(raw).limit(50), "order_id", star.STAGED_ORDER_SCHEMA)
    assert_same_rows(spark_rows(table.read(star.STAGED_ORDER_SCHEMA)), spark_rows(want))


def test_daily_sales_restart_does_not_double_count(spark, tmp_path, source):
    land, store = str(tmp_path / "land"), str(tmp_path / "store")
    split_landing(source, "shop_orders", land, parts=3, upto=2)
    jobs.stream_daily_sales(spark, land, store, max_files_per_trigger=1)
    # a second run after more files landed resumes from the checkpoint
    split_landing(source, "shop_orders", land, parts=3)
    got = jobs.stream_daily_sales(spark, land, store, max_files_per_trigger=1)
    # and a third run with nothing new changes nothing
    got = jobs.stream_daily_sales(spark, land, store)
    b = jobs.Build(spark, source)
    want = sales.daily_sales(b.orders(), b.clock.run_ts).drop("report_type", "dbt_updated_at")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_a_batch_that_comes_again_adds_no_sales(spark, tmp_path, source):
    store, orders = TableStore(spark, str(tmp_path)), jobs.Build(spark, source).land.orders
    merge_daily_sales(store, orders, 0)
    merge_daily_sales(store, orders.limit(100), 1)
    before = spark_rows(daily_sales_state(store))
    merge_daily_sales(store, orders.limit(100), 1)
    assert spark_rows(daily_sales_state(store)) == before


def test_event_fact_keeps_latest_live_row(spark, tmp_path, source):
    split_landing(source, "shop_events", str(tmp_path / "land"), parts=2)
    got = jobs.stream_fact_events(spark, str(tmp_path / "land"), str(tmp_path / "store"),
                                  max_files_per_trigger=1)
    ev = jobs.Build(spark, source).events()
    want = latest_per_key(ev, ["event_id"]).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_replayed_batch_is_written_once(spark, tmp_path):
    from shoplake.sources.tables import BatchLog, TableStore
    log = BatchLog(TableStore(spark, str(tmp_path / "store")), "t")
    assert log.write(0, spark.range(3)) is True
    assert log.write(0, spark.range(5)) is False        # replay of batch 0 is skipped
    # an attempt that died before committing is ignored
    (tmp_path / "store" / "t" / "batch=000000000001-dead").mkdir(parents=True)
    assert log.write(1, spark.range(2)) is True
    assert log.read("id bigint").count() == 5 and log.next_id() == 2
