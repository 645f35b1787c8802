"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed Parquet tables it needs with their declared
schemas, builds one logical plan from the functions in ``shoplake.plans`` and
returns the resulting DataFrame without collecting it.  Reports with trailing
windows or run stamps accept ``as_of`` and ``run_ts``; when omitted they come
from the data (see ``shoplake.clock``).  Jobs that publish or load tables
write to a fresh folder under the session's checkpoint folder unless given a
``store_root``, and return what they read back.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.clock import Clock, data_clock
from shoplake.functions.columns import ntz_literal, ts_literal
from shoplake.operators.incremental import check_mergeable, check_same_schema, high_water_mark, replace_by_key
from shoplake.operators.latest import latest_per_key
from shoplake.plans import (clickstream, customers, erasure, history, inventory, promotions, quality, sales,
                            staging, star)
from shoplake.sources.landing import Landing, columns_as_landed, table_path
from shoplake.sources.schemas import KEYS, SYNCED
from shoplake.sources.tables import BatchLog, PartitionedTable, TableStore, publish_view
from shoplake.session import ensure_checkpoint_dir, scratch_location

log = logging.getLogger("shoplake")


class Build:
    """Landed tables of one location plus the clock, shared by the jobs."""

    def __init__(self, spark: SparkSession, location: str, as_of: date | None = None,
                 run_ts: datetime | None = None):
        self.spark = spark
        self.location = location
        self.land = Landing(spark, location)
        self._as_of = as_of
        self._run_ts = run_ts

    @cached_property
    def clock(self) -> Clock:
        return data_clock(self.land.orders, self._as_of, self._run_ts)

    # staged views (every live row, repeats kept)
    def orders(self, created_since: date | None = None) -> DataFrame:
        """Staged orders; with ``created_since``, only those created on or after that
        UTC date, filtered on the raw column so the Parquet scan can skip row groups."""
        raw = self.land.orders
        if created_since is not None:
            start = datetime.combine(created_since, time(0), tzinfo=timezone.utc)
            raw = raw.where(F.col("created_at") >= ts_literal(start))
        return staging.stage_orders_all(raw)

    def items(self) -> DataFrame:
        return staging.stage_order_items_all(self.land.order_items)

    def products(self) -> DataFrame:
        return staging.stage_products(self.land.products)

    def product_details(self) -> DataFrame:
        return staging.stage(self.land.product_details)

    def promos(self) -> DataFrame:
        return staging.stage_promos(self.land.promos)

    def users(self) -> DataFrame:
        return staging.stage_users(self.land.users)

    def addresses(self) -> DataFrame:
        return staging.stage_addresses(self.land.addresses)

    def events(self) -> DataFrame:
        return staging.stage_events(self.land.events)

    def budget(self) -> DataFrame:
        return self.land.budget

    def current(self, name: str) -> DataFrame:
        """Latest live row per key of a replicated table."""
        staged = getattr(self, name)()
        return latest_per_key(staged, KEYS[f"shop_{name}"] if name != "items"
                              else KEYS["shop_order_items"])

    def line_fact(self) -> DataFrame:
        return sales.line_fact(self.items(), self.products())


def _store(spark: SparkSession, store_root: str | None, purpose: str) -> TableStore:
    return TableStore(spark, store_root or scratch_location(spark, purpose))


# ---------------------------------------------------------------- staging
def stage_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Live landed addresses, typed; published as the ``stg_addresses`` view."""
    return publish_view(Build(spark, location).addresses(), "stg_addresses")


def stage_users(spark: SparkSession, location: str) -> DataFrame:
    """Live landed users, typed; published as the ``stg_users`` view."""
    return publish_view(Build(spark, location).users(), "stg_users")


def stage_products(spark: SparkSession, location: str) -> DataFrame:
    """Live landed products, typed; published as the ``stg_products`` view."""
    return publish_view(Build(spark, location).products(), "stg_products")


def stage_promos(spark: SparkSession, location: str) -> DataFrame:
    """Live landed promotion codes, typed; published as the ``stg_promos`` view."""
    return publish_view(Build(spark, location).promos(), "stg_promos")


def stage_events(spark: SparkSession, location: str) -> DataFrame:
    """Every live clickstream event, typed; published as the ``stg_events`` view."""
    return publish_view(Build(spark, location).events(), "stg_events")


def stage_budgets(spark: SparkSession, location: str) -> DataFrame:
    """The budget sheet with a product-month surrogate key, as ``stg_budgets``."""
    return publish_view(staging.stage_budgets(Build(spark, location).budget()), "stg_budgets")


def current_orders(spark: SparkSession, location: str) -> DataFrame:
    """Current state of each order: its latest row, absent when that row is a tombstone."""
    raw = Build(spark, location).land.orders
    latest = latest_per_key(raw, ["order_id"])
    return staging.stage_orders_all(latest)


# ---------------------------------------------------------------- sales
def sales_daily(spark: SparkSession, location: str, as_of: date | None = None,
                run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    b = Build(spark, location, as_of, run_ts)
    return _store(spark, store_root, "build").write(
        "gold/rpt_sales_daily", sales.daily_sales(b.orders(), b.clock.run_ts))


def sales_weekly(spark: SparkSession, location: str) -> DataFrame:
    return sales.weekly_sales(Build(spark, location).orders())


def sales_monthly(spark: SparkSession, location: str, as_of: date | None = None,
                  run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    b = Build(spark, location, as_of, run_ts)
    return _store(spark, store_root, "build").write(
        "gold/rpt_sales_monthly", sales.monthly_sales(b.orders(), b.clock.run_ts))


def sales_by_status(spark: SparkSession, location: str, as_of: date | None = None,
                    run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    b = Build(spark, location, as_of, run_ts)
    return _store(spark, store_root, "build").write(
        "gold/rpt_order_status", sales.sales_by_status(b.orders(), b.clock.run_ts))


def sales_by_product(spark: SparkSession, location: str, as_of: date | None = None,
                     run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    b = Build(spark, location, as_of, run_ts)
    return _store(spark, store_root, "build").write(
        "gold/rpt_product_sales", sales.sales_by_product(b.line_fact(), b.products(), b.clock.run_ts))


def sales_by_region(spark: SparkSession, location: str) -> DataFrame:
    b = Build(spark, location)
    return sales.sales_by_region(b.orders(), b.addresses())


def new_vs_returning_monthly(spark: SparkSession, location: str) -> DataFrame:
    return sales.new_vs_returning_monthly(Build(spark, location).orders())


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return sales.cohort_retention(Build(spark, location).orders())


def delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    return sales.delivery_performance(Build(spark, location).current("orders"))


def top_products_monthly(spark: SparkSession, location: str) -> DataFrame:
    b = Build(spark, location)
    return sales.top_products_monthly(b.current("items"), b.current("orders"))


def sales_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Per month: orders and sales as known at month end and as known now."""
    return sales.sales_restatement(Build(spark, location).land.orders)


# ---------------------------------------------------------------- customers
def customer_report(spark: SparkSession, location: str, as_of: date | None = None,
                    run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Per-customer history, RFM segment, site activity and conversion rates."""
    b = Build(spark, location, as_of, run_ts)
    return _store(spark, store_root, "build").write(
        "gold/rpt_customers", customers.customer_report(b.users(), b.orders(), b.events(), b.clock.as_of))


def customer_segment_counts(spark: SparkSession, location: str, as_of: date | None = None,
                            run_ts: datetime | None = None) -> DataFrame:
    """Customers and their money per RFM segment."""
    b = Build(spark, location, as_of, run_ts)
    return customers.segment_counts(
        customers.customer_report(b.users(), b.orders(), b.events(), b.clock.as_of))


def duplicate_emails(spark: SparkSession, location: str) -> DataFrame:
    """Mailboxes shared by several user accounts (case and padding ignored)."""
    return customers.duplicate_emails(Build(spark, location).users())


def customer_identity_graph(spark: SparkSession, location: str) -> DataFrame:
    """Accounts of one person, linked transitively by e-mail or phone."""
    ensure_checkpoint_dir(spark)
    return customers.identity_graph(Build(spark, location).users())


def customer_master(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """One record per person over all accounts; the table ``silver/persons`` gives every account's person."""
    b = Build(spark, location)
    ensure_checkpoint_dir(spark)
    persons = _store(spark, store_root, "build").write("silver/persons", customers.identity_graph(b.users()).select(
        "user_id", F.col("cluster_id").alias("person_id")))
    return customers.customer_master(b.current("users"), persons, b.current("orders"))


def customer_erasure(spark: SparkSession, location: str, cleaned: str | None = None) -> DataFrame:
    """Write copies of the landed tables without the personal data of deleted customers; report what went.

    ``cleaned`` is a new folder, laid out like the landing folder, so that other jobs can read it.  The job fails
    when a copy still names a deleted customer.
    """
    target = cleaned or scratch_location(spark, "cleaned")
    ensure_checkpoint_dir(spark)
    names = ["shop_users", "shop_addresses", "shop_orders", "shop_events"]
    landed = {name: columns_as_landed(spark, location, name) for name in names}
    erased = erasure.erased_users(landed["shop_users"]).checkpoint()
    for name, rows in erasure.without_erased(landed, erased).items():
        rows.write.parquet(table_path(target, name))
    copies = {name: spark.read.schema(landed[name].schema).parquet(table_path(target, name)) for name in names}
    erasure.assert_erased(copies, erased)
    return erasure.erasure_report(landed, copies)


# ---------------------------------------------------------------- inventory
def _lines(b: Build, created_since: date | None = None) -> DataFrame:
    return inventory.demand_lines(b.line_fact(), b.orders(created_since))


def _report_window_start(as_of: date, rules: inventory.StockRules = inventory.StockRules()) -> date:
    """Earliest order date any window of the inventory report looks at."""
    return min(as_of - timedelta(days=rules.demand_days),
               inventory.week_monday(as_of) - timedelta(weeks=rules.recent_weeks),
               inventory.month_first(as_of))


def category_report(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    """Per product category: stock, sales of the last 90 days and days of stock cover."""
    b = Build(spark, location, as_of)
    return inventory.category_report(b.current("products"), b.current("product_details"), b.current("items"),
                                     b.current("orders"), b.clock.as_of)


def category_sales_history(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales per category, by the price and category that each product had when ordered."""
    b = Build(spark, location)
    return history.category_sales_history(b.current("orders"), b.current("items"), b.products(), b.product_details(),
                                          b.current("product_details"))


def demand_lines(spark: SparkSession, location: str) -> DataFrame:
    """Order lines of demand orders (not cancelled or returned) with time buckets."""
    return _lines(Build(spark, location))


def demand_daily(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    b = Build(spark, location, as_of)
    since = b.clock.as_of - timedelta(days=90)
    return inventory.demand_daily(_lines(b, since), b.clock.as_of)


def demand_weekly(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    b = Build(spark, location, as_of)
    since = inventory.week_monday(b.clock.as_of) - timedelta(weeks=12)
    return inventory.demand_weekly(_lines(b, since), b.clock.as_of)


def _twelve_months_back(as_of: date) -> date:
    return inventory.add_months(inventory.month_first(as_of), -12)


def demand_monthly(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    b = Build(spark, location, as_of)
    since = _twelve_months_back(b.clock.as_of)
    return inventory.demand_monthly(_lines(b, since), b.clock.as_of)


def budget_vs_actual(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    b = Build(spark, location, as_of)
    since = _twelve_months_back(b.clock.as_of)
    monthly = inventory.demand_monthly(_lines(b, since), b.clock.as_of)
    return inventory.budget_vs_actual(monthly, b.budget())


def inventory_turnover(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    b = Build(spark, location, as_of)
    lines = _lines(b, _report_window_start(b.clock.as_of))
    return inventory.inventory_turnover(b.products(), lines, b.clock.as_of)


def demand_forecast(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    b = Build(spark, location, as_of)
    lines = _lines(b, _report_window_start(b.clock.as_of))
    turnover = inventory.inventory_turnover(b.products(), lines, b.clock.as_of)
    return inventory.demand_forecast(turnover)


def inventory_report_plan(b: Build) -> DataFrame:
    lines = _lines(b, _report_window_start(b.clock.as_of))
    return inventory.inventory_report(b.products(), lines, b.budget(), b.clock.as_of,
                                      b.clock.run_ts)


def _test_stock(store: TableStore, report: DataFrame) -> None:
    """Store whether the report passes the negative-stock test and how many rows fail; warn when any does."""
    result = store.write("tests/negative_stock", quality.stock_outcome(report)).first()
    if not result["passed"]:
        log.warning("negative stock: %d rows of the inventory report fail", result["failures"])


def inventory_report(spark: SparkSession, location: str, as_of: date | None = None,
                     run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Write the inventory report as a new table version, test it, return it read back."""
    b = Build(spark, location, as_of, run_ts)
    store = _store(spark, store_root, "build")
    written = store.write("gold/rpt_inventory", inventory_report_plan(b))
    _test_stock(store, written)
    return written


def inventory_alerts(spark: SparkSession, location: str, as_of: date | None = None,
                     run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Critical-stock products of the last written inventory report, as a view."""
    store = _store(spark, store_root, "build")
    report = store.read("gold/rpt_inventory")
    if report is None:
        report = inventory_report(spark, location, as_of, run_ts, store.root)
    return publish_view(inventory.inventory_alerts(report), "daily_inventory_alerts")


def negative_stock_check(spark: SparkSession, location: str, as_of: date | None = None,
                         run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Data test on the last written inventory report: its rows with negative stock (none means pass).

    The table ``tests/negative_stock`` keeps the outcome and the number of failing rows.
    """
    store = _store(spark, store_root, "build")
    report = store.read("gold/rpt_inventory")
    if report is None:
        report = inventory_report(spark, location, as_of, run_ts, store.root)
    else:
        _test_stock(store, report)
    return inventory.negative_stock(report)


# ---------------------------------------------------------------- promotions
def _promo_orders(b: Build) -> DataFrame:
    return promotions.promo_orders(b.orders(), b.promos())


def promo_orders(spark: SparkSession, location: str) -> DataFrame:
    """Non-cancelled orders with a promotion code, with discount and size band."""
    return _promo_orders(Build(spark, location))


def promo_performance(spark: SparkSession, location: str) -> DataFrame:
    return promotions.promo_performance(_promo_orders(Build(spark, location)))


def promo_timeline(spark: SparkSession, location: str) -> DataFrame:
    return promotions.promo_timeline(_promo_orders(Build(spark, location)))


def promo_customer_type(spark: SparkSession, location: str) -> DataFrame:
    b = Build(spark, location)
    return promotions.promo_customer_type(_promo_orders(b), b.users())


def promo_product_mix(spark: SparkSession, location: str) -> DataFrame:
    b = Build(spark, location)
    return promotions.promo_product_mix(b.orders(), b.line_fact(), b.products())


def promo_top_products(spark: SparkSession, location: str) -> DataFrame:
    b = Build(spark, location)
    return promotions.promo_top_products(
        promotions.promo_product_mix(b.orders(), b.line_fact(), b.products()))


def _promo_report(store: TableStore, orders: DataFrame, lines: DataFrame, products: DataFrame, promos: DataFrame,
                  users: DataFrame, clock: Clock) -> DataFrame:
    """Write the promotion report.  The orders with a promotion are stored first, as every part of it reads them."""
    rows = store.write("silver/promo_orders", promotions.promo_order_rows(orders))
    return store.write("gold/rpt_promotions", promotions.promo_report(
        promotions.promo_orders(rows, promos), users, promotions.promo_product_mix(rows, lines, products),
        clock.as_of, clock.run_ts))


def promo_report(spark: SparkSession, location: str, as_of: date | None = None,
                 run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Promotion effectiveness report with acquisition cost and estimated ROI."""
    b = Build(spark, location, as_of, run_ts)
    return _promo_report(_store(spark, store_root, "build"), b.orders(), b.line_fact(), b.products(), b.promos(),
                         b.users(), b.clock)


# ---------------------------------------------------------------- clickstream
def session_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per browsing session: user, start, end, duration, step counts, conversion."""
    return clickstream.session_summary(Build(spark, location).events())


def conversion_funnel_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per day: sessions reaching view, cart, checkout and purchase."""
    return clickstream.conversion_funnel_daily(Build(spark, location).events())


def product_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Per product: views, cart adds, distinct viewers and cart rate."""
    return clickstream.product_funnel(Build(spark, location).events())


def abandoned_carts(spark: SparkSession, location: str) -> DataFrame:
    """Sessions that added to cart but never checked out or purchased."""
    return clickstream.abandoned_carts(Build(spark, location).events())


def late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Events that first landed more than seven days after they happened."""
    return clickstream.late_arrivals(Build(spark, location).events())


def conversion_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Per product: how long and how often customers look at it before they order it."""
    b = Build(spark, location)
    return clickstream.conversion_cycle(b.current("events"), b.current("orders"), b.current("items"))


# ---------------------------------------------------------------- data quality
def _staged_models(b: Build) -> dict[str, DataFrame]:
    return {"orders": b.orders(), "users": b.users(), "products": b.products(),
            "events": b.events()}


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Data test: staged rows with NULL in a required column."""
    return quality.check_not_null(_staged_models(Build(spark, location)))


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Data test: staged key values on more than one row."""
    return quality.check_unique(_staged_models(Build(spark, location)))


def check_range(spark: SparkSession, location: str) -> DataFrame:
    """Data test: staged rows with a negative amount or count."""
    return quality.check_range(_staged_models(Build(spark, location)))


def quality_summary(spark: SparkSession, location: str, as_of: date | None = None,
                    run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Run all declared data tests and store the outcomes, one summary row per test."""
    b = Build(spark, location, as_of, run_ts)
    return _store(spark, store_root, "build").write(
        "tests/quality_summary", quality.quality_summary(_staged_models(b), inventory_report_plan(b)))


def run_data_tests(spark: SparkSession, location: str, as_of: date | None = None,
                   run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Run every data test and store the outcomes, then fail if any failed; returns the summary when all pass."""
    return quality.assert_passed(quality_summary(spark, location, as_of, run_ts, store_root))


def source_freshness(spark: SparkSession, location: str, as_of: date | None = None,
                     run_ts: datetime | None = None) -> DataFrame:
    """Age of the budget sheet's newest load against 24 h warn and 48 h error limits."""
    b = Build(spark, location, as_of, run_ts)
    return quality.source_freshness(b.budget(), b.clock.run_ts)


def referential_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Orphan child rows and values per foreign-key relation of the landed tables."""
    b = Build(spark, location)
    tables = {"orders": b.orders(), "order_items": b.items(), "users": b.users(),
              "addresses": b.addresses(), "products": b.products(), "promos": b.promos(),
              "events": b.events(), "budget": b.budget()}
    return quality.referential_integrity(tables)


def _validated(store: TableStore, staged: DataFrame, rules, table: str) -> DataFrame:
    """Check rows once, store them with their verdicts, and quarantine the rejected ones with their reasons."""
    checked = store.write(f"checked/{table}", quality.validate_rows(staged, rules))
    store.write(f"quarantine/{table}", checked.where(~F.col("is_valid")).drop("is_valid"))
    return checked


def order_validation(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Check live orders: valid ones become the staged order table, the rest go to quarantine.

    The staged table records the newest sync time of all checked rows, so a later incremental
    load does not bring rejected rows back.
    """
    store = _store(spark, store_root, "validation")
    checked = _validated(store, Build(spark, location).orders(), quality.ORDER_RULES, "orders")
    PartitionedTable(store, "staging/orders").write(
        checked.where("is_valid"), star.creation_month(), None, star.STAGED_ORDER_SCHEMA,
        star.next_mark(None, checked))
    return checked.select(quality.ORDER_RULES.key, "_fivetran_synced", "is_valid", "reasons")


def _validated_events(b: Build, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """All live events with their verdicts, and the valid ones, which become the staged event table."""
    checked = _validated(store, b.events(), quality.EVENT_RULES, "events")
    return checked, store.write("staging/events", checked.where("is_valid").drop("is_valid", "reasons"))


def event_validation(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Check live events: valid ones become the staged event table, the rest go to quarantine.

    From then on, loads of the event fact into the same store check the landed events anew and take the valid ones.
    """
    checked, _ = _validated_events(Build(spark, location), _store(spark, store_root, "validation"))
    return checked.select(quality.EVENT_RULES.key, "_fivetran_synced", "is_valid", "reasons")


def _staged_events(b: Build, store: TableStore) -> DataFrame:
    """The events to load: all live ones, or the valid ones where the store keeps validated events."""
    return b.events() if store.current_version("staging/events") is None else _validated_events(b, store)[1]


# ---------------------------------------------------------------- star schema
def _replace_months(table: PartitionedTable, schema, previous: DataFrame, batch: DataFrame, keys: list[str],
                    part, mark=None) -> DataFrame:
    """Replace the batch's keys; only the months that hold them or the batch are read and rewritten."""
    touched = star.touched_partitions(previous, batch, keys, part)
    rows = replace_by_key(table.read(schema, touched), batch.select(*schema.fieldNames()), keys)
    return table.write(rows, part, touched, schema, mark)


def load_staged_orders(b: Build, store: TableStore) -> DataFrame:
    """One incremental run of the staged order table; returns the published state.

    The table is partitioned by creation month and a run rewrites only the
    months its batch touches (its own rows' months and the months holding
    rows of the orders it replaces).
    """
    table = PartitionedTable(store, "staging/orders")
    previous = table.read(star.STAGED_ORDER_SCHEMA)
    mark = table.mark()
    batch = staging.stage_orders_all(star.synced_after(b.land.orders, previous, mark))
    part = star.creation_month()
    if previous is None:
        return table.write(batch, part, None, star.STAGED_ORDER_SCHEMA, star.next_mark(None, batch))
    new_mark = star.next_mark(mark, batch)
    if new_mark == mark:
        return previous
    return _replace_months(table, star.STAGED_ORDER_SCHEMA, previous, batch, ["order_id"], part, new_mark)


def load_staged_items(b: Build, store: TableStore) -> DataFrame:
    """One incremental run of the staged order-line table; returns the published state.

    The table is partitioned by landing month; a run rewrites the newest months
    its batch lands in plus the months holding lines it replaces.  It fails, and the
    table stays, when the landed files or the stored table have other columns or types than declared.
    """
    check_same_schema(b.land.order_items, columns_as_landed(b.spark, b.location, "shop_order_items"))
    table = PartitionedTable(store, "staging/order_items")
    previous = table.read(star.STAGED_ITEM_SCHEMA)
    mark = table.mark()
    batch = staging.stage_order_items_all(star.synced_after(b.land.order_items, previous, mark))
    part = star.sync_month()
    if previous is None:
        return table.write(batch, part, None, star.STAGED_ITEM_SCHEMA, star.next_mark(None, batch))
    new_mark = star.next_mark(mark, batch)
    if new_mark == mark:
        return previous
    keys = ["order_id", "product_id"]
    stored = table.as_stored()
    check_mergeable(previous if stored is None else stored, batch, keys)
    return _replace_months(table, star.STAGED_ITEM_SCHEMA, previous, batch, keys, part, new_mark)


def stage_orders(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Load newly synced live orders into the staged order table (replace by order id)."""
    return load_staged_orders(Build(spark, location), _store(spark, store_root, "build"))


def stage_order_items(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Merge newly synced live order lines into the staged line table."""
    return load_staged_items(Build(spark, location), _store(spark, store_root, "build"))


def _dimension(spark, location, store_root, name, build_dim):
    store = _store(spark, store_root, "build")
    return store.write(f"gold/{name}", build_dim(Build(spark, location)))


def dim_addresses(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the address dimension whole."""
    return _dimension(spark, location, store_root, "dim_addresses",
                      lambda b: star.dim_addresses(b.addresses()))


def dim_users(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the user dimension whole."""
    return _dimension(spark, location, store_root, "dim_users", lambda b: star.dim_users(b.users()))


def dim_products(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the product dimension whole."""
    return _dimension(spark, location, store_root, "dim_products",
                      lambda b: star.dim_products(b.products()))


def dim_promos(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the promotion dimension whole."""
    return _dimension(spark, location, store_root, "dim_promos",
                      lambda b: star.dim_promos(b.promos()))


def load_fact_orders(b: Build, store: TableStore) -> DataFrame:
    staged = load_staged_orders(b, store)
    previous = store.read("gold/fact_orders")
    return store.write("gold/fact_orders", star.next_fact_orders(staged, previous, b.clock.run_ts))


FACT_ITEM_SCHEMA = "order_id string, product_id string, quantity bigint, item_revenue_total double"


def load_fact_order_items(b: Build, store: TableStore) -> DataFrame:
    """Append this run's new lines as one committed part; the fact is the union of parts.

    The fact is insert-only, so a run writes only its new rows instead of
    rewriting the table.
    """
    return load_fact_order_items_from(load_staged_items(b, store), b.products(), store)


def load_fact_order_items_from(staged: DataFrame, products: DataFrame, store: TableStore) -> DataFrame:
    parts = BatchLog(store, "gold/fact_order_items")
    committed = parts.committed()
    previous = parts.read(FACT_ITEM_SCHEMA) if committed else None
    new_rows = star.new_fact_order_items(staged, products, previous)
    parts.write(parts.next_id(), new_rows.select("order_id", "product_id", "quantity",
                                                 "item_revenue_total"))
    return parts.read(FACT_ITEM_SCHEMA)


def load_fact_events(b: Build, store: TableStore) -> DataFrame:
    """Load or reload the event fact; a later run rewrites only the months it touches."""
    table, events = PartitionedTable(store, "gold/fact_events"), _staged_events(b, store)
    previous = table.read(star.FACT_EVENT_SCHEMA)
    part = star.creation_month()
    if previous is None:
        first = star.next_fact_events(events, None, b.clock.as_of, b.clock.run_ts)
        return table.write(first, part, None, star.FACT_EVENT_SCHEMA)
    batch = star.lookback_batch(events, b.clock.as_of, b.clock.run_ts)
    return _replace_months(table, star.FACT_EVENT_SCHEMA, previous, batch, ["event_id"], part)


def load_products_history(b: Build, store: TableStore) -> DataFrame:
    """Bring product rows landed since the last run into the history of the product dimension.

    Versions are kept by the month that ended them, so a run rewrites the open versions and the months
    in which it ends some.
    """
    table, schema = PartitionedTable(store, "gold/dim_products_history"), history.VERSION_SCHEMA
    mark, part = table.mark(), history.closing_month()
    states = history.product_states(star.synced_after(b.land.products, None, mark))
    newest = high_water_mark(states, "valid_from")
    if mark is None:
        return table.write(history.product_versions(states), part, None, schema, newest)
    if newest is None:
        return table.read(schema)
    current = table.read(schema, {"current"})
    # Several steps below look at the batch's versions, so they are computed once.
    versions = store.write("work/product_versions", history.product_versions(states, current))
    months = {row["month"] for row in versions.select(part.alias("month")).distinct().collect()} | {"current"}
    rows = replace_by_key(table.read(schema, months), versions, ["product_id", "valid_from"])
    return table.write(rows, part, months, schema, newest)


def dim_products_history(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Which name, price and stock applied to each product, from when until when."""
    return load_products_history(Build(spark, location), _store(spark, store_root, "build"))


def fact_orders(spark: SparkSession, location: str, as_of: date | None = None,
                run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Stage orders, then restamp every staged order into the order fact."""
    return load_fact_orders(Build(spark, location, as_of, run_ts), _store(spark, store_root, "build"))


def fact_order_items(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Stage order lines, then append lines with new keys to the line fact."""
    return load_fact_order_items(Build(spark, location), _store(spark, store_root, "build"))


def fact_events(spark: SparkSession, location: str, as_of: date | None = None,
                run_ts: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Load live events into the event fact, reloading the last seven days on later runs."""
    return load_fact_events(Build(spark, location, as_of, run_ts), _store(spark, store_root, "build"))


def changed_orders(spark: SparkSession, location: str, as_of: date | None = None,
                   fact: DataFrame | None = None) -> DataFrame:
    """Staged orders that are new or changed relative to an order fact.

    Without a fact they are compared with what had landed 30 days before ``as_of``.
    """
    b = Build(spark, location, as_of)
    if fact is None:
        fact = b.orders().where(F.col(SYNCED) < ntz_literal(b.clock.as_of - timedelta(days=30)))
    return star.changed_orders(b.orders(), fact)


# ---------------------------------------------------------------- streaming
def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_order_upserts(spark: SparkSession, location: str, store_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed orders into the current-order table; returns it once caught up."""
    from shoplake.streaming import pipelines
    store = _store(spark, store_root, "stream")
    _drain(pipelines.stream_order_upserts(spark, location, store, max_files_per_trigger))
    return pipelines.current_orders_state(store)


def stream_fact_events(spark: SparkSession, location: str, store_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed events into the deduplicated event fact; returns it once caught up."""
    from shoplake.streaming import pipelines
    store = _store(spark, store_root, "stream")
    _drain(pipelines.stream_fact_events(spark, location, store, max_files_per_trigger))
    return pipelines.event_fact_state(store)


def stream_daily_sales(spark: SparkSession, location: str, store_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed orders into exact daily sales totals; returns them once caught up."""
    from shoplake.streaming import pipelines
    store = _store(spark, store_root, "stream")
    _drain(pipelines.stream_daily_sales(spark, location, store, max_files_per_trigger))
    return pipelines.daily_sales_state(store)


def stream_session_activity(spark: SparkSession, location: str, store_root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed events into per-session activity; returns it once caught up."""
    from shoplake.streaming import pipelines
    store = _store(spark, store_root, "stream")
    _drain(pipelines.stream_session_activity(spark, location, store, max_files_per_trigger))
    return pipelines.session_state(store)


def campaign_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Per campaign and month: the orders it brought and their revenue."""
    b = Build(spark, location)
    return clickstream.campaign_attribution(b.current("events"), b.current("orders"))


# ---------------------------------------------------------------- approximate
def approx_daily_visitors(spark: SparkSession, location: str) -> DataFrame:
    """Per day: distinct visitors and sessions estimated with HyperLogLog++."""
    from shoplake.plans import approximate
    return approximate.approx_daily_visitors(Build(spark, location).events())


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per month: approximate median, p90 and p99 order total."""
    from shoplake.plans import approximate
    return approximate.approx_order_value_quantiles(Build(spark, location).orders())


def approx_top_viewed_products(spark: SparkSession, location: str) -> DataFrame:
    """Per month: products with at least 1% of the month's page views."""
    from shoplake.plans import approximate
    return approximate.top_viewed_products(Build(spark, location).events())


# ---------------------------------------------------------------- learned models
def churn_propensity(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    """Per customer: learned probability of not ordering in the next 90 days."""
    from shoplake.plans import models
    b = Build(spark, location, as_of)
    return models.churn_propensity(b.users(), b.orders(), b.events(), b.clock.as_of)


def customer_clusters(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    """Per customer: a behaviour segment learned with k-means."""
    from shoplake.plans import models
    b = Build(spark, location, as_of)
    return models.customer_clusters(b.users(), b.orders(), b.events(), b.clock.as_of)


def product_recommendations(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    """Ten products for each visitor, ranked by the learned chance that they view them next."""
    from shoplake.plans import recommendations
    b = Build(spark, location, as_of)
    ensure_checkpoint_dir(spark)
    return recommendations.recommendations(b.events(), b.orders(), b.items(), b.products(), b.clock.as_of)


def demand_forecast_model(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    """Per product: next month's units from a regression on its recent months."""
    from shoplake.plans import models
    b = Build(spark, location, as_of)
    ensure_checkpoint_dir(spark)
    return models.demand_forecast_model(_lines(b), b.products(), b.clock.as_of)


# ---------------------------------------------------------------- whole build
def full_build(spark: SparkSession, location: str, as_of: date | None = None, run_ts: datetime | None = None,
               store_root: str | None = None) -> DataFrame:
    """Build and test everything like ``build_tables``, then fail if a data test failed."""
    store = _store(spark, store_root, "build")
    manifest = build_tables(spark, location, as_of, run_ts, store.root)
    quality.assert_passed(store.read("tests/quality_summary"))
    return manifest


def build_tables(spark: SparkSession, location: str, as_of: date | None = None, run_ts: datetime | None = None,
                 store_root: str | None = None) -> DataFrame:
    """Stage, publish dimensions, facts and reports in dependency order, then run the tests and store the outcomes.

    Later steps read the tables written by earlier ones, which cuts lineage at
    every layer.  Returns one row per published table with its version and
    row count, plus one row per data test in the ``tests`` layer.
    """
    b = Build(spark, location, as_of, run_ts)
    store = _store(spark, store_root, "build")
    clock = b.clock
    written: list[tuple[str, DataFrame]] = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        out = store.write(name, df)
        written.append((name, out))
        return out

    # staging: incremental loads and views
    orders = load_staged_orders(b, store)
    items = load_staged_items(b, store)
    written += [("staging/orders", orders), ("staging/order_items", items)]
    products, promos, users = b.products(), b.promos(), b.users()
    addresses, events = b.addresses(), b.events()
    publish_view(products, "stg_products")
    publish_view(promos, "stg_promos")
    publish_view(users, "stg_users")
    publish_view(addresses, "stg_addresses")
    publish_view(events, "stg_events")
    publish_view(staging.stage_budgets(b.budget()), "stg_budgets")
    # dimensions, rebuilt whole
    publish("gold/dim_addresses", star.dim_addresses(addresses))
    publish("gold/dim_users", star.dim_users(users))
    publish("gold/dim_products", star.dim_products(products))
    publish("gold/dim_promos", star.dim_promos(promos))
    written.append(("gold/dim_products_history", load_products_history(b, store)))
    # facts
    fact_o = publish("gold/fact_orders", star.next_fact_orders(
        orders, store.read("gold/fact_orders"), clock.run_ts))
    fact_i = load_fact_order_items_from(items, products, store)
    written.append(("gold/fact_order_items", fact_i))
    written.append(("gold/fact_events", load_fact_events(b, store)))
    # reports over the published facts
    fact_orders_rows = fact_o.drop(star.STAMP)
    publish("gold/rpt_sales_daily", sales.daily_sales(fact_orders_rows, clock.run_ts))
    publish("gold/rpt_sales_monthly", sales.monthly_sales(fact_orders_rows, clock.run_ts))
    publish("gold/rpt_order_status", sales.sales_by_status(fact_orders_rows, clock.run_ts))
    publish("gold/rpt_product_sales", sales.sales_by_product(fact_i, products, clock.run_ts))
    publish("gold/rpt_customers", customers.customer_report(users, fact_orders_rows, events,
                                                            clock.as_of))
    window_start = ntz_literal(_report_window_start(clock.as_of))
    lines = inventory.demand_lines(fact_i, fact_orders_rows.where(F.col("created_at") >= window_start))
    report = publish("gold/rpt_inventory", inventory.inventory_report(
        products, lines, b.budget(), clock.as_of, clock.run_ts))
    publish_view(inventory.inventory_alerts(report), "daily_inventory_alerts")
    written.append(("gold/rpt_promotions",
                    _promo_report(store, fact_orders_rows, fact_i, products, promos, users, clock)))
    # data tests on the staged views and the written report
    summary = publish("tests/quality_summary", quality.quality_summary(
        {"orders": orders, "users": users, "products": products, "events": events}, report))
    versions = {name: PartitionedTable(store, name).version()
                for name in ("staging/orders", "staging/order_items", "gold/fact_events", "gold/dim_products_history")}
    versions["gold/fact_order_items"] = BatchLog(store, "gold/fact_order_items").next_id()
    manifest = [(name, versions.get(name) or store.current_version(name), df.count()) for name, df in written]
    tables = spark.createDataFrame(manifest, "table string, version int, row_count bigint")
    tests = summary.select(F.concat_ws("/", F.lit("tests"), "model", "column_name", "test")
                           .alias("table"), F.lit(None).cast("int").alias("version"),
                           F.col("failures").alias("row_count"))
    return tables.unionByName(tests)


# ---------------------------------------------------------------- report parts
def customer_lifetime(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    """Purchase history per customer, non-buyers included."""
    b = Build(spark, location, as_of)
    return customers.customer_lifetime(b.users(), b.orders(), b.clock.as_of)


def customer_rfm(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    """Recency, frequency, money and segment per buyer."""
    b = Build(spark, location, as_of)
    return customers.customer_rfm(b.orders(), b.clock.as_of)


def customer_activity(spark: SparkSession, location: str) -> DataFrame:
    """Per known visitor: events, sessions, funnel steps and conversion rates."""
    return customers.site_activity(Build(spark, location).events())


def promo_acquisition(spark: SparkSession, location: str) -> DataFrame:
    """Per promotion: new and returning customers and the discount per new customer."""
    b = Build(spark, location)
    po = _promo_orders(b)
    return promotions.promo_acquisition_cost(promotions.promo_customer_type(po, b.users()),
                                             promotions.promo_performance(po))


def promo_recent(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    """Per promotion: days with orders and revenue over the last 30 days."""
    b = Build(spark, location, as_of)
    return promotions.promo_recent(promotions.promo_timeline(_promo_orders(b)), b.clock.as_of)


def promo_roi(spark: SparkSession, location: str) -> DataFrame:
    """Per promotion: revenue per discount dollar, estimated ROI and effectiveness class."""
    return promotions.promo_roi(promotions.promo_performance(_promo_orders(Build(spark, location))))
