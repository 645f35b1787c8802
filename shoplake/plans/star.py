"""Star schema: staged incremental loads, dimensions and facts.

Each ``next_*`` function derives the next state of a table from its last
published state (``None`` on a first run) and the landed rows; the job layer
writes that state as a new table version and publishes it only after the
write succeeded.  High-water marks are applied to the raw sync column, so the
Parquet scan skips row groups that were loaded before.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

from shoplake.functions.columns import ntz_literal, ts_literal
from shoplake.operators.incremental import (high_water_mark, lookback_start, new_keys_only, reload_lookback,
                                            replace_by_key, require_keys)
from shoplake.plans.sales import line_fact
from shoplake.sources.schemas import SYNCED

STAMP = "dbt_updated_at"

_S, _D, _NTZ = StringType(), DoubleType(), TimestampNTZType()
STAGED_ORDER_SCHEMA = StructType([StructField(n, t) for n, t in [
    ("order_id", _S), ("shipping_service", _S), ("shipping_cost", _D), ("address_id", _S),
    ("created_at", _NTZ), ("promo_id", _S), ("estimated_delivery_at", _NTZ), ("order_cost", _D),
    ("user_id", _S), ("order_total", _D), ("delivered_at", _NTZ), ("tracking_id", _S),
    ("status", _S), (SYNCED, _NTZ)]])
FACT_EVENT_SCHEMA = StructType([StructField(n, t) for n, t in [
    ("event_id", _S), ("user_id", _S), ("product_id", _S), ("session_id", _S),
    ("event_type", _S), ("page_url", _S), ("order_id", _S), ("created_at", _NTZ),
    (SYNCED, _NTZ), (STAMP, TimestampType())]])


STAGED_ITEM_SCHEMA = StructType([StructField("order_id", _S), StructField("product_id", _S),
                                 StructField("quantity", LongType()), StructField(SYNCED, _NTZ)])


def sync_month() -> Column:
    """Partition value of a staged line: the month it landed (new batches land in new months)."""
    return F.coalesce(F.date_format(F.col(SYNCED), "yyyy-MM"), F.lit("none"))


def next_mark(previous_mark, batch: DataFrame):
    """High-water mark after loading ``batch``: the later of the old mark and its newest sync."""
    newest = high_water_mark(batch, SYNCED)
    if previous_mark is None:
        return newest
    return previous_mark if newest is None else max(previous_mark, newest)


def creation_month(col: str = "created_at") -> Column:
    """Partition value of a row: its creation month as ``yyyy-MM`` (``none`` when unknown)."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM"), F.lit("none"))


def touched_partitions(previous: DataFrame, batch: DataFrame, keys: list[str],
                       part: Column) -> set[str]:
    """Partitions a replace-by-key touches: the batch's own and those holding its keys.

    Only the partition values (at most one per month) reach the driver.
    """
    own = batch.select(part.alias("p")).distinct()
    holding = (previous.join(batch.select(*keys).distinct(), keys, "left_semi")
               .select(part.alias("p")).distinct())
    return {r["p"] for r in own.union(holding).distinct().collect()}


def synced_after(raw: DataFrame, previous: DataFrame | None, mark=None) -> DataFrame:
    """Raw rows synced strictly after the target's newest sync (all rows without one).

    ``mark`` is the target's recorded high-water mark; without it the target is
    scanned for its newest sync time.
    """
    if mark is None:
        mark = high_water_mark(previous, SYNCED)
    if mark is None:
        return raw
    # The staged mark is UTC wall time; compare it as an instant on the raw column.
    return raw.where(F.col(SYNCED) > ts_literal(mark.replace(tzinfo=timezone.utc)))


def dim_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.select("address_id", "address", "zipcode", "state", "country")


def dim_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "name", "price", "inventory")


def dim_promos(promos: DataFrame) -> DataFrame:
    return promos.select("promo_id", "discount", "status")


def dim_users(users: DataFrame) -> DataFrame:
    return users.select("user_id", "email", "first_name", "last_name", "phone_number",
                        "created_at", "updated_at", "total_orders", "address_id")


FACT_ORDER_COLUMNS = ["order_id", "user_id", "address_id", "promo_id", "created_at", "status",
                      "shipping_service", "shipping_cost", "order_cost", "order_total",
                      "estimated_delivery_at", "delivered_at", "tracking_id", SYNCED, STAMP]

FACT_EVENT_COLUMNS = ["event_id", "user_id", "product_id", "session_id", "event_type", "page_url",
                      "order_id", "created_at", SYNCED, STAMP]


def next_fact_orders(staged_orders: DataFrame, previous: DataFrame | None,
                     run_ts: datetime) -> DataFrame:
    """Every staged order restamped with the run time, replacing fact rows by order id."""
    batch = staged_orders.withColumn(STAMP, ts_literal(run_ts)).select(*FACT_ORDER_COLUMNS)
    return replace_by_key(previous, batch, ["order_id"])


def new_fact_order_items(staged_items: DataFrame, products: DataFrame,
                         previous: DataFrame | None) -> DataFrame:
    """Only the lines whose (order_id, product_id) the fact does not hold yet.

    Keys are checked on the staged lines: the product join would drop a line without a product.
    """
    require_keys(staged_items, ["order_id", "product_id"])
    return new_keys_only(previous, line_fact(staged_items, products), ["order_id", "product_id"])


def next_fact_events(staged_events: DataFrame, previous: DataFrame | None, as_of: date,
                     run_ts: datetime, lookback_days: int = 7) -> DataFrame:
    """All events on a first run; afterwards reload the last days, replacing by event id."""
    stamped = staged_events.withColumn(STAMP, ts_literal(run_ts)).select(*FACT_EVENT_COLUMNS)
    return reload_lookback(previous, stamped, ["event_id"], "created_at", as_of, lookback_days)


def lookback_batch(staged_events: DataFrame, as_of: date, run_ts: datetime,
                   lookback_days: int = 7) -> DataFrame:
    """Events created since midnight ``lookback_days`` before ``as_of``, stamped for loading."""
    stamped = staged_events.withColumn(STAMP, ts_literal(run_ts)).select(*FACT_EVENT_COLUMNS)
    return stamped.where(F.col("created_at") >= ntz_literal(lookback_start(as_of, lookback_days)))


def changed_orders(staged_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged orders that are new or changed against a previous order fact.

    A row passes when it was created after the fact's newest order, when the
    fact holds the order with a different non-NULL status, or when it was
    delivered after the fact's newest delivery (1900-01-01 if none).  The two
    maxima are one-row aggregates brought back as literals.
    """
    marks = fact.agg(F.max("created_at").alias("c"), F.max("delivered_at").alias("d")).first()
    newest_created, newest_delivered = marks["c"], marks["d"] or datetime(1900, 1, 1)
    known = fact.groupBy("order_id").agg(F.min("status").alias("_least"), F.max("status").alias("_greatest"))
    joined = staged_orders.join(known, "order_id", "left")
    created_later = (F.col("created_at") > ntz_literal(newest_created)
                     if newest_created else F.lit(False))
    status_changed = F.coalesce((F.col("_least") != F.col("status")) | (F.col("_greatest") != F.col("status")),
                                F.lit(False))
    delivered_later = (F.col("delivered_at").isNotNull()
                       & (F.col("delivered_at") > ntz_literal(newest_delivered)))
    keep = F.coalesce(created_later, F.lit(False)) | status_changed | delivered_later
    return joined.where(keep).select(*staged_orders.columns)
