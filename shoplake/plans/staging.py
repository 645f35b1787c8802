"""Staging layer: live rows of the landed tables with typed, conformed columns.

Staging drops tombstoned rows (a NULL tombstone counts as live), drops the
tombstone column, and turns zoned timestamps into their UTC wall time so that
days, weeks and months are calendar buckets in UTC.  Values are otherwise
copied unchanged: no trimming, case folding or deduplication happens here;
repeated rows and repeated keys stay, and data tests report them separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shoplake.functions.columns import is_live, surrogate_key, utc_wall
from shoplake.sources.schemas import DELETED, SYNCED

ORDER_COLUMNS = ["order_id", "shipping_service", "shipping_cost", "address_id", "created_at",
                 "promo_id", "estimated_delivery_at", "order_cost", "user_id", "order_total",
                 "delivered_at", "tracking_id", "status"]


def live(raw: DataFrame, flag: str = DELETED) -> DataFrame:
    """Rows whose tombstone is not true."""
    return raw.where(is_live(flag))


def conform(df: DataFrame) -> DataFrame:
    """Drop the tombstone column and show zoned timestamps as UTC wall time."""
    cols = []
    for field in df.schema.fields:
        if field.name == DELETED:
            continue
        if isinstance(field.dataType, TimestampType):
            cols.append(utc_wall(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def stage(raw: DataFrame) -> DataFrame:
    """Live rows with conformed columns, in source order."""
    return conform(live(raw))


def stage_addresses(raw: DataFrame) -> DataFrame:
    return stage(raw).select("address_id", "zipcode", "country", "address", "state", SYNCED)


def stage_users(raw: DataFrame) -> DataFrame:
    return stage(raw).select("user_id", "updated_at", "address_id", "last_name", "created_at",
                             "phone_number", "total_orders", "first_name", "email", SYNCED)


def stage_products(raw: DataFrame) -> DataFrame:
    return stage(raw).select("product_id", "price", "name", "inventory", SYNCED)


def stage_promos(raw: DataFrame) -> DataFrame:
    return stage(raw).select("promo_id", "discount", "status", SYNCED)


def stage_events(raw: DataFrame) -> DataFrame:
    return stage(raw).select("event_id", "page_url", "event_type", "user_id", "product_id",
                             "session_id", "created_at", "order_id", SYNCED)


def stage_orders_all(raw: DataFrame) -> DataFrame:
    """Every live order row, as a first build stages them (repeats kept)."""
    return stage(raw).select(*ORDER_COLUMNS, SYNCED)


def stage_order_items_all(raw: DataFrame) -> DataFrame:
    """Every live order line, as a first build stages them (repeats kept)."""
    return stage(raw).select("order_id", "product_id", "quantity", SYNCED)


def stage_budgets(raw: DataFrame) -> DataFrame:
    """The budget sheet with a surrogate key per product and month; nothing filtered."""
    return raw.select(
        surrogate_key("product_id", F.date_format("month", "yyyy-MM-dd")).alias("budget_id"),
        F.col("product_id"),
        F.col("quantity"),
        F.col("month").alias("monthly_date"),
        utc_wall(SYNCED).alias("date_load"),
    )
