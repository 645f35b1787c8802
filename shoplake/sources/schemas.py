"""Declared schemas of the landed tables.

The replication service lands eight operational tables and one budget sheet.
Every replicated table ends with a tombstone flag and a sync time.  Schemas
are declared, never inferred.  A column that a file lacks reads as NULL; loads that
must not accept that compare the files first (``sources.landing.columns_as_landed``).
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

DELETED = "_fivetran_deleted"
SYNCED = "_fivetran_synced"

_S, _L, _D = StringType(), LongType(), DoubleType()
_TS, _NTZ, _B = TimestampType(), TimestampNTZType(), BooleanType()


def _replicated(*fields: tuple) -> StructType:
    cols = [StructField(n, t, True) for n, t in fields]
    cols += [StructField(DELETED, _B, True), StructField(SYNCED, _TS, True)]
    return StructType(cols)


ADDRESSES = _replicated(("address_id", _S), ("zipcode", _L), ("country", _S),
                        ("address", _S), ("state", _S))

EVENTS = _replicated(("event_id", _S), ("page_url", _S), ("event_type", _S),
                     ("user_id", _S), ("product_id", _S), ("session_id", _S),
                     ("created_at", _NTZ), ("order_id", _S))

ORDER_ITEMS = _replicated(("order_id", _S), ("product_id", _S), ("quantity", _L))

ORDERS = _replicated(("order_id", _S), ("shipping_service", _S), ("shipping_cost", _D),
                     ("address_id", _S), ("created_at", _TS), ("promo_id", _S),
                     ("estimated_delivery_at", _TS), ("order_cost", _D), ("user_id", _S),
                     ("order_total", _D), ("delivered_at", _TS), ("tracking_id", _S),
                     ("status", _S))

PRODUCTS = _replicated(("product_id", _S), ("price", _D), ("name", _S), ("inventory", _L))

PRODUCT_DETAILS = _replicated(("product_id", _S), ("category", _S), ("supplier_id", _S))

PROMOS = _replicated(("promo_id", _S), ("discount", _L), ("status", _S))

USERS = _replicated(("user_id", _S), ("updated_at", _TS), ("address_id", _S),
                    ("last_name", _S), ("created_at", _TS), ("phone_number", _S),
                    ("total_orders", _L), ("first_name", _S), ("email", _S))

# The budget sheet has a row id and a sync time but no tombstone.
BUDGET = StructType([StructField("_row", _L, True), StructField("product_id", _S, True),
                     StructField("quantity", _L, True), StructField("month", DateType(), True),
                     StructField(SYNCED, _TS, True)])

# Landed table name -> declared schema.
LANDED = {
    "shop_addresses": ADDRESSES,
    "shop_events": EVENTS,
    "shop_order_items": ORDER_ITEMS,
    "shop_orders": ORDERS,
    "shop_products": PRODUCTS,
    "shop_product_details": PRODUCT_DETAILS,
    "shop_promos": PROMOS,
    "shop_users": USERS,
    "shop_budget": BUDGET,
}

# Business keys of the replicated tables.
KEYS = {
    "shop_addresses": ["address_id"],
    "shop_events": ["event_id"],
    "shop_order_items": ["order_id", "product_id"],
    "shop_orders": ["order_id"],
    "shop_products": ["product_id"],
    "shop_product_details": ["product_id"],
    "shop_promos": ["promo_id"],
    "shop_users": ["user_id"],
}
