"""The history of products: which values applied from when until when, and sales by the values of their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import category_name, is_live, month_start, utc_wall
from shoplake.operators.sequences import with_neighbour
from shoplake.sources.schemas import DELETED, SYNCED

TRACKED = ["name", "price", "inventory"]
VERSION_SCHEMA = ("product_id string, name string, price double, inventory bigint, "
                  "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")


def closing_month() -> Column:
    """Partition value of a version: the month that ended it, or ``current``.  Ended versions never change."""
    return F.coalesce(F.date_format("valid_to", "yyyy-MM"), F.lit("current"))


def product_states(raw: DataFrame) -> DataFrame:
    """Landed product rows as states: product_id, the tracked values, whether they are live, and since when."""
    return raw.select("product_id", *TRACKED, is_live(DELETED).alias("live"), utc_wall(SYNCED).alias("valid_from"))


def product_versions(states: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Versions that ``states`` open, with those of ``current`` that they continue or end.

    A live state opens a version when it is the product's first, follows a deletion or differs from the
    one before.  The next version or deletion ends it.  ``current`` holds the open version of
    products known from earlier runs; the states are later than these.
    """
    if current is not None:
        touched = current.join(states.select("product_id").distinct(), "product_id", "left_semi")
        states = states.unionByName(touched.select("product_id", *TRACKED, F.lit(True).alias("live"), "valid_from"))
    day = F.to_date("valid_from")
    once = states.dropDuplicates(["product_id", "valid_from"])
    values = F.struct("live", *TRACKED)
    beside = with_neighbour(once, "product_id", "valid_from", day, values, "before")
    changes = beside.where((F.col("live") & ~F.col("before").eqNullSafe(values))
                           | (~F.col("live") & F.col("before.live")))
    ended = with_neighbour(changes.drop("before"), "product_id", "valid_from", day, F.col("valid_from"), "valid_to",
                           following=True)
    return ended.where("live").select("product_id", *TRACKED, "valid_from", "valid_to",
                                      F.col("valid_to").isNull().alias("is_current"))


def value_spans(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Since when and until when each ``value`` of a product applied: product_id, ``name``, since, until.

    ``rows`` are its live rows with their sync times.  The first value also applies before it landed, the last one has
    no end; both bounds are NULL there.
    """
    once = rows.dropDuplicates(["product_id", SYNCED]).select("product_id", SYNCED, F.struct(value.alias(name)).alias("v"))
    day = F.to_date(SYNCED)
    changes = with_neighbour(once, "product_id", SYNCED, day, F.col("v"), "before").where(
        ~F.col("v").eqNullSafe(F.col("before")))
    ended = with_neighbour(changes, "product_id", SYNCED, day, F.col(SYNCED), "until", following=True)
    return ended.select("product_id", f"v.{name}", F.when(F.col("before").isNotNull(), F.col(SYNCED)).alias("since"), "until")


def with_value_at(rows: DataFrame, spans: DataFrame, time: str, how: str = "inner") -> DataFrame:
    """``rows`` with the value that ``spans`` give their product at ``time``.  Each row meets one span."""
    spans = spans.withColumnRenamed("product_id", "_product")
    applies = ((F.col("product_id") == F.col("_product")) & (F.col("since").isNull() | (F.col(time) >= F.col("since")))
               & (F.col("until").isNull() | (F.col(time) < F.col("until"))))
    return rows.join(spans, applies, how).drop("_product", "since", "until")


def category_sales_history(orders: DataFrame, items: DataFrame, products: DataFrame, details: DataFrame,
                           latest_details: DataFrame) -> DataFrame:
    """Units and revenue per category and month, by the price and category of the time of order.

    ``products`` and ``details`` hold all live rows, the other tables the current one of each key.  The
    units by the latest category stand beside them, to show what later moves between categories changed.
    """
    lines = items.select("order_id", "product_id", "quantity").join(
        orders.where(F.col("created_at").isNotNull()).select("order_id", "created_at"), "order_id")
    priced = with_value_at(lines, value_spans(products, F.col("price"), "price"), "created_at")
    named = with_value_at(priced, value_spans(details, category_name(), "category"), "created_at", "left")
    latest = latest_details.select("product_id", category_name().alias("latest"))
    sums = (named.join(latest, "product_id", "left").groupBy("category", "latest", month_start("created_at").alias("month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0.0)).alias("revenue")))
    then = F.struct("category", F.col("units").alias("units_sold"), "revenue", F.lit(0).cast("bigint").alias("moved"))
    now = F.struct(F.col("latest").alias("category"), F.lit(0).cast("bigint").alias("units_sold"),
                   F.lit(0.0).alias("revenue"), F.col("units").alias("moved"))
    return (sums.select("month", F.explode(F.array(then, now)).alias("s")).select("month", "s.*")
            .groupBy("category", "month")
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
                 F.sum("moved").alias("units_by_latest_category")))
