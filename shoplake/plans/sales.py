"""Sales reports over the staged orders.

Every report groups order rows by a calendar bucket or a label.  Distinct
counts stay exact; Spark plans them as a two-phase aggregation (an ``Expand``
for several distinct columns) with partial aggregation before each shuffle,
so a hot day, status or customer is combined on the map side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import (day_start, is_live, utc_wall, midnights_between, month_start,
                                        safe_ratio, ts_literal, week_start)
from shoplake.operators.latest import latest_per_key
from shoplake.sources.schemas import SYNCED

DEMAND_EXCLUDED_STATUSES = ("cancelled", "returned")


def _order_measures():
    return [F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("user_id").alias("unique_customers"),
            F.sum("order_total").alias("total_sales")]


def daily_sales(orders: DataFrame, run_ts: datetime) -> DataFrame:
    """Per calendar day: distinct orders and customers, sales, shipping, mean order."""
    out = (orders.groupBy(day_start("created_at").alias("date_period"))
           .agg(*_order_measures(),
                F.sum("shipping_cost").alias("total_shipping"),
                F.avg("order_total").alias("avg_order_value")))
    return out.select(F.lit("daily_sales").alias("report_type"), "date_period", "order_count",
                      "unique_customers", "total_sales", "total_shipping", "avg_order_value",
                      ts_literal(run_ts).alias("dbt_updated_at"))


def weekly_sales(orders: DataFrame) -> DataFrame:
    """Per Monday-starting week: the measures of the daily report."""
    return (orders.groupBy(week_start("created_at").alias("week_start"))
            .agg(*_order_measures(),
                 F.sum("shipping_cost").alias("total_shipping"),
                 F.avg("order_total").alias("avg_order_value")))


def monthly_sales(orders: DataFrame, run_ts: datetime) -> DataFrame:
    """Per calendar month: orders, customers, sales and revenue per customer."""
    out = orders.groupBy(month_start("created_at").alias("month")).agg(*_order_measures())
    return out.select(F.lit("monthly_trends").alias("report_type"), "month", "order_count",
                      "unique_customers", "total_sales",
                      safe_ratio(F.col("total_sales"), F.col("unique_customers"))
                      .alias("revenue_per_customer"),
                      ts_literal(run_ts).alias("dbt_updated_at"))


def sales_by_status(orders: DataFrame, run_ts: datetime) -> DataFrame:
    """Per exact status text, over orders stamped as delivered."""
    out = (orders.where(F.col("delivered_at").isNotNull())
           .groupBy("status")
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("order_total").alias("total_sales"),
                F.avg(midnights_between("created_at", "delivered_at")).alias("avg_delivery_days")))
    return out.select(F.lit("order_status").alias("report_type"), "status", "order_count",
                      "total_sales", "avg_delivery_days", ts_literal(run_ts).alias("dbt_updated_at"))


def line_fact(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines priced at the current product price (inner join; orphans drop)."""
    priced = items.select("order_id", "product_id", "quantity").join(
        products.select("product_id", "price"), "product_id")
    return priced.select("order_id", "product_id", "quantity",
                         (F.col("price") * F.col("quantity")).alias("item_revenue_total"))


def sales_by_product(fact: DataFrame, products: DataFrame, run_ts: datetime) -> DataFrame:
    """Per sold product and name: distinct orders, units, sales at current price.

    The line fact is aggregated per product before it meets the product rows,
    so the join handles one row per product instead of one per line.
    """
    per_product = (fact.groupBy("product_id")
                   .agg(F.count_distinct("order_id").alias("order_count"),
                        F.sum("quantity").alias("units"),
                        F.count("quantity").alias("priced_lines")))
    joined = per_product.join(products.select("product_id", "name", "price"), "product_id")
    out = (joined.groupBy("product_id", F.col("name").alias("product_name"))
           .agg(F.max("order_count").alias("order_count"),
                F.sum("units").alias("units_sold"),
                F.sum(F.col("price") * F.col("units")).alias("total_sales"),
                (F.sum("units") / F.sum("priced_lines")).alias("avg_qty_per_order")))
    return out.select(F.lit("product_sales").alias("report_type"), "product_id", "product_name",
                      "order_count", "units_sold", "total_sales", "avg_qty_per_order",
                      ts_literal(run_ts).alias("dbt_updated_at"))


def sales_by_region(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per country and state of the order's address (latest live address row)."""
    current = latest_per_key(addresses, ["address_id"]).select("address_id", "country", "state")
    joined = orders.select("order_id", "user_id", "order_total", "address_id").join(
        current, "address_id", "left")
    return joined.groupBy("country", "state").agg(*_order_measures())


def new_vs_returning_monthly(orders: DataFrame) -> DataFrame:
    """Per month: first-time buyers versus returning buyers and their revenue.

    Orders are first reduced to one row per (user, month); a user's first month
    is then the minimum over that user's few month rows.  No step needs all of
    one customer's orders in one task, so a very active customer is harmless.
    """
    user_month = (orders.where(F.col("user_id").isNotNull())
                  .groupBy("user_id", month_start("created_at").alias("month"))
                  .agg(F.sum("order_total").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("user_id"))
    flagged = user_month.withColumn("is_new", F.coalesce(F.col("month") == first, F.lit(False)))
    return (flagged.groupBy("month")
            .agg(F.count_if("is_new").alias("new_customers"),
                 F.count_if(~F.col("is_new")).alias("returning_customers"),
                 F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), F.lit(0.0))
                 .alias("new_customer_revenue"),
                 F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), F.lit(0.0))
                 .alias("returning_customer_revenue")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly first-order cohorts and how many members order in each later month."""
    user_month = (orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
                  .select("user_id", month_start("created_at").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    with_cohort = user_month.withColumn("cohort_month", cohort)
    offsets = with_cohort.withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = (counts.where(F.col("month_offset") == 0)
             .select("cohort_month", F.col("active_users").alias("cohort_size")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention_rate")))


def delivery_performance(current_orders: DataFrame) -> DataFrame:
    """Per carrier and month: delivered orders, on-time share and mean delivery days."""
    delivered = current_orders.where(F.col("delivered_at").isNotNull())
    on_time = F.coalesce(F.col("delivered_at") <= F.col("estimated_delivery_at"), F.lit(False))
    out = (delivered.groupBy(F.lower(F.trim("shipping_service")).alias("carrier"),
                             month_start("created_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("delivered_orders"),
                F.count_if(on_time).alias("on_time_orders"),
                F.avg(midnights_between("created_at", "delivered_at")).alias("avg_delivery_days")))
    return out.select("carrier", "month", "delivered_orders", "on_time_orders",
                      (F.col("on_time_orders") / F.col("delivered_orders")).alias("on_time_rate"),
                      "avg_delivery_days")


def top_products_monthly(current_items: DataFrame, current_orders: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by units per month (ties by product id)."""
    demand_orders = current_orders.where(
        F.col("status").isNotNull() & ~F.col("status").isin(*DEMAND_EXCLUDED_STATUSES))
    lines = current_items.select("order_id", "product_id", "quantity").join(
        demand_orders.select("order_id", month_start("created_at").alias("month")), "order_id")
    per_product = (lines.groupBy("month", "product_id")
                   .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_sold"),
                        F.count_distinct("order_id").alias("order_count")))
    rank = F.row_number().over(Window.partitionBy("month")
                               .orderBy(F.col("units_sold").desc(), F.col("product_id").asc()))
    return (per_product.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("month", "rank", "product_id", "units_sold", "order_count"))


def sales_restatement(raw_orders: DataFrame) -> DataFrame:
    """Each month's orders and sales as known when the month ended and as known now.

    A landed row is what was known of its order from its sync time until the next row of the
    same order.  So it counts at the end of its month when it had landed by then and the next one
    had not, and it counts now when no other follows.  Deleted rows only end earlier ones.
    """
    rows = raw_orders.select("order_id", "order_total", is_live().alias("live"),
                             month_start(utc_wall("created_at")).alias("month"),
                             utc_wall(SYNCED).alias("synced")).dropDuplicates(["order_id", "synced"])
    following = F.lead("synced").over(Window.partitionBy("order_id").orderBy("synced"))
    close = F.add_months("month", 1).cast("timestamp_ntz")
    known = (rows.withColumn("following", following).where(F.col("live") & F.col("month").isNotNull())
             .withColumn("at_close", (F.col("synced") < close) & (F.col("following").isNull() | (F.col("following") >= close)))
             .withColumn("now", F.col("following").isNull()))
    books = (known.where(F.col("at_close") | F.col("now")).groupBy("month", "order_id")
             .agg(F.bool_or("at_close").alias("at_close"), F.bool_or("now").alias("now"),
                  F.max(F.when(F.col("at_close"), F.col("order_total"))).alias("total_at_close"),
                  F.max(F.when(F.col("now"), F.col("order_total"))).alias("total_now")))
    revalued = ~F.col("total_at_close").eqNullSafe(F.col("total_now"))
    return (books.groupBy("month")
            .agg(F.count_if("at_close").alias("orders_at_close"),
                 F.coalesce(F.sum("total_at_close"), F.lit(0.0)).alias("sales_at_close"),
                 F.count_if("now").alias("orders_now"),
                 F.coalesce(F.sum("total_now"), F.lit(0.0)).alias("sales_now"),
                 F.count_if(F.col("now") & ~F.col("at_close")).alias("added_orders"),
                 F.count_if(F.col("at_close") & ~F.col("now")).alias("removed_orders"),
                 F.count_if(F.col("at_close") & F.col("now") & revalued).alias("revalued_orders")))
