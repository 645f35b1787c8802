"""Inventory analytics: demand lines, turnover, stock alerts, forecast, budget.

Demand is aggregated per product in one pass of conditional sums (90-day
units, 4-week units, this month's units) before it meets the product rows,
so the product join handles one row per product rather than one per line.
All ratios are computed in double precision; ``days of cover`` is
``stock * 90 / units`` so that exact thresholds (15, 30, 120 days) are not
moved by fixed-point rounding.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import (band, category_name, day_start, month_start, ntz_literal,
                                        ts_literal, week_start)
from shoplake.plans.sales import DEMAND_EXCLUDED_STATUSES

CRITICAL = "CRÍTICO - Reordenar inmediatamente"
LOW = "ALERTA - Nivel bajo de inventario"
EXCESS = "EXCESO - Considerar promoción"
NORMAL = "Normal"

FAST = "Alto movimiento"
MEDIUM = "Movimiento medio"
SLOW = "Bajo movimiento"
NO_RECENT_SALES = "Sin ventas recientes"


@dataclass(frozen=True)
class StockRules:
    """Windows and thresholds of the inventory report."""
    demand_days: int = 90
    fast_ratio: float = 0.5
    slow_ratio: float = 0.1
    critical_days: float = 15
    low_days: float = 30
    excess_days: float = 120
    reorder_below_days: float = 30
    reorder_target_units: int = 30
    recent_weeks: int = 4
    forecast_months: int = 3


def week_monday(d: date) -> date:
    return d - timedelta(days=d.weekday())


def month_first(d: date) -> date:
    return d.replace(day=1)


def add_months(d: date, n: int) -> date:
    y, m = divmod(d.month - 1 + n, 12)
    return date(d.year + y, m + 1, 1)


def demand_lines(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Line-fact rows of orders that count as demand, with the order's time buckets."""
    demand = orders.where(F.col("status").isNotNull()
                          & ~F.col("status").isin(*DEMAND_EXCLUDED_STATUSES))
    joined = fact.join(demand.select("order_id", F.col("created_at").alias("order_date"),
                                     F.col("status").alias("order_status")), "order_id")
    return joined.select("order_id", "product_id", "quantity", "item_revenue_total",
                         "order_date", "order_status",
                         day_start("order_date").alias("day"),
                         week_start("order_date").alias("week"),
                         month_start("order_date").alias("month"))


def demand_daily(lines: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    start = ntz_literal(as_of - timedelta(days=days))
    return (lines.where(F.col("day") >= start)
            .groupBy("product_id", "day").agg(F.sum("quantity").alias("units_sold")))


def demand_weekly(lines: DataFrame, as_of: date, weeks: int = 12) -> DataFrame:
    start = ntz_literal(week_monday(as_of) - timedelta(weeks=weeks))
    return (lines.where(F.col("week") >= start)
            .groupBy("product_id", "week")
            .agg(F.sum("quantity").alias("units_sold"),
                 F.count_distinct("order_id").alias("order_count")))


def demand_monthly(lines: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    start = ntz_literal(add_months(month_first(as_of), -months))
    return (lines.where(F.col("month") >= start)
            .groupBy("product_id", "month")
            .agg(F.sum("quantity").alias("units_sold"),
                 F.count_distinct("order_id").alias("order_count")))


def budget_vs_actual(monthly: DataFrame, budget: DataFrame) -> DataFrame:
    """Monthly units sold against the sheet's target for product-months having both."""
    targets = budget.where(F.col("quantity").isNotNull()).select(
        "product_id", F.col("month").alias("budget_month"), F.col("quantity").alias("target_units"))
    joined = monthly.join(
        targets,
        (monthly["product_id"] == targets["product_id"])
        & (F.to_date(monthly["month"]) == targets["budget_month"]))
    return joined.select(
        monthly["product_id"], F.col("month").alias("sales_month"), "budget_month",
        F.col("units_sold").alias("actual_units_sold"), "target_units",
        (F.col("units_sold") - F.col("target_units")).alias("units_variance"),
        F.when(F.col("target_units") > 0,
               F.col("units_sold") / F.col("target_units") * F.lit(100.0))
        .alias("budget_achievement_pct"))


def _velocity(ratio: Column, rules: StockRules) -> Column:
    return band([(ratio > rules.fast_ratio, FAST),
                 (ratio.between(rules.slow_ratio, rules.fast_ratio), MEDIUM),
                 (ratio < rules.slow_ratio, SLOW)], NO_RECENT_SALES)


def _status(days: Column, rules: StockRules) -> Column:
    return band([(days < rules.critical_days, CRITICAL),
                 (days < rules.low_days, LOW),
                 (days > rules.excess_days, EXCESS)], NORMAL)


TURNOVER_COLUMNS = ["product_id", "product_name", "unit_price", "current_stock", "inventory_value",
                    "units_sold_90days", "inventory_turnover_ratio", "days_of_inventory_remaining",
                    "product_velocity", "inventory_status", "recommended_reorder_qty"]


def product_demand(lines: DataFrame, as_of: date, rules: StockRules = StockRules()) -> DataFrame:
    """Per product, in one pass: 90-day units, recent-weeks units and this month's units."""
    start_90 = ntz_literal(as_of - timedelta(days=rules.demand_days))
    start_weeks = ntz_literal(week_monday(as_of) - timedelta(weeks=rules.recent_weeks))
    month = ntz_literal(month_first(as_of))
    q = F.col("quantity")
    return (lines.groupBy("product_id")
            .agg(F.sum(F.when(F.col("order_date") >= start_90, q)).alias("units_90"),
                 F.sum(F.when(F.col("order_date") >= start_weeks, q)).alias("units_sold_last_4weeks"),
                 F.count_if(F.col("month") == month).alias("month_lines"),
                 F.sum(F.when(F.col("month") == month, q)).alias("month_units")))


def turnover_from(products: DataFrame, demand: DataFrame, rules: StockRules = StockRules()) -> DataFrame:
    """One row per product row with stock metrics and labels; keeps demand columns."""
    joined = products.join(demand, "product_id", "left")
    units = F.coalesce(F.col("units_90"), F.lit(0)).cast("bigint")
    stock = F.col("inventory")
    days = F.when(units > 0, stock.cast("double") * F.lit(float(rules.demand_days)) / units)
    ratio = F.when(stock > 0, units.cast("double") / stock.cast("double"))
    base = joined.select(
        "*",
        units.alias("units_sold_90days"),
        ratio.alias("inventory_turnover_ratio"),
        days.alias("days_of_inventory_remaining"))
    d = F.col("days_of_inventory_remaining")
    return base.select(
        "*",
        F.col("name").alias("product_name"), F.col("price").alias("unit_price"),
        stock.alias("current_stock"),
        (stock * F.col("price")).alias("inventory_value"),
        _velocity(F.col("inventory_turnover_ratio"), rules).alias("product_velocity"),
        _status(d, rules).alias("inventory_status"),
        F.when(d < rules.reorder_below_days,
               F.greatest(F.lit(rules.reorder_target_units) - stock, F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("recommended_reorder_qty"))


def inventory_turnover(products: DataFrame, lines: DataFrame, as_of: date,
                       rules: StockRules = StockRules()) -> DataFrame:
    return turnover_from(products, product_demand(lines, as_of, rules), rules).select(*TURNOVER_COLUMNS)


FORECAST_COLUMNS = ["next_month_sales_forecast", "revenue_last_90days", "projected_monthly_revenue"]


def _forecast_columns(rules: StockRules) -> list[Column]:
    u = F.col("units_sold_90days")
    revenue = u * F.col("unit_price")
    return [F.when(u > 0, F.round(u / F.lit(float(rules.forecast_months)), 0))
            .otherwise(F.lit(0)).cast("bigint").alias("next_month_sales_forecast"),
            revenue.alias("revenue_last_90days"),
            (revenue / F.lit(90.0) * F.lit(30.0)).alias("projected_monthly_revenue")]


def demand_forecast(turnover: DataFrame, rules: StockRules = StockRules()) -> DataFrame:
    """Run-rate forecast per product from its 90-day units."""
    return turnover.select("product_id", *_forecast_columns(rules))


REPORT_COLUMNS = TURNOVER_COLUMNS + ["units_sold_last_4weeks", "current_month_target",
                                     "current_month_actual", "current_month_target_pct",
                                     *FORECAST_COLUMNS, "report_generated_at"]


def inventory_report(products: DataFrame, lines: DataFrame, budget: DataFrame, as_of: date,
                     run_ts: datetime, rules: StockRules = StockRules()) -> DataFrame:
    """Turnover, labels, recent demand, this month's budget attainment and forecast."""
    demand = product_demand(lines, as_of, rules)
    turnover = turnover_from(products, demand, rules)
    month = month_first(as_of)
    targets = (budget.where((F.col("month") == F.lit(month)) & F.col("quantity").isNotNull())
               .select("product_id", F.col("quantity").alias("current_month_target")))
    attained = (demand.where(F.col("month_lines") > 0)
                .select("product_id", F.col("month_units").alias("current_month_actual"))
                .join(targets, "product_id"))
    with_budget = turnover.join(attained, "product_id", "left")
    pct = F.when(F.col("current_month_target") > 0,
                 F.col("current_month_actual") / F.col("current_month_target") * F.lit(100.0))
    return with_budget.select(
        *TURNOVER_COLUMNS, "units_sold_last_4weeks", "current_month_target",
        "current_month_actual", pct.alias("current_month_target_pct"),
        *_forecast_columns(rules), ts_literal(run_ts).alias("report_generated_at"))


ALERT_COLUMNS = ["product_name", "current_stock", "days_of_inventory_remaining",
                 "inventory_status", "recommended_reorder_qty"]


def inventory_alerts(report: DataFrame) -> DataFrame:
    """Products whose stock status is critical."""
    return report.where(F.col("inventory_status") == CRITICAL).select(*ALERT_COLUMNS)


def negative_stock(report: DataFrame) -> DataFrame:
    """Report rows with negative current stock (NULL stock passes)."""
    return report.where(F.col("current_stock") < 0)


def category_report(products: DataFrame, details: DataFrame, items: DataFrame, orders: DataFrame, as_of: date,
                    days: int = 90) -> DataFrame:
    """Stock, recent sales and days of stock cover per product category, from current rows of each table.

    Categories are compared without case and outer white space; products without one form a row of their own.
    """
    recent = orders.where((F.col("created_at") >= ntz_literal(as_of - timedelta(days=days)))
                          & ~F.col("status").isin(*DEMAND_EXCLUDED_STATUSES)).select("order_id")
    sold = items.join(recent, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    kinds = details.select("product_id", "supplier_id", category_name().alias("category"))

    def total(value: Column, zero: int | float) -> Column:
        return F.coalesce(F.sum(value), F.lit(zero))

    stock, price = F.col("inventory"), F.col("price")
    report = (products.join(kinds, "product_id", "left").join(sold, "product_id", "left").groupBy("category")
              .agg(F.count(F.lit(1)).alias("products"), F.count_distinct("supplier_id").alias("suppliers"),
                   total(stock, 0).alias("stock_units"), total(stock * price, 0.0).alias("stock_value"),
                   total(F.col("units"), 0).alias(f"units_sold_{days}days"),
                   total(F.col("units") * price, 0.0).alias(f"revenue_{days}days")))
    units = F.col(f"units_sold_{days}days")
    return report.withColumn("days_of_inventory_remaining", F.when(units > 0, F.col("stock_units") * float(days) / units))
