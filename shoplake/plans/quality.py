"""Data tests on the staged tables, the inventory report and the landing.

Each test returns its offending rows (empty means pass).  Tests on the same
table are evaluated in one scan: a row carries the names of the columns it
fails in an array that is then exploded, instead of one filtered scan per
column.  The summary reads each table once, counts all its tests per key and
then unpivots the totals, so only the small summary reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import ts_literal, utc_wall
from shoplake.plans.inventory import negative_stock
from shoplake.sources.schemas import SYNCED

# Declared tests of the staged tables: model -> (key column, not-null columns, min-0 columns).
NOT_NULL = {
    "orders": ["order_id", "user_id", "created_at", "address_id"],
    "users": ["user_id", "email", "created_at"],
    "products": ["product_id", "name", "price", "inventory"],
    "events": ["event_id", "event_type", "session_id", "created_at"],
}
UNIQUE = {"orders": "order_id", "users": "user_id", "products": "product_id", "events": "event_id"}
MIN_ZERO = {
    "orders": ["order_total", "shipping_cost", "order_cost"],
    "users": ["total_orders"],
    "products": ["price", "inventory"],
}
MODELS = ["orders", "users", "products", "events"]


def _failing(names: list[str], predicate) -> Column:
    flagged = F.array(*[F.when(predicate(n), F.lit(n)) for n in names])
    return F.filter(flagged, lambda x: x.isNotNull())


def check_not_null(staged: dict[str, DataFrame]) -> DataFrame:
    """One row per (test, staged row) whose required column is NULL."""
    parts = []
    for model in MODELS:
        df = staged[model]
        cols = NOT_NULL[model]
        rows = df.select(F.col(UNIQUE[model]).alias("key_value"), SYNCED,
                         _failing(cols, lambda n: F.col(n).isNull()).alias("failed"))
        parts.append(rows.select(F.lit(model).alias("model"),
                                 F.explode("failed").alias("column_name"), "key_value", SYNCED))
    return reduce(DataFrame.unionByName, parts)


def check_range(staged: dict[str, DataFrame], min_value: float = 0.0) -> DataFrame:
    """One row per (test, staged row) whose numeric column is below the minimum."""
    parts = []
    for model, cols in MIN_ZERO.items():
        df = staged[model]
        pairs = F.array(*[F.struct(F.lit(n).alias("column_name"),
                                   F.col(n).cast("double").alias("value")) for n in cols])
        failing = F.filter(pairs, lambda p: p["value"] < min_value)
        rows = df.select(F.col(UNIQUE[model]).alias("key_value"), SYNCED,
                         F.explode(failing).alias("f"))
        parts.append(rows.select(F.lit(model).alias("model"), "f.column_name", "key_value",
                                 "f.value", SYNCED))
    return reduce(DataFrame.unionByName, parts)


def check_unique(staged: dict[str, DataFrame]) -> DataFrame:
    """Key values found on two or more staged rows, with their counts (NULL ignored)."""
    parts = []
    for model in MODELS:
        key = UNIQUE[model]
        counts = (staged[model].where(F.col(key).isNotNull())
                  .groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
                  .where(F.col("n_records") > 1))
        parts.append(counts.select(F.lit(model).alias("model"), "value", "n_records"))
    return reduce(DataFrame.unionByName, parts)


def outcome(failing: DataFrame, model: str, column: str, test: str) -> DataFrame:
    """One summary row for a test whose offending rows are ``failing``."""
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures",
        (F.col("failures") == 0).alias("passed"))


def stock_outcome(report: DataFrame) -> DataFrame:
    """Summary row of the test that no product of the inventory report has negative stock."""
    return outcome(negative_stock(report), "inventory_report", "current_stock", "no_negative_stock")


def quality_summary(staged: dict[str, DataFrame], report: DataFrame) -> DataFrame:
    """One row per declared test with its failure count and pass flag (26 tests).

    Each staged table is read once: its rows are counted per key first, which also shows repeated keys.
    """
    rows = [stock_outcome(report)]
    for model in MODELS:
        key = UNIQUE[model]
        checks = ({f"not_null|{c}": F.col(c).isNull() for c in NOT_NULL[model]}
                  | {f"min_0|{c}": F.col(c) < 0 for c in MIN_ZERO.get(model, [])})
        per_key = staged[model].groupBy(F.col(key).alias("_key")).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(failed).alias(name) for name, failed in checks.items()])
        counts = per_key.agg(*[F.coalesce(F.sum(f"`{name}`"), F.lit(0)).alias(name) for name in checks],
                             F.count_if((F.col("_rows") > 1) & F.col("_key").isNotNull()).alias(f"unique|{key}"))
        rows.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(name.split("|")[1]).alias("column_name"),
                     F.lit(name.split("|")[0]).alias("test"), F.col(f"`{name}`").alias("failures"),
                     (F.col(f"`{name}`") == 0).alias("passed"))
            for name in counts.columns])).alias("t")).select("t.*"))
    return reduce(DataFrame.unionByName, rows)


class DataTestFailure(AssertionError):
    """At least one data test failed."""


def assert_passed(summary: DataFrame) -> DataFrame:
    """Fail when any test in a quality summary failed; returns the summary otherwise."""
    failed = summary.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['test']}({r['model']}.{r['column_name']})={r['failures']}"
                          for r in failed)
        raise DataTestFailure(f"data tests failed: {names}")
    return summary


@dataclass(frozen=True)
class FreshnessLimits:
    warn_after_hours: float = 24.0
    error_after_hours: float = 48.0


def source_freshness(raw: DataFrame, run_ts: datetime,
                     limits: FreshnessLimits = FreshnessLimits()) -> DataFrame:
    """Age of the newest load against warn and error limits (one row)."""
    newest = raw.agg(F.max(SYNCED).alias("newest"))
    age = (F.unix_micros(ts_literal(run_ts)) - F.unix_micros("newest")) / F.lit(3.6e9)
    return newest.select(
        utc_wall("newest").alias("max_loaded_at"), age.alias("age_hours")).select(
        "max_loaded_at", "age_hours",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > limits.error_after_hours),
               F.lit("error"))
        .when(F.col("age_hours") > limits.warn_after_hours, F.lit("warn"))
        .otherwise(F.lit("pass")).alias("status"))


# child table, child column, parent table, parent key
RELATIONS = [
    ("orders", "user_id", "users", "user_id"),
    ("orders", "address_id", "addresses", "address_id"),
    ("orders", "promo_id", "promos", "promo_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("events", "user_id", "users", "user_id"),
    ("events", "product_id", "products", "product_id"),
    ("events", "order_id", "orders", "order_id"),
    ("users", "address_id", "addresses", "address_id"),
    ("budget", "product_id", "products", "product_id"),
]


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows and distinct child values with no live parent.

    Child values are first counted per value (combined on the map side), so
    the anti-join sees one row per distinct value: a value carried by a huge
    share of the child rows cannot skew it.
    """
    parts = []
    for child, ccol, parent, pkey in RELATIONS:
        # Parent keys are built the same way for every relation on that parent, so
        # Spark reuses one exchange per parent table.
        keys = (tables[parent].select(F.col(pkey).alias("value"))
                .where(F.col("value").isNotNull()).distinct())
        values = (tables[child].where(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
        orphans = values.join(keys, "value", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                                 F.count(F.lit(1)).alias("orphan_values"))
                     .select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_values"))
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class RowRules:
    """Validation rules for one staged table."""
    key: str
    not_null: list[str]
    non_negative: list[str] = field(default_factory=list)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)


ORDER_RULES = RowRules("order_id", ["order_id", "user_id", "created_at", "address_id"],
                       ["order_total", "shipping_cost", "order_cost"])
EVENT_RULES = RowRules("event_id", ["event_id", "event_type", "session_id", "created_at"],
                       allowed={"event_type": ("page_view", "add_to_cart", "checkout", "purchase")})


def validate_rows(df: DataFrame, rules: RowRules) -> DataFrame:
    """Every row with ``is_valid`` and the sorted names of the rules it breaks.

    Repeated keys are found with an aggregate joined back on the key, so no
    task has to hold all rows of one key.
    """
    repeated = (df.where(F.col(rules.key).isNotNull()).groupBy(rules.key).count()
                .where(F.col("count") > 1).select(rules.key, F.lit(True).alias("_dup")))
    tagged = df.join(repeated, rules.key, "left")
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in rules.not_null]
    checks += [F.when(F.col(c) < 0, F.lit(f"negative_{c}")) for c in rules.non_negative]
    checks += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals), F.lit(f"unknown_{c}"))
               for c, vals in rules.allowed.items()]
    checks.append(F.when(F.col("_dup"), F.lit(f"duplicate_{rules.key}")))
    reasons = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    out = tagged.withColumn("reasons", reasons).drop("_dup")
    return out.withColumn("is_valid", F.size("reasons") == 0)
