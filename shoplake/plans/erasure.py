"""Erasing the personal data of customers whom the shop has deleted from the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.schemas import DELETED, SYNCED

#: Columns that tell who placed an order or caused an event; they become NULL.
PERSONAL = {"shop_orders": ["user_id", "address_id", "tracking_id"], "shop_events": ["user_id"]}


def erased_users(users: DataFrame) -> DataFrame:
    """``erased_id`` of every user whose latest landed row is a deletion."""
    return (users.groupBy(F.col("user_id").alias("erased_id")).agg(F.max_by(DELETED, SYNCED).alias("gone"))
            .where("gone").select("erased_id"))


def without_erased(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The landed users, addresses, orders and events without personal data of the ``erased`` users.

    Their user rows go, and so do addresses that only they used.  Their orders and events stay for the
    reports, without the columns that lead to a person.
    """
    is_theirs = F.col("user_id") == F.col("erased_id")
    used = tables["shop_users"].select("address_id", "user_id").union(
        tables["shop_orders"].select("address_id", "user_id")).where(F.col("address_id").isNotNull()).distinct()
    only_theirs = (used.join(erased, is_theirs, "left").groupBy("address_id")
                   .agg(F.every(F.col("erased_id").isNotNull()).alias("gone")).where("gone").select("address_id"))
    out = {"shop_users": tables["shop_users"].join(erased, is_theirs, "left_anti"),
           "shop_addresses": tables["shop_addresses"].join(only_theirs, "address_id", "left_anti")
           .select(*tables["shop_addresses"].columns)}
    for name, personal in PERSONAL.items():
        rows = tables[name]
        out[name] = rows.join(erased, is_theirs, "left").select(
            *[F.when(F.col("erased_id").isNull(), F.col(c)).alias(c) if c in personal else F.col(c)
              for c in rows.columns])
    return out


def assert_erased(cleaned: dict[str, DataFrame], erased: DataFrame) -> None:
    """Fail when a cleaned table still names an erased user."""
    left = [name for name, rows in cleaned.items() if "user_id" in rows.columns
            and not rows.join(erased, F.col("user_id") == F.col("erased_id"), "left_semi").isEmpty()]
    if left:
        raise ValueError(f"erased users are still named in {', '.join(left)}")


def erasure_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before, removed, blanked and after.  A blanked row is one that lost its user_id."""
    def counts(rows: DataFrame, suffix: str) -> DataFrame:
        unnamed = F.count_if(F.col("user_id").isNull()) if "user_id" in rows.columns else F.lit(0)
        return rows.agg(F.count(F.lit(1)).alias(f"rows_{suffix}"), unnamed.cast("bigint").alias(f"unnamed_{suffix}"))

    def both(name: str) -> DataFrame:
        sides = [counts(side[name], suffix).withColumn("table_name", F.lit(name))
                 for side, suffix in ((before, "before"), (after, "after"))]
        blanked = F.col("unnamed_after") - F.col("unnamed_before") if name in PERSONAL else F.lit(0).cast("bigint")
        return sides[0].join(sides[1], "table_name").select(
            "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            blanked.alias("rows_blanked"), "rows_after")

    return reduce(DataFrame.union, map(both, before))
