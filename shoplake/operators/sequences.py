"""Order within large groups and over whole tables, without one task that holds a group.

A plain window sorts all rows of a key in one task.  Here rows are first taken in chunks
(such as days); only one value per chunk then meets the others of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, key: str, order: str, chunk: Column, value: Column, name: str,
                   following: bool = False) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the row before (or after) in ``order`` within ``key``.

    ``chunk`` must rise with ``order``.  NULL stands where a key begins (or ends).  ``order`` is never
    NULL and unique within its key.
    """
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    placed = rows.withColumn("_chunk", chunk).withColumn("_value", F.struct(value.alias("v")))
    edges = placed.groupBy(key, "_chunk").agg(edge("_value", order).alias("_edge"))
    edges = edges.select(key, "_chunk", step("_edge").over(Window.partitionBy(key).orderBy("_chunk")).alias("_edge"))
    inside = step("_value").over(Window.partitionBy(key, "_chunk").orderBy(order))
    return (placed.withColumn("_beside", inside).join(edges, [key, "_chunk"])
            .select(*rows.columns, F.coalesce("_beside", "_edge")["v"].alias(name)))


def with_rank(rows: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """``rows`` with their place (from 1) in the order of the whole table.

    Partitions are sorted side by side; each row's number within its partition is then moved on by the
    rows of the partitions before, of which there is one count each.
    """
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).count()
    starts = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select(*rows.columns, (F.col("_start") + F.col("_at") - F.shiftleft("_part", 33) + 1).alias(name)))


def median_per_key(rows: DataFrame, key: str, value: str, weight: str, name: str, width: float = 1.0) -> DataFrame:
    """The exact median of ``value`` per ``key``, each row counting ``weight`` times (a whole number above 0).

    Rows are counted in steps of ``width``; only those in the steps that hold the middle are then sorted.
    """
    stepped = rows.select(key, value, weight, F.floor(F.col(value) / width).alias("_step"))
    steps = Window.partitionBy(key)
    sizes = (stepped.groupBy(key, "_step").agg(F.sum(weight).alias("_size"))
             .withColumn("_upto", F.sum("_size").over(steps.orderBy("_step")))
             .withColumn("_all", F.sum("_size").over(steps)))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    before = F.col("_upto") - F.col("_size")
    middle = sizes.where((before < high) & (F.col("_upto") >= low)).select(
        key, "_step", before.alias("_before"), low.alias("_low"), high.alias("_high"))
    within = Window.partitionBy(key, "_step").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = stepped.join(middle, [key, "_step"]).withColumn("_rank", F.col("_before") + F.sum(weight).over(within))

    def at(rank: str) -> Column:
        holds = (F.col("_rank") >= F.col(rank)) & (F.col("_rank") - F.col(weight) < F.col(rank))
        return F.max(F.when(holds, F.col(value)))

    return ranked.groupBy(key).agg(((at("_low") + at("_high")) / 2).alias(name))
