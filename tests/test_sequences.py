"""Neighbours within a key and places in a whole table equal those of plain windows."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.sequences import median_per_key, with_neighbour, with_rank


@pytest.mark.parametrize("following", [False, True])
def test_neighbours_equal_a_plain_window(spark, following):
    rows = (spark.range(400).select((F.col("id") % 7 % 3).alias("key"), (F.col("id") * 37 % 401).alias("at"),
                                    F.when(F.col("id") % 5 > 0, F.col("id")).alias("value")))
    plain = (F.lead if following else F.lag)("value").over(Window.partitionBy("key").orderBy("at"))
    got = with_neighbour(rows, "key", "at", F.floor(F.col("at") / 20), F.col("value"), "beside", following)
    assert sorted(got.collect()) == sorted(rows.withColumn("beside", plain).collect())


def test_places_follow_the_order_of_the_whole_table(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 13).alias("score"))
    got = with_rank(rows, [F.desc("score"), F.asc("id")]).orderBy("place").collect()
    assert [r.place for r in got] == list(range(1, 1001))
    assert [(-r.score, r.id) for r in got] == sorted((-r.score, r.id) for r in got)


def test_median_counts_each_row_by_its_weight(spark):
    rng = random.Random(3)
    rows = [(key, rng.choice([rng.uniform(0, 9), 4.0]), rng.randint(1, 3)) for key in "abcde" for _ in range(rng.randint(1, 30))]
    got = median_per_key(spark.createDataFrame(rows, "k string, v double, w long"), "k", "v", "w", "m").collect()
    assert {r.k: r.m for r in got} == {
        key: statistics.median(v for k, v, w in rows if k == key for _ in range(w)) for key in {r[0] for r in rows}}
