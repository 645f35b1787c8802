"""Products to recommend to each visitor, ranked by a model of what visitors view next.

A visitor's candidates are the products that they have seen and the most viewed ones, less those that
they have ordered.  The list of most viewed ones is longer by as many places as the visitor has ordered
products, so ten always remain while the catalog has them, and no visitor meets the whole catalog.
A logistic regression on a past month weighs the popularity of a product, its trend, and the visitor's own
views and carts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import ntz_literal
from shoplake.operators.sequences import with_rank
from shoplake.plans.clickstream import ADD_TO_CART, PAGE_VIEW

FEATURES = ["popularity", "trend", "cart_share", "own_views", "own_carts", "own_recency"]
WINDOW_DAYS = 30


def ordered_products(orders: DataFrame, items: DataFrame, until: date) -> DataFrame:
    """Distinct user_id and product_id of all order lines of orders created before ``until``."""
    past = orders.where((F.col("created_at") < ntz_literal(until)) & F.col("user_id").isNotNull())
    return items.join(past.select("order_id", "user_id"), "order_id").select("user_id", "product_id").distinct()


def candidates(events: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, until: date,
               k: int = 10) -> DataFrame:
    """user_id, product_id, place (by views) and ``FEATURES``, from what happened before ``until``.

    Every visitor has ``k`` candidates at least, unless fewer products remain.
    """
    view, cart = F.col("event_type") == PAGE_VIEW, F.col("event_type") == ADD_TO_CART
    recent = F.col("created_at") >= ntz_literal(until - timedelta(days=WINDOW_DAYS))
    # Every step below starts from these counts, so the events are read once.
    seen = (events.where(F.col("created_at") < ntz_literal(until)).groupBy("user_id", "product_id")
            .agg(F.count_if(view).alias("views"), F.count_if(view & recent).alias("recent_views"),
                 F.count_if(cart).alias("carts"), F.max("created_at").alias("last_at")).checkpoint())
    counts = ["views", "recent_views", "carts"]
    catalog = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    totals = seen.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in counts])
    ranked = with_rank(catalog.join(totals, "product_id", "left").fillna(0, counts), [F.desc("views"), F.asc("product_id")])
    ranked = ranked.select(
        "product_id", "place", F.log1p("views").alias("popularity"),
        (F.log1p("recent_views") - F.log1p("views")).alias("trend"),
        (F.col("carts") / (F.col("views") + 10.0)).alias("cart_share"))
    own = seen.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_id", "product_id", F.log1p("views").alias("own_views"), F.log1p("carts").alias("own_carts"),
        F.exp(F.datediff("last_at", F.lit(until)) / F.lit(float(WINDOW_DAYS))).alias("own_recency"))
    ordered = ordered_products(orders, items, until)
    visitors = seen.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    popular = (visitors.join(ordered.groupBy("user_id").count(), "user_id", "left").select("user_id", F.explode(
        F.sequence(F.lit(1).cast("bigint"), F.coalesce("count", F.lit(0)) + k)).alias("place"))
        .join(ranked.select("place", "product_id"), "place").select("user_id", "product_id"))
    pairs = popular.union(own.select("user_id", "product_id")).distinct().join(
        ordered, ["user_id", "product_id"], "left_anti")
    return pairs.join(ranked, "product_id").join(own, ["user_id", "product_id"], "left").fillna(0.0)


def recommendations(events: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, as_of: date,
                    k: int = 10) -> DataFrame:
    """The ``k`` best candidates of every visitor: user_id, rank, product_id, score (chance of a view within 30 days).

    Nothing from ``as_of`` on is looked at.  Without a month of earlier history products rank by their views.
    """
    month_ago = as_of - timedelta(days=WINDOW_DAYS)
    viewed = (events.where((F.col("event_type") == PAGE_VIEW) & (F.col("created_at") >= ntz_literal(month_ago))
                           & (F.col("created_at") < ntz_literal(as_of)))
              .select("user_id", "product_id", F.lit(1.0).alias("label")).distinct())
    history = (candidates(events, orders, items, products, month_ago, k)
               .join(viewed, ["user_id", "product_id"], "left").fillna(0.0, ["label"]).checkpoint())
    now = candidates(events, orders, items, products, as_of, k)
    if history.isEmpty():
        scored = now.withColumn("score", 1 / F.col("place"))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(regParam=0.01, maxIter=20).fit(vectors.transform(history))
        scored = model.transform(vectors.transform(now)).withColumn("score", vector_to_array("probability")[1])
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    return (scored.select("user_id", "product_id", "place", "score").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score"))
