"""Learned models: held-out quality for churn, sane clusters, exact-pattern forecasts."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.plans import models, recommendations
from tests.conftest import data_dir


def test_churn_model_beats_chance_on_held_out_customers(spark):
    b = jobs.Build(spark, data_dir("sf0.1"))
    data = models.churn_training_set(b.users(), b.orders(), b.events(), b.clock.as_of)
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model = models.fit_churn_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    # measured about 0.58 on this synthetic history; chance is 0.5
    assert auc > 0.55


def test_churn_scores_every_customer(spark):
    out = jobs.churn_propensity(spark, data_dir("sf0.01"))
    users = jobs.Build(spark, data_dir("sf0.01")).users().select("user_id").distinct().count()
    rows = out.select("churn_probability").collect()
    assert len(rows) == users
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_clusters_cover_every_customer_and_none_holds_a_single_one(spark):
    out = jobs.customer_clusters(spark, data_dir("sf0.1")).collect()
    assert min(Counter(r.cluster for r in out).values()) >= len(out) / 100
    assert len({r.user_id for r in out}) == len(out)
    assert {r.cluster for r in out} <= set(range(4))
    assert len({r.cluster for r in out}) > 1


def test_forecast_learns_a_steady_pattern(spark):
    # Made-up demand: product a sells 10 units every month, product b 20.
    rows = []
    for m in range(1, 13):
        for pid, q in (("a", 10), ("b", 20)):
            rows.append((f"o{pid}{m}", pid, q, datetime(2024, m, 15)))
    lines = spark.createDataFrame(rows, "order_id string, product_id string, quantity bigint, "
                                        "order_date timestamp_ntz")
    lines = lines.union(spark.createDataFrame([("late", "a", 900, datetime(2024, 12, 28))], lines.schema))
    products = spark.createDataFrame([("a",), ("b",), ("never sold",)], "product_id string")
    for as_of in (date(2024, 12, 20), date(2024, 11, 30)):
        out = {r.product_id: r.forecast_units
               for r in models.demand_forecast_model(lines, products, as_of).collect()}
        assert abs(out["a"] - 10) < 1.0 and abs(out["b"] - 20) < 1.0 and out["never sold"] < 5


def test_forecast_beats_the_three_month_mean_on_a_held_out_month(spark):
    b = jobs.Build(spark, data_dir("sf0.1"))
    lines = jobs._lines(b)
    units = {r.product_id: r.units for r in models.monthly_units(lines).where("month = '2025-11-01'").collect()}
    out = models.demand_forecast_model(lines, b.products(), date(2025, 10, 31)).collect()

    def error(guess) -> float:
        return sum((guess(r) - units.get(r.product_id, 0.0)) ** 2 for r in out)

    assert len(out) == b.products().select("product_id").distinct().count()
    assert error(lambda r: r.forecast_units) < error(lambda r: (r.lag_1 + r.lag_2 + r.lag_3) / 3)


def test_recommendations_reach_visitors_as_often_as_the_most_viewed_products(spark):
    as_of = date(2025, 10, 1)
    got = jobs.product_recommendations(spark, data_dir("sf0.1"), as_of).toPandas()
    assert (got.groupby("user_id")["rank"].agg(["min", "max", "size"]) == [1, 10, 10]).all(axis=None)
    assert not got.duplicated(["user_id", "product_id"]).any()
    ordered = got.sort_values(["user_id", "rank"]).groupby("user_id")["score"]
    assert (ordered.diff().dropna() <= 0).all()

    b = jobs.Build(spark, data_dir("sf0.1"))
    views = b.events().where("event_type = 'page_view' AND user_id IS NOT NULL AND product_id IS NOT NULL")
    views = views.select("user_id", "product_id", "created_at").toPandas()
    start, known = datetime(2025, 10, 1), set(b.products().toPandas()["product_id"])
    later = views[(views.created_at >= start) & (views.created_at < start + timedelta(30)) & views.user_id.isin(got.user_id)]
    later = later[["user_id", "product_id"]].drop_duplicates()
    past = b.orders().where(F.col("created_at") < F.lit(start)).select("order_id", "user_id")
    bought = set(map(tuple, b.items().join(past, "order_id").select("user_id", "product_id").toPandas().to_numpy()))
    assert not bought & set(zip(got.user_id, got.product_id))
    top = [p for p in views[views.created_at < start].product_id.value_counts().index if p in known]
    popular = {(u, p) for u in later.user_id.unique() for p in [p for p in top if (u, p) not in bought][:10]}

    def share(pairs: set) -> float:
        hit = {u for u, p in zip(later.user_id, later.product_id) if (u, p) in pairs}
        return len(hit) / later.user_id.nunique()

    assert share(set(zip(got.user_id, got.product_id))) >= 0.95 * share(popular)


def test_recommendations_ignore_what_comes_later(spark):
    def rows(until: str | None) -> list:
        b = jobs.Build(spark, data_dir("sf0.01"))
        events, orders = ((t if until is None else t.where(F.col("created_at") < F.lit(until).cast("timestamp_ntz")))
                          for t in (b.events(), b.orders()))
        out = recommendations.recommendations(events, orders, b.items(), b.products(), date(2025, 6, 1))
        return [(r.user_id, r.rank, r.product_id) for r in out.orderBy("user_id", "rank").collect()]
    assert rows(None) == rows("2025-06-01")


def test_recommendations_without_earlier_history_or_enough_products(spark):
    # Made-up visitors: one has ordered the best product, one has only ever been seen by name.
    events = spark.createDataFrame(
        [("u1", "a", "page_view", datetime(2001, 7, 30)), ("u1", "a", "page_view", datetime(2001, 7, 30)),
         ("u1", "b", "page_view", datetime(2001, 7, 30)), ("u2", None, None, datetime(2001, 7, 30)),
         (None, "b", "page_view", None)], "user_id string, product_id string, event_type string, created_at timestamp_ntz")
    orders = spark.createDataFrame([("o", "u1", datetime(2001, 7, 30))], "order_id string, user_id string, created_at timestamp_ntz")
    items = spark.createDataFrame([("o", "a")], "order_id string, product_id string")
    products = spark.createDataFrame([("a",), ("b",), ("c",), ("c",), (None,)], "product_id string")
    out = recommendations.recommendations(events, orders, items, products, date(2001, 7, 31)).collect()
    assert sorted((r.user_id, r.rank, r.product_id) for r in out) == [
        ("u1", 1, "b"), ("u1", 2, "c"), ("u2", 1, "a"), ("u2", 2, "b"), ("u2", 3, "c")]
