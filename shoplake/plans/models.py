"""Learned models over the star schema, trained and scored with Spark ML.

Features are built with grouped aggregates (one row per customer or per
product and month) and models are fitted with distributed Spark ML
estimators; nothing is collected to the driver except model coefficients.

- churn propensity: logistic regression on order and browsing features as of
  a past cutoff, labelled by whether the customer ordered in the following
  window, then applied to features as of ``as_of``;
- customer clusters: k-means on standardised behaviour features;
- demand forecast: linear regression of a product's monthly units on its
  latest three complete months, for every product.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import date_literal, month_start, ntz_literal
from shoplake.plans.inventory import add_months, month_first

CUSTOMER_FEATURES = ["recency_days", "frequency", "monetary_value", "tenure_days",
                     "orders_90d", "events", "sessions", "purchases", "events_30d"]


def customer_features(users: DataFrame, orders: DataFrame, events: DataFrame,
                      as_of: date) -> DataFrame:
    """Per current user: order and browsing behaviour up to ``as_of`` (inclusive)."""
    cutoff = ntz_literal(as_of + timedelta(days=1))
    past_orders = orders.where(F.col("user_id").isNotNull() & (F.col("created_at") < cutoff))
    recent_orders = F.col("created_at") >= ntz_literal(as_of - timedelta(days=89))
    recent_events = F.col("created_at") >= ntz_literal(as_of - timedelta(days=29))
    hist = (past_orders.groupBy("user_id")
            .agg(F.max("created_at").alias("last_at"), F.min("created_at").alias("first_at"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.count_distinct(F.when(recent_orders, F.col("order_id"))).alias("orders_90d"),
                 F.sum("order_total").alias("monetary_value")))
    act = (events.where(F.col("user_id").isNotNull() & (F.col("created_at") < cutoff))
           .groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_distinct("session_id").alias("sessions"),
                F.count_if(F.col("event_type") == "purchase").alias("purchases"),
                F.count_if(recent_events).alias("events_30d")))
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    feats = ids.join(hist, "user_id", "left").join(act, "user_id", "left")
    horizon = 3650.0
    return feats.select(
        "user_id",
        F.coalesce(F.datediff(date_literal(as_of), F.to_date("last_at")).cast("double"),
                   F.lit(horizon)).alias("recency_days"),
        F.coalesce(F.col("frequency").cast("double"), F.lit(0.0)).alias("frequency"),
        F.coalesce(F.col("monetary_value"), F.lit(0.0)).alias("monetary_value"),
        F.coalesce(F.datediff(F.to_date("last_at"), F.to_date("first_at")).cast("double"),
                   F.lit(0.0)).alias("tenure_days"),
        F.coalesce(F.col("orders_90d").cast("double"), F.lit(0.0)).alias("orders_90d"),
        F.coalesce(F.col("events").cast("double"), F.lit(0.0)).alias("events"),
        F.coalesce(F.col("sessions").cast("double"), F.lit(0.0)).alias("sessions"),
        F.coalesce(F.col("purchases").cast("double"), F.lit(0.0)).alias("purchases"),
        F.coalesce(F.col("events_30d").cast("double"), F.lit(0.0)).alias("events_30d"))


def churn_training_set(users: DataFrame, orders: DataFrame, events: DataFrame, as_of: date,
                       window_days: int = 90) -> DataFrame:
    """Buyers as of ``as_of - window``, labelled 1 when they did not order in the window after."""
    cutoff = as_of - timedelta(days=window_days)
    feats = customer_features(users, orders, events, cutoff).where(F.col("frequency") > 0)
    later = (orders.where((F.col("created_at") >= ntz_literal(cutoff + timedelta(days=1)))
                          & (F.col("created_at") < ntz_literal(as_of + timedelta(days=1))))
             .select("user_id").distinct().withColumn("ordered_again", F.lit(1)))
    return (feats.join(later, "user_id", "left")
            .withColumn("label", F.when(F.col("ordered_again").isNull(), 1.0).otherwise(0.0))
            .drop("ordered_again"))


def _churn_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=CUSTOMER_FEATURES, outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assemble, scale, model])


def fit_churn_model(training: DataFrame):
    return _churn_pipeline().fit(training)


def churn_propensity(users: DataFrame, orders: DataFrame, events: DataFrame, as_of: date,
                     window_days: int = 90) -> DataFrame:
    """Per current user: probability of not ordering in the next ``window_days``."""
    training = churn_training_set(users, orders, events, as_of, window_days).persist()
    model = fit_churn_model(training)
    training.unpersist()
    scored = model.transform(customer_features(users, orders, events, as_of))
    return scored.select("user_id", *CUSTOMER_FEATURES,
                         vector_to_array("probability")[1].alias("churn_probability"))


def customer_clusters(users: DataFrame, orders: DataFrame, events: DataFrame, as_of: date,
                      k: int = 4, seed: int = 7) -> DataFrame:
    """Per current user: a behaviour segment learned with k-means.

    Features are taken as logarithms and scaled, so that one very heavy buyer makes no segment.
    """
    feats = customer_features(users, orders, events, as_of)
    logs = [f"log_{f}" for f in CUSTOMER_FEATURES]
    feats = feats.select("*", *[F.log1p(F.greatest(f, F.lit(0.0))).alias(log) for f, log in zip(CUSTOMER_FEATURES, logs)])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=logs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("user_id", *CUSTOMER_FEATURES, "cluster")


LAGS = 3


def monthly_units(lines: DataFrame) -> DataFrame:
    """Units per product and month from demand lines."""
    return (lines.groupBy("product_id", month_start("order_date").alias("month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")))


def lagged_months(units: DataFrame, gap: int, lags: int = LAGS) -> DataFrame:
    """Units of a product's month beside those of the ``lags`` months that end ``gap`` months before it.

    Every sales row is shifted into the months that look back on it, so work grows with the sales
    rows alone; months without sales count 0.
    """
    shifted = units.select("product_id", "month", "units", F.explode(F.sequence(F.lit(0), F.lit(gap + lags - 1))).alias("shift"))

    def at(shift: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("shift") == shift, F.col("units"))), F.lit(0.0))

    return (shifted.groupBy("product_id", F.add_months("month", F.col("shift")).cast("timestamp_ntz").alias("month"))
            .agg(at(0).alias("units"), *[at(gap + i - 1).alias(f"lag_{i}") for i in range(1, lags + 1)]))


def demand_forecast_model(lines: DataFrame, products: DataFrame, as_of: date, lags: int = LAGS) -> DataFrame:
    """Per product: units expected in the month after ``as_of``, from its last ``lags`` complete months.

    Lines after ``as_of`` and those of an unfinished month are not looked at.  Products without sales in
    these months are forecast too.
    """
    this_month = month_first(as_of)
    complete = month_first(as_of + timedelta(days=1)) > this_month
    gap = 1 if complete else 2
    target = add_months(this_month, 1)
    units = monthly_units(lines.where(F.col("order_date") < ntz_literal(target if complete else this_month)))
    # The fit passes over the table several times and scoring once more.
    lagged = lagged_months(units, gap, lags).checkpoint()
    first = units.groupBy("product_id").agg(F.min("month").alias("first_month"))
    history = (lagged.join(first, "product_id")
               .where((F.col("month") < ntz_literal(target if complete else this_month))
                      & (F.col("month") >= F.add_months("first_month", gap + lags - 1).cast("timestamp_ntz"))))
    features = [f"lag_{i}" for i in range(1, lags + 1)]
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="units", regParam=0.0).fit(assemble.transform(history))
    upcoming = (products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
                .join(lagged.where(F.col("month") == ntz_literal(target)), "product_id", "left")
                .select("product_id", ntz_literal(target).alias("forecast_month"),
                        *[F.coalesce(f, F.lit(0.0)).alias(f) for f in features]))
    return model.transform(assemble.transform(upcoming)).select(
        "product_id", "forecast_month", *features, F.greatest("prediction", F.lit(0.0)).alias("forecast_units"))
