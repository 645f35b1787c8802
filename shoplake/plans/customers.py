"""Customer analytics: lifetime value, RFM segments, activity, identities.

Orders and events are aggregated per user before they meet the user rows, so
each join handles one row per user instead of one per order or event.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import (band, date_literal, ntz_literal,
                                        midnights_between, round_half_up, safe_ratio)
from shoplake.operators.components import min_label_components
from shoplake.operators.latest import latest_per_key

EVENT_TYPES = ("page_view", "add_to_cart", "checkout", "purchase")


@dataclass(frozen=True)
class SegmentRules:
    """RFM thresholds; the first matching rule names the segment."""
    champion_recency: int = 30
    champion_frequency: int = 3
    champion_money: float = 300.0
    loyal_recency: int = 90
    loyal_frequency: int = 2
    at_risk_recency: int = 90
    new_recency: int = 30

    def segment(self, r: Column, f: Column, m: Column) -> Column:
        return band([
            ((r <= self.champion_recency) & (f >= self.champion_frequency)
             & (m >= self.champion_money), "Champions"),
            ((r <= self.loyal_recency) & (f >= self.loyal_frequency), "Loyal Customers"),
            ((r > self.at_risk_recency) & (f >= 1), "At Risk"),
            ((r <= self.new_recency) & (f == 1), "New Customers"),
        ], "Inactive")


def order_history(orders: DataFrame, as_of: date) -> DataFrame:
    """Per user: first and last order, distinct orders, order value sums and RFM inputs."""
    return (orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min("created_at").alias("first_purchase_date"),
                 F.max("created_at").alias("last_purchase_date"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.sum("order_total").alias("monetary_value"),
                 F.avg("order_total").alias("average_order_value"))
            .withColumn("recency_days", midnights_between("last_purchase_date", date_literal(as_of))))


FUNNEL = ["page_view", "add_to_cart", "checkout", "purchase"]


def site_activity(events: DataFrame) -> DataFrame:
    """Per known user: events, sessions, distinct events per funnel step, conversion rates."""
    known = events.where(F.col("user_id").isNotNull())
    per_event = (known.groupBy("user_id", "event_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      *[F.bool_or(F.col("event_type") == t).alias(t) for t in FUNNEL]))

    def distinct(kind: str) -> Column:
        return F.count_if(F.col(kind) & F.col("event_id").isNotNull())

    steps = (per_event.groupBy("user_id")
             .agg(F.sum("n").alias("total_events"), distinct("page_view").alias("page_views"),
                  distinct("add_to_cart").alias("add_to_carts"), distinct("checkout").alias("checkouts"),
                  distinct("purchase").alias("purchases")))
    sessions = (known.groupBy("user_id", "session_id").agg(F.lit(1).alias("one"))
                .groupBy("user_id").agg(F.count("session_id").alias("total_sessions")))
    act = steps.join(sessions, "user_id").select(
        "user_id", "total_events", "total_sessions", "page_views", "add_to_carts", "checkouts", "purchases")
    return act.select("*",
                      conversion_rate("purchases", "page_views").alias("view_to_purchase_rate"),
                      conversion_rate("purchases", "add_to_carts").alias("cart_to_purchase_rate"))


def conversion_rate(done: str, stage: str) -> Column:
    """round(done / stage * 100, 2), or 0 when the stage count is 0."""
    return F.when(F.col(stage) > 0,
                  round_half_up(F.col(done) / F.col(stage) * F.lit(100.0), 2)).otherwise(F.lit(0.0))


LIFETIME_COLUMNS = ["user_id", "email", "first_name", "last_name", "first_purchase_date",
                    "last_purchase_date", "total_orders", "lifetime_value", "average_order_value",
                    "avg_basket_size", "customer_tenure_days"]


def customer_lifetime(users: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Purchase history per distinct (user_id, email, first_name, last_name), buyers or not."""
    groups = (users.groupBy("user_id", "email", "first_name", "last_name")
              .agg(F.count(F.lit(1)).alias("copies")))
    joined = groups.join(order_history(orders, as_of), "user_id", "left")
    return joined.select(*_lifetime_columns())


def _lifetime_columns():
    lifetime = F.col("monetary_value") * F.col("copies")
    return ["user_id", "email", "first_name", "last_name", "first_purchase_date",
            "last_purchase_date",
            F.coalesce(F.col("frequency"), F.lit(0)).alias("total_orders"),
            lifetime.alias("lifetime_value"), "average_order_value",
            safe_ratio(lifetime, F.col("frequency")).alias("avg_basket_size"),
            midnights_between("first_purchase_date", "last_purchase_date")
            .alias("customer_tenure_days")]


def customer_rfm(orders: DataFrame, as_of: date, rules: "SegmentRules" = None) -> DataFrame:
    """Per buyer: recency, frequency, money and the RFM segment."""
    rules = rules or SegmentRules()
    hist = order_history(orders, as_of)
    return hist.select("user_id", "recency_days", "frequency", "monetary_value",
                       rules.segment(F.col("recency_days"), F.col("frequency"),
                                     F.col("monetary_value")).alias("customer_segment"))


REPORT_COLUMNS = ["user_id", "email", "first_name", "last_name", "first_purchase_date",
                  "last_purchase_date", "total_orders", "lifetime_value", "average_order_value",
                  "avg_basket_size", "customer_tenure_days", "recency_days", "frequency",
                  "monetary_value", "customer_segment", "total_events", "total_sessions",
                  "page_views", "add_to_carts", "checkouts", "purchases",
                  "view_to_purchase_rate", "cart_to_purchase_rate"]


def customer_report(users: DataFrame, orders: DataFrame, events: DataFrame, as_of: date,
                    rules: SegmentRules = SegmentRules()) -> DataFrame:
    """One row per distinct (user_id, email, first_name, last_name) of the user rows.

    Each of a group's user rows joins the user's orders, so lifetime value
    counts an order once per such row; the RFM values use the orders alone.
    """
    groups = (users.groupBy("user_id", "email", "first_name", "last_name")
              .agg(F.count(F.lit(1)).alias("copies")))
    hist = order_history(orders, as_of)
    act = site_activity(events)
    joined = groups.join(hist, "user_id", "left").join(act, "user_id", "left")
    out = joined.select(
        *_lifetime_columns(),
        "recency_days", "frequency", "monetary_value",
        rules.segment(F.col("recency_days"), F.col("frequency"), F.col("monetary_value"))
        .alias("customer_segment"),
        "total_events", "total_sessions", "page_views", "add_to_carts", "checkouts", "purchases",
        "view_to_purchase_rate", "cart_to_purchase_rate")
    return out.select(*REPORT_COLUMNS)


def segment_counts(report: DataFrame) -> DataFrame:
    """Customers and their money per segment that occurs."""
    return (report.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("monetary_value").alias("monetary_value")))


def normalized_email(c: str | Column) -> Column:
    """E-mail trimmed of surrounding white space and lower-cased; NULL if empty."""
    text = F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", ""))
    return F.when(text != "", text)


def normalized_phone(c: str | Column) -> Column:
    """The last ten digits of a phone number; NULL with fewer than ten digits."""
    digits = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Mailboxes held by two or more current user accounts."""
    current = latest_per_key(users, ["user_id"])
    emails = (current.select("user_id", normalized_email("email").alias("email_normalized"))
              .where(F.col("email_normalized").isNotNull()))
    # Count first (one row per user already), so id lists are built only for shared mailboxes.
    shared = (emails.groupBy("email_normalized").agg(F.count(F.lit(1)).alias("user_count"))
              .where(F.col("user_count") >= 2))
    return (emails.join(shared.select("email_normalized"), "email_normalized", "left_semi")
            .groupBy("email_normalized")
            .agg(F.count(F.lit(1)).alias("user_count"),
                 F.array_sort(F.collect_list("user_id")).alias("user_ids")))


def identity_graph(users: DataFrame) -> DataFrame:
    """Clusters of current user accounts linked through a shared e-mail or phone."""
    current = latest_per_key(users, ["user_id"]).select("user_id", "email", "phone_number")
    tokens = current.select(
        "user_id",
        F.explode(F.array(F.concat(F.lit("e:"), normalized_email("email")),
                          F.concat(F.lit("p:"), normalized_phone("phone_number")))).alias("token"))
    edges = tokens.where(F.col("token").isNotNull()).withColumnRenamed("user_id", "node")
    nodes = current.select(F.col("user_id").alias("node"))
    labels = min_label_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("user_id"), F.col("label").alias("cluster_id"),
                    "cluster_size"))


def customer_master(users: DataFrame, persons: DataFrame, orders: DataFrame) -> DataFrame:
    """One record per person: the newest contact data of all accounts, and what they bought together.

    ``users`` and ``orders`` are current rows; ``persons`` gives the person_id of every account.
    """
    spent = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("spent"),
        F.min("created_at").alias("first_order"), F.max("created_at").alias("last_order"))
    # The smallest of these belongs to the newest account; accounts without an update time come last.
    age = F.timestamp_diff("MICROSECOND", F.col("updated_at"), ntz_literal(date(1970, 1, 1)))
    newest = F.struct(F.col("updated_at").isNull(), age, "user_id")

    def surviving(field: str) -> Column:
        return F.min_by(field, F.when(F.col(field).rlike(r"\S"), newest)).alias(field)

    return (users.join(persons, "user_id").join(spent, "user_id", "left").groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 *map(surviving, ["email", "first_name", "last_name", "phone_number"]),
                 F.min("created_at").alias("customer_since"), F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
                 F.sum("spent").alias("lifetime_value"), F.min("first_order").alias("first_purchase_date"),
                 F.max("last_order").alias("last_purchase_date")))
