"""Streaming loads over the landing folders, with exactly-once table state.

Each pipeline reads a landed table as a file stream with its declared schema and hands every
micro-batch to ``foreachBatch``.  Late rows count like any other; no watermark drops them.

- Order upserts and the event fact keep the latest live row per key in the same tables that the
  batch loads use.  A batch rewrites the months it touches, and a replayed one changes nothing.
- Daily sales and session activity are tables too.  What exact counts need (the ids of each day, the
  events of each session) stands beside them, by month, and a batch rewrites only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from shoplake.functions.columns import day_start
from shoplake.operators.incremental import replace_by_key
from shoplake.operators.latest import latest_per_key
from shoplake.plans import clickstream, staging, star
from shoplake.sources.landing import table_path
from shoplake.sources.schemas import LANDED
from shoplake.sources.tables import PartitionedTable, TableStore


def read_landed_stream(spark: SparkSession, location: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one landed table (a folder of Parquet files or one file)."""
    path = table_path(location, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file: stream it through a one-file glob rooted at its folder.
    return reader.option("basePath", location).parquet(path[:-1] + "[" + path[-1] + "]")


class TableMerge:
    """foreachBatch sink: bring each micro-batch into the store."""

    def __init__(self, store: TableStore, merge):
        self.store = store
        self.merge = merge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(self.store, batch, batch_id)


def _run(stream: DataFrame, sink: TableMerge, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# ------------------------------------------------------------ latest row per key
EVENT_FACT_COLUMNS = [c for c in star.FACT_EVENT_COLUMNS if c != star.STAMP]


def upsert_latest(table: PartitionedTable, batch: DataFrame, key: str, schema) -> None:
    """Bring a batch into a table that keeps the latest row per key.

    Only the creation months that the batch or its keys lie in are read and rewritten.  The outcome
    is the same when a batch comes twice, so a replay after a stop is harmless.
    """
    part, previous = star.creation_month(), table.read(schema)
    if previous is None:
        table.write(latest_per_key(batch, [key]), part, None, schema, star.next_mark(None, batch))
        return
    touched = star.touched_partitions(previous, batch, [key], part)
    if touched:
        rows = table.read(schema, touched).unionByName(batch.select(*schema.fieldNames()))
        table.write(latest_per_key(rows, [key]), part, touched, schema, star.next_mark(table.mark(), batch))


def stream_order_upserts(spark: SparkSession, location: str, store: TableStore,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch of landed orders into the staged order table."""
    def merge(st: TableStore, batch: DataFrame, batch_id: int) -> None:
        upsert_latest(PartitionedTable(st, "staging/orders"), staging.stage_orders_all(batch), "order_id",
                      star.STAGED_ORDER_SCHEMA)
    stream = read_landed_stream(spark, location, "shop_orders", max_files_per_trigger)
    return _run(stream, TableMerge(store, merge), f"{store.root}/_checkpoints/order_upserts")


def current_orders_state(store: TableStore) -> DataFrame:
    rows = PartitionedTable(store, "staging/orders").read(star.STAGED_ORDER_SCHEMA)
    return store.spark.createDataFrame([], star.STAGED_ORDER_SCHEMA) if rows is None else rows


def stream_fact_events(spark: SparkSession, location: str, store: TableStore,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch of landed events into the event fact."""
    def merge(st: TableStore, batch: DataFrame, batch_id: int) -> None:
        stamped = staging.stage_events(batch).withColumn(star.STAMP, F.current_timestamp())
        upsert_latest(PartitionedTable(st, "gold/fact_events"), stamped, "event_id", star.FACT_EVENT_SCHEMA)
    stream = read_landed_stream(spark, location, "shop_events", max_files_per_trigger)
    return _run(stream, TableMerge(store, merge), f"{store.root}/_checkpoints/fact_events")


def event_fact_state(store: TableStore) -> DataFrame:
    rows = PartitionedTable(store, "gold/fact_events").read(star.FACT_EVENT_SCHEMA)
    rows = store.spark.createDataFrame([], star.FACT_EVENT_SCHEMA) if rows is None else rows
    return rows.select(*EVENT_FACT_COLUMNS)


# ------------------------------------------------------------ daily sales
DAILY_SALES = ("date_period timestamp_ntz, order_count bigint, unique_customers bigint, total_sales double, "
               "total_shipping double, n_totals bigint, last_batch bigint")
COUNTED_IDS = StructType([StructField("date_period", TimestampNTZType()), StructField("kind", StringType()),
                          StructField("id", StringType())])


def merge_daily_sales(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Bring a batch of landed orders into the daily totals.

    The ids that each day has counted stand in a table of their own, of which a batch rewrites the months
    that it touches.  Adding ids twice changes nothing; the totals name the last batch that they
    hold, so a batch that comes again after a stop is not added again.
    """
    orders = staging.stage_orders_all(batch).withColumn("date_period", day_start("created_at"))
    previous = store.read("gold/daily_sales")
    if previous is not None and (previous.agg(F.max("last_batch")).first()[0] or -1) >= batch_id:
        return
    found = orders.select("date_period", F.explode(F.create_map(F.lit("order"), "order_id", F.lit("user"), "user_id"))
                          .alias("kind", "id")).where(F.col("id").isNotNull())
    ids, part = PartitionedTable(store, "stream/daily_sales_ids"), star.creation_month("date_period")
    months = {row["month"] for row in orders.select(part.alias("month")).distinct().collect()}
    counted = ids.read(COUNTED_IDS, months)
    ids.write((found if counted is None else counted.unionByName(found)).distinct(), part, months, COUNTED_IDS)

    sums = orders.groupBy("date_period").agg(F.sum("order_total").alias("total_sales"),
                                             F.sum("shipping_cost").alias("total_shipping"),
                                             F.count("order_total").alias("n_totals"))
    counts = ids.read(COUNTED_IDS, months).groupBy("date_period").agg(
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "user").alias("unique_customers"))
    parts = sums.unionByName(counts, allowMissingColumns=True)
    if previous is not None:
        parts = parts.unionByName(previous.drop("last_batch"))
    # Sums add up; counts of distinct ids never shrink, so the largest is the latest.
    store.write("gold/daily_sales", parts.groupBy("date_period").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("order_count", "unique_customers")],
        F.sum("total_sales").alias("total_sales"), F.sum("total_shipping").alias("total_shipping"),
        F.coalesce(F.sum("n_totals"), F.lit(0)).alias("n_totals"), F.lit(batch_id).cast("bigint").alias("last_batch")))


def daily_sales_state(store: TableStore) -> DataFrame:
    """The daily totals table as the last batch left it."""
    totals = store.read("gold/daily_sales")
    totals = store.spark.createDataFrame([], DAILY_SALES) if totals is None else totals
    return totals.select(
        "date_period", "order_count", "unique_customers", "total_sales", "total_shipping",
        F.try_divide(F.col("total_sales"), F.col("n_totals").cast("double")).alias("avg_order_value"))


def stream_daily_sales(spark: SparkSession, location: str, store: TableStore,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add each micro-batch of landed orders to the daily sales totals."""
    stream = read_landed_stream(spark, location, "shop_orders", max_files_per_trigger)
    return _run(stream, TableMerge(store, merge_daily_sales), f"{store.root}/_checkpoints/daily_sales")


# ------------------------------------------------------------ session activity
SESSION_EVENTS = StructType([StructField("session", StringType()), *[StructField(n, t) for n, t in (
    ("session_id", StringType()), ("event_id", StringType()), ("user_id", StringType()),
    ("first_at", TimestampNTZType()), ("last_at", TimestampNTZType()), ("pv", BooleanType()), ("cart", BooleanType()),
    ("co", BooleanType()), ("buy", BooleanType()))]])
SESSIONS = StructType([StructField("session", StringType()), *[StructField(n, t) for n, t in (
    ("session_id", StringType()), ("user_id", StringType()), ("session_start", TimestampNTZType()),
    ("session_end", TimestampNTZType()), ("duration_seconds", DoubleType()), ("events", LongType()),
    ("page_views", LongType()), ("add_to_carts", LongType()), ("checkouts", LongType()), ("purchases", LongType()),
    ("converted", BooleanType()))]])


def merge_sessions(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Bring a batch of landed events into the session table.

    A ledger keeps one row per session and event, so that events delivered twice count once.  Only the months
    that hold the batch's sessions are read and rewritten, there and in the session table.  A
    batch that comes again changes nothing.
    """
    # Joins don't match NULL; ``session`` names the row of events without a session too.
    session = F.coalesce(F.concat(F.lit("="), "session_id"), F.lit("none")).alias("session")
    rows = clickstream.event_flags(staging.stage_events(batch)).select(session, "*")
    ledger, table = PartitionedTable(store, "stream/session_events"), PartitionedTable(store, "gold/session_activity")
    part, previous = star.creation_month("first_at"), ledger.read(SESSION_EVENTS)
    months = None
    if previous is not None:
        months = star.touched_partitions(previous, rows, ["session"], part)
        if not months:
            return
        rows = clickstream.merge_flags(ledger.read(SESSION_EVENTS, months).unionByName(rows))
    ledger.write(rows, part, months, SESSION_EVENTS)

    changed = staging.stage_events(batch).select(session).distinct()
    latest = clickstream.sessions_of(ledger.read(SESSION_EVENTS, months).join(changed, "session", "left_semi"), "session")
    start, sessions = star.creation_month("session_start"), table.read(SESSIONS)
    if sessions is None:
        table.write(latest, start, None, SESSIONS)
        return
    months = star.touched_partitions(sessions, latest, ["session"], start)
    table.write(replace_by_key(table.read(SESSIONS, months), latest, ["session"]), start, months, SESSIONS)


def session_state(store: TableStore) -> DataFrame:
    """The session table as the last batch left it."""
    sessions = PartitionedTable(store, "gold/session_activity").read(SESSIONS)
    return (store.spark.createDataFrame([], SESSIONS) if sessions is None else sessions).drop("session")


def stream_session_activity(spark: SparkSession, location: str, store: TableStore,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring each micro-batch of landed events into the session table."""
    stream = read_landed_stream(spark, location, "shop_events", max_files_per_trigger)
    return _run(stream, TableMerge(store, merge_sessions), f"{store.root}/_checkpoints/sessions")


__all__ = ["read_landed_stream", "stream_order_upserts", "current_orders_state",
           "stream_fact_events", "event_fact_state", "stream_daily_sales", "daily_sales_state",
           "stream_session_activity", "session_state"]
