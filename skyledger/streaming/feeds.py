"""Structured Streaming jobs over the operator feeds.

Each job reads a source table as a file stream (any split into
micro-batches, any row order), keeps its state in checkpointed storage,
and writes its result to a table that is corrected in place.  Runs use the
available-now trigger: all data present is processed, then the query
stops; the next run resumes from the checkpoint, so no row is lost or
counted twice.

* route-day revenue: the booking change feed upserted into a current-state
  table (latest updated_at wins, bucketed by booking id); every micro-batch
  withdraws the contribution of the versions it supersedes and adds that of
  the new current versions, rewriting only the flight days it touched, so
  late versions correct earlier figures without rescanning the state.
* daily review NPS: a streaming aggregation (state store) per route and
  review date; reviews are never dropped as late.
* loyalty balance: streaming de-duplication of transaction ids followed by
  a per-customer aggregation; redelivered transactions count once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from skyledger.functions.numeric import cents, count_if
from skyledger.operators.latest import latest_per_key
from skyledger.operators.merge import hash_bucket, read_table, table_exists, upsert_latest
from skyledger.plans.core import REVENUE_STATUSES
from skyledger.sources.catalog import feed_path, read_declared, source_path
from skyledger.sources.schemas import BOOKINGS, CUSTOMER_REVIEWS, LOYALTY_TRANSACTIONS
from skyledger.warehouse import warehouse_root

ROUTE_DAY_SCHEMA = StructType([
    StructField("route_id", StringType()),
    StructField("flight_date", DateType()),
    StructField("pax", LongType()),
    StructField("ticket_cents", LongType()),
    StructField("ancillary_cents", LongType()),
])
BALANCE_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("miles_earned", LongType()),
    StructField("miles_redeemed", LongType()),
    StructField("balance", LongType()),
    StructField("last_txn_date", DateType()),
    StructField("epoch", LongType()),
    StructField("bucket", IntegerType()),
])


def source_key(source_dir: str) -> str:
    """Stable short id of a source folder, so each feed keeps its own state."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def stream_root(spark: SparkSession, name: str, source_dir: str, root: str | None = None) -> str:
    return f"{warehouse_root(spark, root)}/streams/{name}/{source_key(source_dir)}"


def read_feed(spark: SparkSession, source_dir: str, name: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Rows of a feed as micro-batches of up to ``files_per_batch`` files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_path(source_dir, name))
    )


def staging_path(base: str) -> str:
    """Where a stream stages its batches: in its checkpoint, since batch numbers mean nothing beyond it."""
    return f"{base}/checkpoint/staging"


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _contribution(bookings: DataFrame, flights: DataFrame, sign: int) -> DataFrame:
    """Passengers and cents a set of booking versions adds (+1) or withdraws (−1) per route-day."""
    return (
        bookings.filter(F.col("booking_status").isin(REVENUE_STATUSES))
        .join(flights, "flight_id", "inner")
        .select(
            "route_id", "flight_date",
            F.lit(sign).cast("bigint").alias("pax"),
            (cents(F.col("ticket_price_usd")) * sign).alias("ticket_cents"),
            (cents(F.col("ancillary_revenue_usd")) * sign).alias("ancillary_cents"),
        )
    )


def route_day_batch(spark: SparkSession, batch: DataFrame, epoch: int, flights: DataFrame, base: str) -> None:
    """Apply one micro-batch of booking versions to the state and the route-day table.

    For the bookings in the batch, the contribution of their stored current
    version is withdrawn and that of their new current version (the latest of
    stored and arrived versions) is added.  Only the touched flight days of
    the result are rewritten.  The new figures are staged under the batch id
    before the state changes, so a replayed batch rewrites the same figures.
    """
    bid = f"b{epoch:012d}"
    state_path, result_path = f"{base}/state", f"{base}/route_day"
    staging = staging_path(base)
    stage = f"{staging}/{bid}-route-day"
    batch = batch.withColumn("bucket", hash_bucket(F.col("booking_id")))
    if not table_exists(spark, stage + ".done"):
        state = read_table(spark, state_path, batch.schema)
        touched_buckets = batch.select("bucket").distinct()
        prior = (
            state.join(F.broadcast(touched_buckets), "bucket", "left_semi")
            .join(batch.select("booking_id").distinct(), "booking_id", "left_semi")
        )
        current = latest_per_key(prior.unionByName(batch), "booking_id", "updated_at")
        delta = (
            _contribution(current, flights, 1).unionByName(_contribution(prior, flights, -1))
            .groupBy("route_id", "flight_date")
            .agg(*[F.sum(c).alias(c) for c in ["pax", "ticket_cents", "ancillary_cents"]])
        )
        days = delta.select("flight_date").distinct()
        old = read_table(spark, result_path, ROUTE_DAY_SCHEMA).join(F.broadcast(days), "flight_date", "left_semi")
        keys = ["route_id", "flight_date"]
        merged = old.join(delta.withColumnsRenamed({c: f"d_{c}" for c in ["pax", "ticket_cents", "ancillary_cents"]}), keys, "full")
        merged.select(
            *keys,
            *[
                (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))).cast("bigint").alias(c)
                for c in ["pax", "ticket_cents", "ancillary_cents"]
            ],
        ).write.mode("overwrite").parquet(stage)
        spark.range(1).write.mode("overwrite").parquet(stage + ".done")
    upsert_latest(spark, batch, state_path, staging, bid, "booking_id", "updated_at")
    staged = spark.read.schema(ROUTE_DAY_SCHEMA).parquet(stage)
    _write_days(staged, result_path)


def _write_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flight_date").parquet(path)


def stream_route_day_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Passengers and revenue per route and flight day, maintained from the booking stream."""
    base = stream_root(spark, "route_day_revenue", source_dir, root)
    flights = read_declared(spark, source_path(source_dir, "flights"), "flights").select(
        "flight_id", "route_id", "flight_date"
    )
    feed = read_feed(spark, source_dir, "bookings", BOOKINGS)
    writer = feed.writeStream.foreachBatch(
        lambda batch, epoch: route_day_batch(spark, batch, epoch, flights, base)
    )
    _run(writer, f"{base}/checkpoint")
    result = read_table(spark, f"{base}/route_day", ROUTE_DAY_SCHEMA)
    return result.filter(F.col("pax") > 0).select(
        "route_id", "flight_date", "pax",
        (F.col("ticket_cents") / 100.0).alias("ticket_revenue_usd"),
        (F.col("ancillary_cents") / 100.0).alias("ancillary_revenue_usd"),
    )


def stream_review_nps_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily review counts and NPS proxy per route, a streaming aggregation over the review feed."""
    base = stream_root(spark, "review_nps_daily", source_dir, root)
    flights = read_declared(spark, source_path(source_dir, "flights"), "flights").select("flight_id", "route_id")
    reviews = read_feed(spark, source_dir, "customer_reviews", CUSTOMER_REVIEWS)
    counts = (
        reviews.join(flights, "flight_id", "left")
        .groupBy("route_id", "review_date")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            count_if(F.col("rating") >= 4).alias("promoters"),
            count_if(F.col("rating") <= 2).alias("detractors"),
        )
    )
    out_path = f"{base}/daily"
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch, epoch: batch.write.mode("overwrite").parquet(out_path)
    )
    _run(writer, f"{base}/checkpoint")
    daily = spark.read.parquet(out_path)
    return daily.select(
        "route_id", "review_date", "reviews", "promoters", "detractors",
        (F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("reviews")).alias("nps_proxy"),
    )


def stream_loyalty_balance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Miles balance per customer from the loyalty feed; each transaction id counts once."""
    base = stream_root(spark, "loyalty_balance", source_dir, root)
    feed = read_feed(spark, source_dir, "loyalty_transactions", LOYALTY_TRANSACTIONS)
    miles = F.col("miles_amount").cast("bigint")
    balances = (
        feed.dropDuplicates(["loyalty_txn_id"])
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("txn_type") == "Earn", miles)).alias("miles_earned"),
            F.sum(F.when(F.col("txn_type") == "Redeem", F.abs(miles))).alias("miles_redeemed"),
            F.sum(miles).alias("balance"),
            F.max("txn_date").alias("last_txn_date"),
        )
    )
    state_path = f"{base}/balances"

    def apply(batch: DataFrame, epoch: int) -> None:
        # Time orders the batches even after the checkpoint, and with it the numbering, starts anew.
        rows = batch.withColumn("epoch", F.unix_micros(F.current_timestamp()))
        upsert_latest(spark, rows, state_path, staging_path(base), f"b{epoch:012d}", "customer_id", "epoch")

    _run(balances.writeStream.outputMode("update").foreachBatch(apply), f"{base}/checkpoint")
    out = read_table(spark, state_path, BALANCE_SCHEMA)
    return out.select(
        "customer_id",
        F.coalesce(F.col("miles_earned"), F.lit(0)).alias("miles_earned"),
        F.coalesce(F.col("miles_redeemed"), F.lit(0)).alias("miles_redeemed"),
        "balance", "last_txn_date",
    )


def bookings_current_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the booking change feed into the stored current-state table (latest updated_at wins).

    The feed's files are tracked by a checkpointed file stream, so each new
    file is merged once; re-merging a batch leaves the table unchanged.
    """
    base = stream_root(spark, "bookings_current", source_dir, root)
    table = f"{base}/table"

    def apply(batch: DataFrame, epoch: int) -> None:
        upsert_latest(spark, batch, table, staging_path(base), f"b{epoch:012d}", "booking_id", "updated_at")

    feed = read_feed(spark, source_dir, "bookings", BOOKINGS)
    _run(feed.writeStream.foreachBatch(apply), f"{base}/checkpoint")
    schema = StructType(BOOKINGS.fields + [StructField("bucket", IntegerType())])
    return read_table(spark, table, schema).drop("bucket")
