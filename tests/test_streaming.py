"""Streaming jobs and the booking merge give the batch answer for any micro-batch split."""

import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.plans.core import REVENUE_STATUSES, current_bookings
from skyledger.sources.catalog import Sources
from skyledger.streaming import feeds


def split_feed(source_dir, target_dir, name, parts, seed):
    """Write ``name`` as ``parts`` files in shuffled row order (late versions may come first)."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet")).to_pandas()
    rows = table.sample(frac=1.0, random_state=seed).reset_index(drop=True)
    chunks = [rows.iloc[i::parts] for i in range(parts)]
    return [(f"{name}-{i:03d}.parquet", chunk) for i, chunk in enumerate(chunks)]


def put(target_dir, files, schema_table):
    import pyarrow as pa

    for fname, chunk in files:
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema_table.schema, preserve_index=False),
                       os.path.join(target_dir, fname))


def copy_static(source_dir, target_dir, names):
    for n in names:
        pq.write_table(pq.read_table(os.path.join(source_dir, f"{n}.parquet")), os.path.join(target_dir, f"{n}.parquet"))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_route_day_revenue_any_split_and_restart(spark, small, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    copy_static(small, feed_dir, ["flights"])
    schema = pq.read_table(os.path.join(small, "bookings.parquet"))
    files = split_feed(small, feed_dir, "bookings", 4, seed=7)
    put(feed_dir, files[:2], schema)
    root = os.path.join(scratch, "wh")
    feeds.stream_route_day_revenue(spark, feed_dir, root).collect()
    put(feed_dir, files[2:], schema)  # more files arrive; the next run resumes
    got = feeds.stream_route_day_revenue(spark, feed_dir, root)
    again = feeds.stream_route_day_revenue(spark, feed_dir, root)

    src = Sources(spark, small)
    flights = src.flights.select("flight_id", "route_id", "flight_date")
    want = (
        current_bookings(src).filter(F.col("booking_status").isin(REVENUE_STATUSES))
        .join(flights, "flight_id")
        .groupBy("route_id", "flight_date")
        .agg(F.count(F.lit(1)).alias("pax"),
             F.round(F.sum("ticket_price_usd"), 2).alias("ticket_revenue_usd"),
             F.round(F.sum("ancillary_revenue_usd"), 2).alias("ancillary_revenue_usd"))
    )
    cols = ["route_id", "flight_date", "pax", "ticket_revenue_usd", "ancillary_revenue_usd"]
    rounded = got.withColumn("ticket_revenue_usd", F.round("ticket_revenue_usd", 2)).withColumn(
        "ancillary_revenue_usd", F.round("ancillary_revenue_usd", 2))
    assert rows(rounded, cols) == rows(want, cols)
    assert again.count() == got.count()


def test_booking_merge_is_order_free_and_idempotent(spark, small, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    schema = pq.read_table(os.path.join(small, "bookings.parquet"))
    put(feed_dir, split_feed(small, feed_dir, "bookings", 3, seed=11), schema)
    root = os.path.join(scratch, "wh")
    merged = feeds.bookings_current_merge(spark, feed_dir, root)
    cols = merged.columns
    want = current_bookings(Sources(spark, small)).select(*cols)
    assert rows(merged, cols) == rows(want, cols)
    assert rows(feeds.bookings_current_merge(spark, feed_dir, root), cols) == rows(want, cols)


def test_loyalty_balance_counts_redelivered_transactions_once(spark, small, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    schema = pq.read_table(os.path.join(small, "loyalty_transactions.parquet"))
    files = split_feed(small, feed_dir, "loyalty_transactions", 2, seed=3)
    files.append(("loyalty_transactions-redelivered.parquet", files[0][1]))  # the first file again
    put(feed_dir, files, schema)
    got = feeds.stream_loyalty_balance(spark, feed_dir, os.path.join(scratch, "wh"))
    lt = pd.read_parquet(os.path.join(small, "loyalty_transactions.parquet")).drop_duplicates("loyalty_txn_id")
    want = {}
    for cid, g in lt.groupby("customer_id"):
        want[cid] = (int(g.loc[g.txn_type == "Earn", "miles_amount"].sum()),
                     int(g.loc[g.txn_type == "Redeem", "miles_amount"].abs().sum()),
                     int(g.miles_amount.sum()), g.txn_date.max())
    out = {r["customer_id"]: (r["miles_earned"], r["miles_redeemed"], r["balance"], r["last_txn_date"]) for r in got.collect()}
    assert out == want


def test_review_nps_matches_batch(spark, small, scratch):
    got = feeds.stream_review_nps_daily(spark, small, os.path.join(scratch, "wh"))
    r = pd.read_parquet(os.path.join(small, "customer_reviews.parquet"))
    f = pd.read_parquet(os.path.join(small, "flights.parquet"))[["flight_id", "route_id"]]
    j = r.merge(f, on="flight_id", how="left")
    assert got.count() == len(j.groupby(["route_id", "review_date"], dropna=False))
    assert got.agg(F.sum("reviews")).first()[0] == len(r)


def test_a_reset_checkpoint_skips_no_batch(spark, small, scratch):
    feed_dir, root = os.path.join(scratch, "feed"), os.path.join(scratch, "wh")
    os.makedirs(feed_dir)
    schema = pq.read_table(os.path.join(small, "loyalty_transactions.parquet"))
    files = split_feed(small, feed_dir, "loyalty_transactions", 2, seed=3)
    put(feed_dir, files[:1], schema)
    feeds.stream_loyalty_balance(spark, feed_dir, root).collect()
    base = feeds.stream_root(spark, "loyalty_balance", feed_dir, root)
    os.rename(f"{base}/checkpoint", f"{base}/earlier-checkpoint")
    put(feed_dir, files[1:], schema)
    got = feeds.stream_loyalty_balance(spark, feed_dir, root)
    want = feeds.stream_loyalty_balance(spark, small, root)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
