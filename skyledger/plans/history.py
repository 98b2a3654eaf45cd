"""History of the business-rule cohorts: when each route or customer entered and left.

Each month-end has its own stored snapshot of members, evaluated on what was
known by then.  A new month adds a snapshot; an earlier one is evaluated again
only when rows that belong before its end arrived late or changed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.merge import table_exists
from skyledger.plans.core import loyalty_rows
from skyledger.plans.dims import dim_customer
from skyledger.plans.restatement import booking_versions
from skyledger.plans.rules import rule_atrisk_customer, rule_underperforming_route, rule_upsell_ready
from skyledger.session import checkpoint_dir
from skyledger.sources.catalog import Sources
from skyledger.sources.schemas import SOURCE_SCHEMAS

RULES = [(rule_underperforming_route, "route_id"), (rule_atrisk_customer, "customer_id"), (rule_upsell_ready, "customer_id")]
#: Small months leave most of a cluster idle, so a few are evaluated side by side.
MONTHS_AT_ONCE = 4
#: The date from which a row is known; other sources are known as a whole.
DATED = {"flights": "flight_date", "bookings": "updated_at", "loyalty_transactions": "txn_date"}


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of all months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(1) for m in months]


def known_versions(src: Sources, days: list[dt.date]) -> dict[dt.date, str]:
    """A digest for each of ``days`` of all rows known at its end, from one pass over each source."""
    sums = []
    for name in SOURCE_SCHEMAS:
        rows = src.table(name)
        month = F.last_day(DATED[name]) if name in DATED else F.lit(None).cast("date")
        content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
        sums.append(rows.groupBy(month.alias("month")).agg(content.alias("content"), F.count("*").alias("n")).select(F.lit(name), "*"))
    found = sorted(map(tuple, reduce(DataFrame.union, sums).collect()), key=repr)
    return {day: hashlib.sha256(repr([f for f in found if f[1] is None or f[1] <= day]).encode()).hexdigest() for day in days}


def known_on(src: Sources, day: dt.date) -> Sources:
    """The sources with flights, bookings and miles as known at the end of ``day``."""
    end = F.lit(day + dt.timedelta(1))
    known = {name: src.table(name) for name in SOURCE_SCHEMAS}
    known["flights"] = known["flights"].where(F.col("flight_date") <= F.lit(day))
    known["bookings"] = known["bookings"].where(F.col("updated_at") < end)
    known["loyalty_transactions"] = known["loyalty_transactions"].where(F.col("txn_date") <= F.lit(day))
    then = Sources.from_frames(src.spark, known)
    # Versions know until when they were current, so no month has to look for the latest ones.
    versions = src.model("booking_versions", booking_versions)
    current = (F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end))
    then.memo["current_bookings"] = versions.where(current).drop("valid_to").withColumnRenamed("valid_from", "updated_at")
    then.memo["loyalty_rows"] = loyalty_rows(src).where(F.col("txn_date") <= F.lit(day))
    return then


def members(then: Sources) -> DataFrame:
    """(rule_name, member_id) of all rules."""
    return reduce(DataFrame.union, (
        rule(then).select(F.lit(rule.__name__).alias("rule_name"), F.col(key).alias("member_id")) for rule, key in RULES
    ))


def members_on(src: Sources, day: dt.date) -> DataFrame:
    """``members`` on flights, bookings and miles known at the end of ``day``."""
    return members(known_on(src, day))


def rule_membership_history(src: Sources, table: str) -> DataFrame:
    """Runs of month-end snapshots with each member (rule_name, member_id, valid_from, valid_to).

    valid_to is the first month-end without the member, NULL for present members.
    ``table`` holds the snapshots, each under the version of the rows it rests on;
    only those without a snapshot of their present version are evaluated.
    """
    spark = src.spark
    first, last = src.flights.agg(F.min("flight_date"), F.max("flight_date")).first()
    if first is None:
        return spark.createDataFrame([], "rule_name string, member_id string, valid_from date, valid_to date")
    days = month_ends(first, last)
    paths = {day: f"{table}/snapshot={day}/known={version}" for day, version in known_versions(src, days).items()}
    missing = [day for day, path in paths.items() if not table_exists(spark, f"{path}/*.parquet")]

    work = f"{checkpoint_dir(spark).rstrip('/')}/rule-members-{uuid.uuid4().hex}"

    def stored_once(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def store(day: dt.date) -> None:
        then = known_on(src, day)
        # Thresholds and candidates of two rules read the customers.
        then.memo["dim_customer"] = stored_once(dim_customer(then), f"customers-{day}")
        # The shuffle keeps the rules' own stages parallel and leaves few files.
        members(then).repartition("member_id").write.mode("overwrite").parquet(paths[day])

    if missing:
        src = Sources.from_frames(spark, {name: src.table(name) for name in SOURCE_SCHEMAS})
        src.memo["booking_versions"] = stored_once(booking_versions(src), "booking_versions")
        src.memo["loyalty_rows"] = stored_once(loyalty_rows(src), "loyalty_rows")

    with ThreadPool(MONTHS_AT_ONCE) as pool:
        pool.map(store, missing, chunksize=1)
    stored = spark.read.schema("rule_name string, member_id string, snapshot date").option("basePath", table)
    snapshots = stored.parquet(*paths.values()).distinct()
    month = F.year("snapshot") * 12 + F.month("snapshot")
    member = Window.partitionBy("rule_name", "member_id").orderBy("snapshot")
    runs = snapshots.withColumn("run", month - F.row_number().over(member)).groupBy("rule_name", "member_id", "run").agg(
        F.min("snapshot").alias("valid_from"), F.max("snapshot").alias("until")
    )
    left = F.when(F.col("until") < F.lit(days[-1]), F.last_day(F.add_months("until", 1)))
    return runs.select("rule_name", "member_id", "valid_from", left.alias("valid_to"))
