"""Incremental refresh: bring the warehouse up to date with newly arrived source files.

A refresh starts from the newest build over earlier files of the same folder.
New files tell which flight months, customers and bookings are affected; only
their parts of the large tables are computed again, and the new commit takes
over all others.  A part that lost its last row is left out.  Calendar, rules
and quality report are made anew from stored tables: thresholds and failures
follow from counts that are kept by part, of which only the affected ones are
counted again.

A build lists the files it reflects, which records what was applied.  Nothing
is committed before a refresh is complete: one that stops midway leaves the
earlier build in place, and the next run starts over from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.latest import latest_per_key
from skyledger.plans import dims, facts, kept_checks, pnl, rules
from skyledger.plans.build import PARTS, STEPS, UNGATHERED, WAREHOUSE_TABLES, build_tables, commit_tables, part_label, table_counts
from skyledger.plans.core import loyalty_rows, purchase_lines
from skyledger.plans.parts import bucket_part, month_part
from skyledger.sources.catalog import SourceFile, Sources, source_files
from skyledger.sources.schemas import SOURCE_SCHEMAS
from skyledger.warehouse import Part, build_parts, latest_build, new_build_id, read_parts, warehouse_root, write_parts

#: Sources that grow; a change of any other one affects every table.
GROWING = [
    "customers", "flights", "bookings", "ancillary_purchases", "loyalty_transactions",
    "disruption_log", "support_tickets", "customer_reviews",
]
FIXED_TABLES = ["dim_route", "dim_aircraft"]
BY_FLIGHT_MONTH = [
    ("fct_flights", facts.fct_flights),
    ("fct_bookings", facts.fct_bookings),
    ("fct_reviews_sentiment", facts.fct_reviews_sentiment),
    ("route_pnl_monthly", pnl.route_pnl_monthly),
]


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply new source files to the warehouse; returns (table_name, row_count).

    Every table then equals that of a full build over all rows.  Without an
    earlier build that keeps its counts, or when earlier files changed or went, a
    full build is made.
    """
    root, folder = warehouse_root(spark, root), source_dir.rstrip("/")
    files = source_files(spark, source_dir)
    last = latest_build(spark, root, folder=folder)
    tables = build_parts(spark, root, last) if last else {}
    if not {name for step in STEPS for name, _ in step} <= tables.keys():
        last, tables = None, {}
    applied = {SourceFile(*r) for r in read_parts(spark, root, tables["source_files"]).collect()} if last else set()
    new = [f for f in files if f not in applied]
    if last and not new and len(files) == len(applied):
        return table_counts(spark, [p for parts in tables.values() for p in parts])
    if not last or applied - set(files) or any(f.source not in GROWING for f in new):
        return build_tables(Sources.from_files(spark, files), root, new_build_id(), files, folder)
    build_id = new_build_id()
    parts = _refreshed(Sources.from_files(spark, files), Sources.from_files(spark, new), tables, root, build_id)
    commit_tables(spark, root, build_id, parts, files, folder)
    return table_counts(spark, parts)


def _labels(labels: DataFrame) -> set[str]:
    """The distinct labels of affected parts; there are as many as months or buckets at most."""
    return {r[0] for r in labels.distinct().collect()}


def _refreshed(src: Sources, new: Sources, tables: dict[str, list[Part]], root: str, build_id: str) -> list[Part]:
    """Parts of all tables over the rows of ``src``, of which ``new`` holds those that ``tables`` lack."""
    spark = src.spark
    parts: list[Part] = []

    def keep(name: str, without: set[str]) -> list[Part]:
        return [p for p in tables[name] if p.part not in without and p.row_count]

    def replace(name: str, rows: DataFrame, labels: set[str] | None = None) -> DataFrame:
        """Write the affected parts anew (by default all), and return the whole table."""
        kept = [] if labels is None else keep(name, labels)
        written = write_parts(rows, root, build_id, name, part_label(name), name not in UNGATHERED)
        whole = written + kept
        parts.extend(whole)
        return read_parts(spark, root, whole)

    def rewritten(name: str) -> DataFrame:
        """The parts of a table that this refresh wrote."""
        return read_parts(spark, root, [p for p in parts if p.table_name == name and p.build == build_id])

    # Bookings: new versions and what they supersede.
    before = read_parts(spark, root, tables["current_bookings"])
    keys = ["booking_id", "customer_id", "flight_id"]
    moved = new.bookings.select(*keys).union(before.join(new.bookings, "booking_id", "left_semi").select(*keys)).persist()
    touched = _labels(moved.select(bucket_part("booking_id")))
    stored = [p for p in tables["current_bookings"] if p.part in touched]
    versions = read_parts(spark, root, stored).unionByName(new.bookings) if stored else new.bookings
    current = replace("current_bookings", latest_per_key(versions, "booking_id", "updated_at"), touched)

    # Flight months: facts and route results.
    bought = current.join(new.ancillary_purchases, "booking_id", "left_semi")
    changed = [moved, bought, new.disruption_log, new.flights, new.customer_reviews]
    flights = changed[0].select("flight_id")
    for rows in changed[1:]:
        flights = flights.union(rows.select("flight_id"))
    # Rows of unknown flights are always computed again, for their flight may have arrived.
    months = _labels(src.flights.join(flights, "flight_id", "left_semi").select(month_part("flight_date"))) | {"none"}
    in_months = month_part("flight_date").isin(sorted(months))
    flight = src.flights.groupBy("flight_id").agg(F.bool_or(in_months).alias("_affected"))

    def of_months(rows: DataFrame) -> DataFrame:
        return rows.join(flight, "flight_id", "left").where(F.coalesce("_affected", F.lit(True))).drop("_affected")

    part_src = _part_of(src, flights=src.flights.where(in_months), customer_reviews=of_months(src.customer_reviews))
    part_src.memo["current_bookings"] = of_months(current)
    part_src.memo["purchase_lines"] = purchase_lines(src).join(part_src.memo["current_bookings"], "booking_id", "left_semi")
    for name, model in BY_FLIGHT_MONTH:
        src.memo[name] = replace(name, model(part_src), months)
        part_src.memo[name] = rewritten(name)

    # Failures: those of affected months and of bookings that changed or bought something, and what the new rows add.
    checked = touched | _labels(new.ancillary_purchases.select(bucket_part("booking_id")))
    in_checked = bucket_part("booking_id").isin(sorted(checked))
    booked = _part_of(src)
    booked.memo["current_bookings"] = current.where(in_checked)
    booked.memo["purchase_lines"] = purchase_lines(src).where(in_checked)
    before = [p for p in tables["check_failures"] if p.part == kept_checks.RAW_ROWS]
    failures = kept_checks.flight_failures(part_src).union(kept_checks.booking_failures(booked)).union(kept_checks.row_failures(src, new))
    if before:
        failures = failures.union(read_parts(spark, root, before).select(F.lit(kept_checks.RAW_ROWS), *kept_checks.ITEM, "failures"))
    failures = failures.groupBy("scope", *kept_checks.ITEM).agg(F.sum("failures").alias("failures"))
    src.memo["check_failures"] = replace("check_failures", failures, months | checked | {kept_checks.RAW_ROWS})
    src.memo["missing_keys"] = replace(
        "missing_keys", kept_checks.still_missing(src, new, read_parts(spark, root, tables["missing_keys"]))
    )

    # Customers.
    customers = moved.select("customer_id")
    for rows in [new.customers, new.loyalty_transactions, new.support_tickets]:
        customers = customers.union(rows.select("customer_id"))
    buckets = _labels(customers.select(bucket_part("customer_id")))
    in_buckets = bucket_part("customer_id").isin(sorted(buckets))
    part_src = _part_of(src, customers=src.customers.where(in_buckets), support_tickets=src.support_tickets.where(in_buckets))
    part_src.memo["current_bookings"] = current.where(in_buckets)
    part_src.memo["loyalty_rows"] = loyalty_rows(src).where(in_buckets)
    src.memo["dim_customer"] = replace("dim_customer", dims.dim_customer(part_src), buckets)
    moved.unpersist()
    part_src.memo["dim_customer"] = rewritten("dim_customer")
    for name, model in [("cohort_values", rules.cohort_values), ("cohort_bands", rules.cohort_bands)]:
        src.memo[name] = replace(name, model(part_src), buckets)
        part_src.memo[name] = rewritten(name)

    # Small tables and whole-cohort rules.
    src.memo["current_bookings"] = current
    for name, model in WAREHOUSE_TABLES:
        if name in FIXED_TABLES:
            parts.extend(tables[name])
        elif name not in PARTS:
            src.memo[name] = replace(name, model(src))
    return parts


def _part_of(src: Sources, **tables: DataFrame) -> Sources:
    """The same sources with some tables cut down to the affected rows."""
    return Sources.from_frames(src.spark, {name: src.table(name) for name in SOURCE_SCHEMAS} | tables)
