"""Full warehouse build.

A build writes the twelve warehouse tables as new parts and commits them
together (see ``skyledger.warehouse``), so readers switch from the previous
build to the new one all at once.  Each table is read back after it is written
and downstream models start from the stored table rather than recomputing its
plan.

The large tables are cut into parts by flight month or by a hash of their key,
so that a refresh (``skyledger.plans.refresh``) can replace the parts that new
source rows affect and keep the others.  For its use a build also stores the
current bookings, counts behind thresholds and quality checks, and the list of
source files it has read.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import dims, facts, kept_checks, pnl, quality, rules
from skyledger.plans.core import current_bookings
from skyledger.plans.parts import bucket_part, month_part
from skyledger.session import checkpoint_dir
from skyledger.sources.catalog import SourceFile, Sources, source_files, version_of
from skyledger.warehouse import Part, commit_build, new_build_id, read_parts, warehouse_root, write_parts

CORE_TABLES = [
    ("dim_route", dims.dim_route),
    ("dim_aircraft", dims.dim_aircraft),
    ("dim_date", dims.dim_date),
    ("dim_customer", dims.dim_customer),
    ("fct_flights", facts.fct_flights),
    ("fct_bookings", facts.fct_bookings),
    ("fct_reviews_sentiment", facts.fct_reviews_sentiment),
]
# These start from stored facts.
ROUTE_TABLES = [
    ("route_pnl_monthly", pnl.route_pnl_monthly),
    ("rule_underperforming_route", rules.rule_underperforming_route),
]
# These start from the counts below.
COUNTED_TABLES = [
    ("rule_atrisk_customer", rules.rule_atrisk_customer),
    ("rule_upsell_ready", rules.rule_upsell_ready),
    ("dq_report", kept_checks.kept_report),
]
WAREHOUSE_TABLES = CORE_TABLES + ROUTE_TABLES + COUNTED_TABLES
# Counts from which thresholds and the quality report follow, and which a refresh corrects for changed parts.
RAW_COUNTS = [("missing_keys", quality.missing_keys)]
STORED_COUNTS = [
    ("check_failures", kept_checks.check_failures),
    ("cohort_values", rules.cohort_values),
    ("cohort_bands", rules.cohort_bands),
]
# Tables of one step need none of each other.
STEPS = [RAW_COUNTS + CORE_TABLES, STORED_COUNTS + ROUTE_TABLES, COUNTED_TABLES]
Model = Callable[[Sources], DataFrame]

PARTS = {
    "current_bookings": (bucket_part, "booking_id"),
    "dim_customer": (bucket_part, "customer_id"),
    "cohort_values": (F.col, "bucket"),
    "cohort_bands": (F.col, "bucket"),
    "check_failures": (F.col, "scope"),
    "fct_flights": (month_part, "flight_date"),
    "fct_bookings": (month_part, "flight_date"),
    "fct_reviews_sentiment": (month_part, "flight_date"),
    "route_pnl_monthly": (month_part, "month_start"),
}
#: The tables with a row for each booking are by far the largest; another shuffle would cost more than the files it saves.
UNGATHERED = {"current_bookings", "fct_bookings"}


def part_label(name: str) -> Column | None:
    """What tells the parts of table ``name`` apart; None for a table in one part."""
    label, column = PARTS.get(name, (None, None))
    return label(column) if label else None


def build_tables(src: Sources, root: str, build_id: str, files: list[SourceFile] = (), folder: str = "") -> DataFrame:
    """Write and commit every warehouse table of ``src``, which holds the rows of ``files`` in ``folder``."""
    spark = src.spark
    work = f"{checkpoint_dir(spark).rstrip('/')}/skyledger-build-{build_id}"

    def stage(table: tuple[str, Model]) -> None:
        name, model = table
        model(src).write.parquet(f"{work}/{name}")
        src.memo[name] = spark.read.parquet(f"{work}/{name}")

    def store(table: tuple[str, Model]) -> list[Part]:
        name, model = table
        written = write_parts(model(src), root, build_id, name, part_label(name), name not in UNGATHERED)
        src.memo[name] = read_parts(spark, root, written)
        return written

    # Single tables leave much of a cluster idle, so those that can are written side by side.
    with ThreadPool(max(map(len, STEPS))) as pool:
        staging = pool.map_async(stage, [("booking_purchases", facts.booking_purchases)])
        parts = store(("current_bookings", current_bookings))
        staging.get()
        for tables in STEPS:
            parts += [part for written in pool.map(store, tables, chunksize=1) for part in written]
    commit_tables(spark, root, build_id, parts, files, folder)
    return table_counts(spark, parts)


def commit_tables(
    spark: SparkSession, root: str, build_id: str, parts: list[Part], files: list[SourceFile], folder: str
) -> None:
    """Commit the tables together with the list of source files whose rows they reflect."""
    listed = spark.createDataFrame(list(files), "source string, path string, length bigint, modified string")
    parts = parts + write_parts(listed, root, build_id, "source_files")
    commit_build(spark, root, build_id, parts, version_of(files), folder)


def table_counts(spark: SparkSession, parts: list[Part]) -> DataFrame:
    """(table_name, row_count) of the warehouse tables."""
    counts = {name: sum(p.row_count for p in parts if p.table_name == name) for name, _ in WAREHOUSE_TABLES}
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def warehouse_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the raw sources; returns (table_name, row_count)."""
    # The list of files is taken first and once, so that a file that arrives meanwhile waits for the next refresh.
    files = source_files(spark, source_dir)
    return build_tables(Sources.from_files(spark, files), warehouse_root(spark, root), new_build_id(), files, source_dir.rstrip("/"))
