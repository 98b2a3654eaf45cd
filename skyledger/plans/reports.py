"""Reports served from the stored warehouse, and the names under which readers find its tables.

Readers open stored tables instead of recomputing them from the raw feeds.  All
reports of a run come from one and the same build.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import dashboard, metrics, tools
from skyledger.plans.build import WAREHOUSE_TABLES
from skyledger.plans.refresh import warehouse_incremental_refresh
from skyledger.sources.catalog import Sources, source_version
from skyledger.warehouse import (
    Part,
    build_parts,
    commit_build,
    latest_build,
    list_tables,
    new_build_id,
    publish_names,
    read_parts,
    warehouse_root,
    write_parts,
    write_table,
)

Report = Callable[..., DataFrame]
REPORTS_AT_ONCE = 8

DASHBOARD_REPORTS: list[Report] = [
    dashboard.dash_route_pnl,
    dashboard.dash_route_summary,
    dashboard.disruption_mix,
    dashboard.flight_status_mix,
    dashboard.dash_customer_summary,
    dashboard.dash_at_risk,
    dashboard.dash_review_trends,
    dashboard.dash_negative_topics,
    dashboard.dash_ancillary_attach,
    dashboard.dash_ancillary_by_segment,
    dashboard.dash_upsell_top20,
    dashboard.dash_channel_mix,
    dashboard.dash_underperforming,
    dashboard.dash_global_kpis,
]
TOOL_REPORTS: list[Report] = [
    tools.tool_route_metrics,
    tools.tool_at_risk,
    tools.tool_review_stats,
    tools.tool_review_rows,
    tools.tool_budget_signals,
    tools.tool_route_explain,
    tools.tool_route_causes,
    tools.tool_route_satisfaction,
    tools.route_diagnosis,
    tools.reviews_for_index,
    tools.route_review_samples,
    tools.route_cause_shares,
    tools.allocation_signals,
]


def built_tables(spark: SparkSession, root: str, build_id: str) -> Sources:
    """The tables of a build in the form that reports take; it holds no raw sources, so none can be read."""
    parts = build_parts(spark, root, build_id)
    stored = Sources.from_frames(spark, {})
    stored.memo.update({name: read_parts(spark, root, parts[name]) for name in [*dict(WAREHOUSE_TABLES), "cohort_values", "cohort_bands"]})
    return stored


def present_build(spark: SparkSession, source_dir: str, root: str) -> str:
    """The newest build over ``source_dir``, brought up to date with its files or made first where there is none."""
    warehouse_incremental_refresh(spark, source_dir, root)
    return latest_build(spark, root, folder=source_dir.rstrip("/"))


def stored_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> Sources:
    """Stored tables over ``source_dir``, from which any report answers with any of its parameters."""
    root = warehouse_root(spark, root)
    return built_tables(spark, root, present_build(spark, source_dir, root))


def store_reports(spark: SparkSession, source_dir: str, reports: list[Report], root: str | None = None) -> DataFrame:
    """Write reports with their default parameters as tables of their names; returns (report_name, row_count).

    All are committed together; a further run replaces them and adds no rows.
    """
    root, build_id = warehouse_root(spark, root), new_build_id()
    stored = stored_tables(spark, source_dir, root)

    def store(report: Report) -> list[Part]:
        return write_parts(report(stored), root, build_id, report.__name__)

    # Most reports are small and leave a cluster idle, so several are written side by side.
    with ThreadPool(REPORTS_AT_ONCE) as pool:
        parts = [part for written in pool.map(store, reports, chunksize=1) for part in written]
    commit_build(spark, root, build_id, parts)
    publish_names(spark, root, [report.__name__ for report in reports])
    return spark.createDataFrame([(p.table_name, p.row_count) for p in parts], "report_name string, row_count bigint")


def dashboard_reports_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return store_reports(spark, source_dir, DASHBOARD_REPORTS, root)


def tool_reports_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return store_reports(spark, source_dir, TOOL_REPORTS, root)


def metrics_daily_store(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bring the daily store of additive measures up to date with the sources; ``metrics.answered_from`` uses it."""
    return write_table(spark, metrics.daily_measures(stored_tables(spark, source_dir, root)), metrics.DAILY_STORE, root)


def warehouse_publish(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Give the twelve tables over ``source_dir`` their names, all at once, and profile their columns.

    Returns one row for each table and column, read back by name: table_name,
    position, column_name, data_type, row_count and null_count.
    """
    root = warehouse_root(spark, root)
    build_id = present_build(spark, source_dir, root)
    names = [name for name, _ in WAREHOUSE_TABLES]
    if any(latest_build(spark, root, name=name) != build_id for name in names):
        # A table was written alone or from other sources since: the build becomes the newest version again.
        tables = build_parts(spark, root, build_id)
        version, folder = source_version(spark, source_dir), source_dir.rstrip("/")
        build_id = new_build_id()
        commit_build(spark, root, build_id, [p for parts in tables.values() for p in parts], version, folder)
    publish_names(spark, root, names)
    return _profile(spark, list_tables(spark, root, build_id).where(F.col("table_name").isin(names)), names)


def _profile(spark: SparkSession, columns: DataFrame, names: list[str]) -> DataFrame:
    """Rows and NULLs of every column; one pass over each table, which Parquet's column layout keeps to one column at a time."""
    counts = []
    for name in names:
        table = spark.table(name)
        nulls = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count")) for c in table.columns]
        counts.append(
            table.agg(F.count("*").alias("row_count"), F.array(*nulls).alias("nulls"))
            .select(F.lit(name).alias("table_name"), "row_count", F.inline("nulls"))
        )
    return columns.join(reduce(DataFrame.union, counts), ["table_name", "column_name"]).select(
        "table_name", F.col("ordinal").alias("position"), "column_name", "data_type", "row_count", "null_count"
    )
