"""Parameterised reports and the warehouse build's all-or-nothing commit."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import fixtures
from skyledger.plans import build, dims, kpis
from skyledger.warehouse import latest_build, read_built, write_parts


@pytest.fixture(scope="module")
def src(spark):
    return fixtures.sources(spark)


def test_calendar_parameters(src):
    rows = dims.dim_date(src, dt.date(2025, 12, 28), dt.date(2026, 1, 4)).orderBy("date_day").collect()
    assert len(rows) == 8
    assert [r["iso_week"] for r in rows if str(r["date_day"]) == "2025-12-29"] == [1]
    assert rows[0]["day_of_week"] == 0 and rows[0]["year_month"] == "2025-12"


def test_recency_as_of(src):
    got = {r["customer_id"]: r["days_since_last_booking"] for r in kpis.kpi_recency(src, dt.date(2025, 7, 1)).collect()}
    assert got == {"C1": 29, "C3": 25}


def test_build_commits_all_or_nothing(spark, src, scratch):
    root = os.path.join(scratch, "wh")
    assert latest_build(spark, root) is None
    build.build_tables(src, root, "20250101T000000-first")
    # A build that was never committed stays invisible to readers.
    write_parts(spark.range(3), root, "20990101T000000-partial", "fct_flights")
    assert latest_build(spark, root) == "20250101T000000-first"
    assert read_built(spark, root, "fct_flights").count() == 7
    assert read_built(spark, root, "dq_report").filter(F.col("status") == "fail").count() > 0


def test_list_tables(spark, src, scratch):
    from skyledger.warehouse import list_tables

    root = os.path.join(scratch, "wh")
    build.build_tables(src, root, "20250102T000000-list")
    t = list_tables(spark, root).collect()
    assert {r["table_name"] for r in t} == {name for name, _ in build.WAREHOUSE_TABLES} | {"current_bookings", "source_files"}
    first = [r for r in t if r["table_name"] == "dim_route"][0]
    assert (first["ordinal"], first["column_name"], first["data_type"]) == (1, "route_id", "string")
