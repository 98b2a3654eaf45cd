"""A refreshed warehouse equals a full rebuild after every arrival of new rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.plans import build, quality, refresh, rules
from skyledger.sources.catalog import Sources, source_files
from skyledger.sources.schemas import SOURCE_SCHEMAS
from skyledger.warehouse import build_parts, latest_build, read_built


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def same_tables(spark, root, full_root):
    for name, _ in build.WAREHOUSE_TABLES:
        want = read_built(spark, full_root, name)
        assert rows(read_built(spark, root, name).select(*want.columns)) == rows(want), name


def same_as_without_counts(spark, root, folder):
    """Quality report and rules with thresholds, against those computed from the raw rows alone."""
    src = Sources.from_files(spark, source_files(spark, folder))
    for name, model in [
        ("dq_report", quality.dq_report), ("rule_atrisk_customer", rules.rule_atrisk_customer), ("rule_upsell_ready", rules.rule_upsell_ready),
    ]:
        want = model(src)
        assert rows(read_built(spark, root, name).select(*want.columns)) == rows(want), name


@pytest.fixture(scope="module")
def feed(spark, data_root, tmp_path_factory):
    """A folder with two thirds of all growing sources, the rest, and the warehouse over the first part."""
    folder, root = str(tmp_path_factory.mktemp("feed")), str(tmp_path_factory.mktemp("warehouse"))
    later = {}
    for name in SOURCE_SCHEMAS:
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name in refresh.GROWING:
            draw = F.pmod(F.xxhash64(*table.columns), F.lit(3))
            later[name], table = table.where(draw == 0), table.where(draw > 0)
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    build.warehouse_build(spark, folder, root)
    return folder, root, later


def test_refresh_equals_full_build_and_repeats_nothing(spark, feed, scratch):
    folder, root, later = feed
    for name, table in later.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}-late.parquet")
    refreshed = counts(refresh.warehouse_incremental_refresh(spark, folder, root))
    assert refreshed == counts(build.warehouse_build(spark, folder, scratch))
    same_tables(spark, root, scratch)
    same_as_without_counts(spark, root, folder)
    last = latest_build(spark, root)
    assert counts(refresh.warehouse_incremental_refresh(spark, folder, root)) == refreshed
    assert latest_build(spark, root) == last


def test_month_that_loses_its_last_booking(spark, scratch):
    """Two flights in different months; the only booking moves from one to the other.  All rows are made up."""
    folder, root = f"{scratch}/feed", f"{scratch}/wh"
    made = {
        "flights": [{"flight_id": f"F{m}", "route_id": "R", "flight_date": dt.date(2024, m, 5), "flight_status": "On Time"} for m in (1, 2, 3)],
        "bookings": [
            {"booking_id": f"B{m}", "customer_id": "C", "flight_id": f"F{m}", "booking_status": "Flown", "ticket_price_usd": 10.0,
             "ancillary_revenue_usd": 0.0, "updated_at": dt.datetime(2024, 1, 1)} for m in (1, 3)
        ],
    }

    def frame(name, values):
        schema = SOURCE_SCHEMAS[name]
        return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)

    for name in SOURCE_SCHEMAS:
        frame(name, made.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    build.warehouse_build(spark, folder, root)
    untouched = {p for p in build_parts(spark, root, latest_build(spark, root))["fct_bookings"] if p.part == "m2024-03"}
    moved = {**made["bookings"][0], "flight_id": "F2", "updated_at": dt.datetime(2024, 1, 2)}
    frame("bookings", [moved]).write.parquet(f"{folder}/bookings-late.parquet")
    refresh.warehouse_incremental_refresh(spark, folder, root)
    build.warehouse_build(spark, folder, f"{scratch}/full")
    same_tables(spark, root, f"{scratch}/full")
    same_as_without_counts(spark, root, folder)
    parts = set(build_parts(spark, root, latest_build(spark, root))["fct_bookings"])
    assert untouched and untouched <= parts and {p.part for p in parts} == {"m2024-02", "m2024-03"}
