"""Declared-schema reads, staging, date normalisation and CSV round trips."""

import pytest
from pyspark.sql import functions as F

import fixtures
from skyledger.sources.catalog import SchemaMismatch, Sources, check_schemas, source_files
from skyledger.sources.export import export_csv, read_csv_export
from skyledger.sources.schemas import CUSTOMER_REVIEWS, SOURCE_SCHEMAS
from skyledger.sources.staging import normalize_dates, staging_build
from skyledger.warehouse import read_built


def test_one_differing_file_among_many_is_named(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/customers.parquet")
    rows.repartition(40).write.parquet(f"{scratch}/customers.parquet")
    rows.limit(3).drop("city").write.parquet(f"{scratch}/customers-late.parquet")
    for name in set(SOURCE_SCHEMAS) - {"customers"}:
        spark.createDataFrame([], SOURCE_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    files = source_files(spark, scratch)
    assert {f.source for f in files} == set(SOURCE_SCHEMAS)
    check_schemas(spark, [f for f in files if "-late" not in f.path])
    with pytest.raises(SchemaMismatch, match="customers-late"):
        check_schemas(spark, files)
    with pytest.raises(SchemaMismatch, match="customers-late"):
        staging_build(spark, scratch, f"{scratch}/wh")


def test_staging_counts_and_drops_repeats(spark, data_root, scratch):
    out = {r["source_table"]: r for r in staging_build(spark, f"{data_root}/odd", scratch).collect()}
    assert len(out) == 12
    raw = Sources(spark, f"{data_root}/odd")
    for name, r in out.items():
        assert r["rows_read"] == raw.table(name).count()
        assert r["rows_written"] == raw.table(name).distinct().count()
    staged = read_built(spark, scratch, "stg_customers")
    assert "first_name" not in staged.columns and "birth_date" not in staged.columns
    again = {r["source_table"]: r["rows_written"] for r in staging_build(spark, f"{data_root}/odd", scratch).collect()}
    assert again == {k: v["rows_written"] for k, v in out.items()}


def test_normalize_dates(spark):
    src = fixtures.sources(spark)
    rows = {r["customer_id"]: r for r in normalize_dates(src.customers).collect()}
    assert rows["C1"]["birth_date"] == "1980-01-02"
    assert rows["C2"]["birth_date"] == "1970-03-02"
    assert rows["C3"]["birth_date"] is None
    assert rows["C4"]["birth_date"] == "1990-05-06"
    assert rows["C1"]["signup_date"] == "2024-01-01"
    assert normalize_dates(src.customers).columns == src.customers.columns


def test_csv_round_trip_keeps_every_value(spark, data_root, scratch):
    odd = Sources(spark, f"{data_root}/odd").customer_reviews
    # Made-up rows with delimiters, quotes, line breaks, empty text and a backslash at the end.
    extra = spark.createDataFrame(
        [("Z1", "B", "C", "F", None, 2, 'a,"b"\n\tc\\', "fr", ""), ("Z2", None, "", "F", None, None, "", None, ";")],
        CUSTOMER_REVIEWS,
    )
    df = odd.unionByName(extra)
    export_csv(df, f"{scratch}/csv")
    back = read_csv_export(spark, f"{scratch}/csv", CUSTOMER_REVIEWS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert back.filter(F.col("review_text") == "").count() == df.filter(F.col("review_text") == "").count()


def test_csv_sources_read_back_with_declared_schemas(spark, data_root, scratch):
    from skyledger.plans import pnl
    from skyledger.sources.catalog import read_csv_source

    parquet = Sources(spark, f"{data_root}/sf0.001")
    for name in ["flights", "routes", "airports", "aircraft_fleet", "fuel_prices_monthly", "bookings", "disruption_log"]:
        export_csv(parquet.table(name), f"{scratch}/csv/{name}.csv")
    back = read_csv_source(spark, f"{scratch}/csv/bookings.csv", "bookings")
    assert back.schema == parquet.bookings.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, parquet.bookings.collect()), key=repr)
    frames = {n: read_csv_source(spark, f"{scratch}/csv/{n}.csv", n) for n in
              ["flights", "routes", "airports", "aircraft_fleet", "fuel_prices_monthly", "bookings", "disruption_log"]}
    from_csv = Sources.from_frames(spark, frames)
    a = pnl.route_pnl_monthly(from_csv).collect()
    b = pnl.route_pnl_monthly(parquet).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
