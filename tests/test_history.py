"""Month-end history of the rule cohorts."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from skyledger.plans.core import current_bookings, loyalty_rows
from skyledger.plans.history import known_on, members_on, month_ends, rule_membership_history
from skyledger.sources.catalog import Sources
from skyledger.sources.schemas import SOURCE_SCHEMAS


def test_month_ends():
    assert month_ends(dt.date(2025, 11, 30), dt.date(2026, 2, 1)) == [
        dt.date(2025, 11, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 31), dt.date(2026, 2, 28)
    ]


def test_members_are_written_side_by_side(spark, data_root, scratch):
    tables = {n: Sources(spark, f"{data_root}/sf0.001").table(n) for n in SOURCE_SCHEMAS}
    tables["flights"] = tables["flights"].where("flight_date >= '2026-06-01'")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        rule_membership_history(Sources.from_frames(spark, tables), f"{scratch}/parts")
    finally:
        spark.conf.set(merge, before)
    for folder in glob.glob(f"{scratch}/parts/snapshot=*/known=*"):
        members = spark.read.parquet(folder).select("member_id").distinct().count()
        assert members > 1 and len(glob.glob(f"{folder}/*.parquet")) > 1


def test_new_months_and_late_rows_reach_the_history(spark, data_root, scratch):
    tables = {n: Sources(spark, f"{data_root}/sf0.001").table(n) for n in SOURCE_SCHEMAS}
    tables["flights"] = tables["flights"].where("flight_date >= '2026-04-01'")
    src = Sources.from_frames(spark, tables)
    early = Sources.from_frames(spark, tables | {
        "flights": tables["flights"].where("flight_date < '2026-05-20'"),
        "bookings": tables["bookings"].where("updated_at < '2026-01-10' or updated_at >= '2026-02-10' or xxhash64(booking_id) % 2 = 0"),
    })
    rule_membership_history(early, f"{scratch}/grown").collect()
    got = sorted(map(tuple, rule_membership_history(src, f"{scratch}/grown").collect()), key=str)
    days = month_ends(*src.flights.agg(F.min("flight_date"), F.max("flight_date")).first())
    there = {d: {tuple(r) for r in members_on(src, d).collect()} for d in days}
    want = []
    for who in set().union(*there.values()):
        begin = None
        for day in [*days, None]:
            inside = day is not None and who in there[day]
            if inside and begin is None:
                begin = day
            elif begin and not inside:
                want.append((*who, begin, day))
                begin = None
    assert got == sorted(want, key=str) and got


def test_bookings_of_a_day_come_from_stored_versions(spark):
    # Made-up bookings: B1 changes twice, once at midnight; B2 is there twice; B3 has no time.
    moments = [
        ("B1", dt.datetime(2025, 6, 3, 10), 1.0), ("B1", dt.datetime(2025, 7, 1), 2.0), ("B1", dt.datetime(2025, 7, 9), 3.0),
        ("B2", dt.datetime(2025, 6, 30, 23), 4.0), ("B2", dt.datetime(2025, 6, 30, 23), 4.0), ("B3", None, 5.0),
    ]
    schema = SOURCE_SCHEMAS["bookings"]
    rows = [{"booking_id": b, "updated_at": t, "ticket_price_usd": p} for b, t, p in moments]
    bookings = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    tables = {n: spark.createDataFrame([], s) for n, s in SOURCE_SCHEMAS.items()} | {"bookings": bookings}
    src = Sources.from_frames(spark, tables)
    for day, prices in [(dt.date(2025, 5, 31), []), (dt.date(2025, 6, 30), [1.0, 4.0]), (dt.date(2025, 7, 31), [3.0, 4.0])]:
        then = known_on(src, day)
        assert sorted(r["ticket_price_usd"] for r in current_bookings(then).collect()) == prices
        assert set(current_bookings(then).columns) == set(schema.names) and not loyalty_rows(then).count()
    assert "booking_versions" in src.memo
