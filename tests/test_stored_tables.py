"""Tables read by their names while new versions arrive, and metrics answered from the daily store."""

import glob
import threading

import pytest
from pyspark.sql import functions as F

from skyledger.plans import metrics, reports
from skyledger.plans.build import WAREHOUSE_TABLES
from skyledger.sources.catalog import Sources
from skyledger.warehouse import publish_names, read_parts, superseded_parts, write_parts, write_table

NAMES = [name for name, _ in WAREHOUSE_TABLES]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def warehouse(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    return root, reports.warehouse_publish(spark, f"{data_root}/sf0.001", root).collect()


def test_every_table_has_its_name_and_profile(spark, data_root, warehouse):
    root, profile = warehouse
    stored = reports.stored_tables(spark, f"{data_root}/sf0.001", root)
    assert {r["table_name"] for r in profile} == set(NAMES)
    for name in NAMES:
        table = spark.table(name)
        own = sorted((r for r in profile if r["table_name"] == name), key=lambda r: r["position"])
        assert [(r["column_name"], r["data_type"]) for r in own] == table.dtypes
        assert {r["row_count"] for r in own} == {stored.memo[name].count()} == {table.count()}
    nulls = {r["column_name"]: r["null_count"] for r in profile if r["table_name"] == "fct_flights"}
    assert nulls["disruption_root_cause"] == spark.table("fct_flights").where("disruption_root_cause is null").count() > 0


def test_readers_see_whole_versions_while_others_are_written(spark, scratch):
    def version(n):
        return spark.range(50, numPartitions=5).select("id", F.lit(n).alias("version"))

    write_table(spark, version(0), "numbered", scratch)
    begun = spark.table("numbered")
    begun.count()
    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            seen.append({(r["version"], r["count"]) for r in spark.table("numbered").groupBy("version").count().collect()})

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 5):
        write_table(spark, version(n), "numbered", scratch)
    stop.set()
    reader.join()
    assert seen and all(len(s) == 1 and next(iter(s))[1] == 50 for s in seen)
    assert {r["version"] for r in spark.table("numbered").collect()} == {4}
    assert {r["version"] for r in begun.collect()} == {0}
    assert superseded_parts(spark, scratch, keep=2).count() == 3


def test_two_warehouses_do_not_mix(spark, scratch):
    write_table(spark, spark.range(3), "counted", f"{scratch}/a")
    write_table(spark, spark.range(5), "counted", f"{scratch}/b")
    assert spark.table("counted").count() == 5
    publish_names(spark, f"{scratch}/a")
    assert spark.table("counted").count() == 3


def test_metrics_from_the_daily_store_equal_those_of_the_facts(spark, data_root, warehouse):
    folder = f"{data_root}/sf0.001"
    store = reports.metrics_daily_store(spark, folder, warehouse[0])
    assert store.groupBy("fact", "metric_date", *metrics.DAILY_DIMENSIONS).count().where("count > 1").isEmpty()
    src, stored = Sources(spark, folder), metrics.answered_from(spark, spark.table("metrics_daily_store"))
    asked = [metrics.metrics_by_month, metrics.metrics_by_route, metrics.metrics_by_fare_class, metrics.metrics_by_sentiment,
             metrics.metrics_network, metrics.metrics_query]
    for ask in asked:
        got, want = rows(ask(stored)), rows(ask(src))
        assert len(got) == len(want)
        for a, b in zip(got, want, strict=True):
            assert a == pytest.approx(b), ask.__name__


def test_parts_are_written_where_their_rows_are(spark, scratch):
    numbers, label = spark.range(0, 1000, 1, 4), F.concat(F.lit("p"), F.col("id") % 3)
    for name, gather, files in [("gathered", True, 3), ("ungathered", False, 12)]:
        parts = write_parts(numbers, scratch, "b1", name, label, gather)
        assert [(p.part, p.row_count) for p in parts] == [("p0", 334), ("p1", 333), ("p2", 333)]
        assert len(glob.glob(f"{scratch}/tables/{name}/build=b1/part=*/*.parquet")) == files
        assert rows(read_parts(spark, scratch, parts)) == rows(numbers)


def test_reports_are_written_side_by_side(spark, data_root, warehouse):
    met = threading.Barrier(2, timeout=60)

    def first_report(src):
        met.wait()
        return spark.range(2)

    def second_report(src):
        met.wait()
        return spark.range(3)

    written = reports.store_reports(spark, f"{data_root}/sf0.001", [first_report, second_report], warehouse[0])
    assert rows(written) == [("first_report", 2), ("second_report", 3)]
