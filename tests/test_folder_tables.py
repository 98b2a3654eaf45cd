"""Tables stored as folders of part files give the same results as single files."""

import os

import pytest

from skyledger.operators.merge import table_exists
from skyledger.plans.refresh import warehouse_incremental_refresh
from skyledger.streaming import feeds


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    single, target = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("parts"))
    for name in sorted(os.listdir(single)):
        spark.read.parquet(f"{single}/{name}").repartition(3).write.parquet(f"{target}/{name}")
    return single, target


@pytest.mark.parametrize(
    "job", [feeds.bookings_current_merge, feeds.stream_route_day_revenue, feeds.stream_review_nps_daily, feeds.stream_loyalty_balance]
)
def test_streams_read_part_files(spark, folders, scratch, job):
    one, parts = (sorted(map(str, job(spark, f, f"{scratch}/{i}").collect())) for i, f in enumerate(folders))
    assert one == parts and one


def test_refresh_reads_part_files(spark, folders, scratch):
    one, parts = (sorted(map(tuple, warehouse_incremental_refresh(spark, f, f"{scratch}/{i}").collect())) for i, f in enumerate(folders))
    assert one == parts and dict(one)["fct_bookings"] > 0


def test_only_a_missing_path_counts_as_absent(spark, scratch):
    assert not table_exists(spark, f"{scratch}/none")
    with pytest.raises(Exception, match="nowhere"):
        table_exists(spark, "nowhere://x/y")
