"""Quality checks against pandas brute force, and metric-layer consistency."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import fixtures
from skyledger.plans import metrics, quality
from skyledger.plans.facts import fct_bookings, fct_flights, fct_reviews_sentiment
from skyledger.sources.catalog import Sources


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Sources(spark, f"{data_root}/odd"), f"{data_root}/odd"


def frame(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def test_not_null_and_relationships(odd):
    src, folder = odd
    got = quality.dq_not_null(src).groupBy("table_name", "column_name").count().collect()
    got = {(r[0], r[1]): r[2] for r in got}
    for (table, col), n in got.items():
        assert n == int(frame(folder, table)[col].isna().sum())
    rel = quality.dq_relationships(src).groupBy("table_name", "column_name").count().collect()
    rel = {(r[0], r[1]): r[2] for r in rel}
    b = frame(folder, "bookings")
    known = set(frame(folder, "flights").flight_id)
    assert rel.get(("bookings", "flight_id"), 0) == int((b.flight_id.notna() & ~b.flight_id.isin(known)).sum())


def test_unique(odd):
    src, folder = odd
    got = {(r["table_name"], r["column_name"], r["value"]): r["n_rows"] for r in quality.dq_unique(src).collect()}
    d = frame(folder, "disruption_log").flight_id.dropna().value_counts()
    want = {("disruption_log", "flight_id", k): int(v) for k, v in d.items() if v > 1}
    assert {k: v for k, v in got.items() if k[:2] == ("disruption_log", "flight_id")} == want
    assert not any(k[:2] == ("bookings", "booking_id") for k in got)


def test_report_lists_every_item_with_counts(odd):
    src, _ = odd
    report = quality.dq_report(src).collect()
    items = {(r["check_type"], r["table_name"], r["column_name"]): r for r in report}
    assert len(items) == len(report) == 13 + 13 + 9 + 9 + 5 + 1
    nn = quality.dq_not_null(src).filter(F.col("table_name") == "customer_reviews").filter(F.col("column_name") == "rating").count()
    assert items[("not_null", "customer_reviews", "rating")]["failures"] == nn
    rec = quality.dq_reconcile_ancillary(src).count()
    r = items[("reconcile", "bookings", "ancillary_revenue_usd")]
    assert r["failures"] == rec and r["status"] == ("pass" if rec == 0 else "fail")


def test_reconcile_on_fixture(spark):
    rows = {r["booking_id"]: r for r in quality.dq_reconcile_ancillary(fixtures.sources(spark)).collect()}
    assert rows["B1"]["diff_usd"] == -5.0 and rows["B7"]["booking_ancillary_usd"] is None
    assert set(rows) == {"B1", "B7"}


def test_metrics_network_matches_facts(odd):
    src, _ = odd
    m = metrics.metrics_network(src).first().asDict()
    f = fct_flights(src)
    assert m["flights_count"] == f.count()
    assert m["bookings_count"] == fct_bookings(src).count()
    assert m["reviews_count"] == fct_reviews_sentiment(src).count()
    assert m["nps_proxy"] == pytest.approx(m["promoter_share"] - m["detractor_share"])
    by_route = metrics.metrics_by_route(src)
    assert by_route.agg(F.sum("flights_count")).first()[0] == m["flights_count"]
    assert by_route.agg(F.sum("bookings_count")).first()[0] == m["bookings_count"]
    assert by_route.filter(F.col("route_id").isNull()).count() <= 1


def test_missing_keys_are_found_without_a_join(spark, odd):
    missing = quality.missing_keys(odd[0])
    assert "Join" not in missing._jdf.queryExecution().executedPlan().toString()
    parents = quality.parent_keys(odd[0]).distinct()
    expected = quality.counted_keys(odd[0]).join(parents, ["parent", "value"], "left_anti")
    assert expected.count() and sorted(missing.collect()) == sorted(expected.select(*missing.columns).collect())
