"""Metrics by any dimension, stored reports, demand forecast and topic tags."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.plans import dashboard, metrics, reports
from skyledger.plans.build import warehouse_build
from skyledger.plans.facts import TOPIC_TAGS
from skyledger.plans.forecast import route_demand_forecast
from skyledger.plans.topics import review_topic_tags
from skyledger.sources.catalog import Sources, source_version
from skyledger.warehouse import latest_build


@pytest.fixture(scope="module")
def src(spark, data_root):
    return Sources(spark, f"{data_root}/sf0.01")


def test_metrics_of_several_facts_add_up_to_the_network(src):
    names = ["flights_count", "bookings_count", "reviews_count", "nps_proxy"]
    got = metrics.metrics_query(src, names, ["route_id"], "month").collect()
    total = metrics.metrics_network(src).first()
    assert len({(r.route_id, r.period_start) for r in got}) == len(got)
    for name in names[:3]:
        assert sum(r[name] or 0 for r in got) == total[name]


def test_metrics_filter_by_dimension_and_date(src):
    day = dt.date(2026, 1, 1)
    got = metrics.metrics_query(src, ["bookings_count"], [], None, {"booking_channel": ["Web", None]}, start=day, end=day)
    want = metrics.fct_bookings(src).where((F.col("booking_date") == day) & F.expr("booking_channel = 'Web' or booking_channel is null"))
    assert got.first()[0] == want.count()


@pytest.mark.parametrize(
    "wrong",
    [
        {"metrics": ["reviews_count"], "dimensions": ["aircraft_type"]},
        {"metrics": ["flights_count"], "dimensions": [], "where": {"fare_class": ["Economy"]}},
        {"metrics": ["unheard_of"]},
        {"metrics": []},
        {"grain": "minute"},
    ],
)
def test_metrics_reject_what_a_fact_lacks(src, wrong):
    with pytest.raises(ValueError):
        metrics.metrics_query(src, **wrong)


def test_reports_come_from_the_stored_build_alone(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    warehouse_build(spark, folder, scratch)
    version = source_version(spark, folder)
    build = latest_build(spark, scratch, version)
    first = reports.dashboard_reports_build(spark, folder, scratch).collect()
    again = reports.dashboard_reports_build(spark, folder, scratch).collect()
    assert first == again and len(first) == 14
    assert latest_build(spark, scratch, version) == build
    assert latest_build(spark, scratch, "elsewhere") is None
    stored = reports.built_tables(spark, scratch, build)
    assert {r["report_name"]: r["row_count"] for r in first} == {r.__name__: r(stored).count() for r in reports.DASHBOARD_REPORTS}
    plan = dashboard.dash_route_summary(stored)
    assert folder not in " ".join(plan.inputFiles())
    raw = dashboard.dash_route_summary(Sources(spark, folder))
    assert sorted(map(str, plan.collect())) == sorted(map(str, raw.collect()))


def test_forecast_beats_mean_weekly_demand_and_ignores_the_future(spark, src):
    got = {(r.route_id, r.week_start): r for r in route_demand_forecast(src).collect()}
    routes, weeks = {k[0] for k in got}, sorted({k[1] for k in got})
    assert len(got) == len(routes) * 4
    cutoff = weeks[0]
    flights = src.flights.select("flight_id", "route_id", "flight_date")
    recent = src.bookings.groupBy("booking_id").agg(F.max_by(F.struct("flight_id", "booking_status"), "updated_at").alias("b"))
    recent = recent.select("b.*").where("booking_status in ('Flown', 'Confirmed')").join(flights, "flight_id")
    recent = recent.where(F.col("flight_date").between(cutoff - dt.timedelta(56), cutoff - dt.timedelta(1)))
    mean = {r.route_id: r["count"] / 8 for r in recent.groupBy("route_id").count().collect()}
    error = sum(abs(r.forecast_pax - r.actual_pax) for r in got.values())
    assert error < sum(abs(mean.get(r.route_id, 0) - r.actual_pax) for r in got.values())

    known = {n: src.table(n) for n in ["flights", "bookings"]}
    known["bookings"] = known["bookings"].where(F.col("updated_at") < F.lit(cutoff))
    known["flights"] = known["flights"].withColumn("flight_status", F.lit("Cancelled"))
    early = route_demand_forecast(Sources.from_frames(spark, known), cutoff).collect()
    assert {(r.route_id, r.week_start): pytest.approx(r.forecast_pax) for r in early} == {k: r.forecast_pax for k, r in got.items()}


def test_topics_of_held_out_reviews(src):
    tags = {r.review_id: set((r.topics or "").split(";")) & set(TOPIC_TAGS) for r in src.customer_reviews.collect()}
    held = [(tags[r.review_id], set(r.predicted_topics)) for r in review_topic_tags(src).collect() if r.part == "held_out"]
    right = sum(len(a & b) for a, b in held)
    assert 2 * right / sum(len(a) + len(b) for a, b in held) > 0.7


def test_topics_with_odd_texts(spark, src):
    reviews = src.customer_reviews.limit(0)
    # Made-up reviews.
    texts = [("a1", "The suitcase was lost", "baggage"), ("a2", " the  SUITCASE was lost ", None), ("a3", " \n", None), ("a4", "?!", ""), ("a5", "suitcase", "baggage;x")]
    made = spark.createDataFrame(texts, "review_id string, review_text string, topics string")
    found = review_topic_tags(Sources.from_frames(spark, {"customer_reviews": reviews.unionByName(made, allowMissingColumns=True)}))
    assert {r.review_id: (r.part, r.predicted_topics) for r in found.collect()} == {
        "a2": ("untagged", ["baggage"]), "a4": ("untagged", []), "a5": ("held_out", ["baggage"])
    }
