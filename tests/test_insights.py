"""Reports that combine marts, checked against pandas brute force on the smallest folder."""

import pandas as pd
import pytest

import fixtures
from skyledger.plans import dashboard, insights, kpis
from skyledger.sources.catalog import Sources


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return Sources(spark, folder), folder


def current(folder):
    b = pd.read_parquet(f"{folder}/bookings.parquet")
    return b.sort_values("updated_at").groupby("booking_id").tail(1)


def test_booking_lead_time(small):
    src, folder = small
    b = current(folder)
    b = b[b.booking_status.isin(["Flown", "Confirmed"])]
    f = pd.read_parquet(f"{folder}/flights.parquet")[["flight_id", "route_id", "flight_date"]]
    j = b.merge(f, on="flight_id")
    j["lead"] = (pd.to_datetime(j.flight_date) - pd.to_datetime(j.booking_date)).dt.days
    want = j.groupby(["route_id", "fare_class"]).agg(n=("lead", "size"), avg=("lead", "mean"))
    got = {(r["route_id"], r["fare_class"]): r for r in insights.booking_lead_time(src).collect()}
    assert set(got) == set(want.index)
    for k, row in want.iterrows():
        assert got[k]["bookings"] == row.n and got[k]["avg_lead_days"] == pytest.approx(row.avg)


def test_ticket_resolution(small):
    src, folder = small
    t = pd.read_parquet(f"{folder}/support_tickets.parquet")
    got = {(r["severity"], r["channel"]): r["tickets"] for r in insights.ticket_resolution(src).collect()}
    assert got == {k: len(g) for k, g in t.groupby(["severity", "channel"], dropna=False)}


def test_ancillary_item_revenue(small):
    src, folder = small
    lines = pd.read_parquet(f"{folder}/ancillary_purchases.parquet").drop_duplicates()
    lines = lines[lines.booking_id.isin(set(pd.read_parquet(f"{folder}/bookings.parquet").booking_id))]
    got = {r["item_id"]: r for r in insights.ancillary_item_revenue(src).collect()}
    for item, g in lines.groupby("item_id"):
        assert got[item]["lines"] == len(g)
        assert got[item]["revenue_usd"] == pytest.approx(round(g.total_price_usd.sum(), 2))
        assert got[item]["bookings"] == g.booking_id.nunique()


def test_loyalty_miles_and_catalogue(spark):
    src = fixtures.sources(spark)
    m = {r["booking_id"]: r for r in insights.loyalty_miles(src).collect()}
    # C1 is Gold: 100 × 1.5 = 150 expected, 100 credited once (the repeat is ignored).
    assert m["B1"]["expected_miles"] == 150 and m["B1"]["credited_miles"] == 100 and m["B1"]["gap"] == -50
    assert m["B2"]["credited_miles"] is None and m["B2"]["gap"] is None
    items = insights.eligible_items(src)
    by_booking = {}
    for r in items.collect():
        by_booking.setdefault(r["booking_id"], set()).add(r["item_id"])
    sold = {r["item_id"] for r in src.ancillary_purchases.collect()}
    assert by_booking and all(ids <= sold for ids in by_booking.values())
    catalogue = spark.createDataFrame(
        [("X1", "meal", "Soup", 5.0, "ALL"), ("X2", "lounge", "Lounge", 40.0, "International,Regional")],
        "item_id string, item_type string, item_name string, base_price_usd double, applies_to_route_type string",
    )
    offered = {(r["booking_id"], r["item_id"]) for r in insights.eligible_items(src, catalogue).collect()}
    assert {("B1", "X1"), ("B4", "X1"), ("B4", "X2")} <= offered and ("B1", "X2") not in offered


def test_route_reach_is_exact_for_small_routes(small):
    src, folder = small
    b = current(folder)
    b = b[b.booking_status.isin(["Flown", "Confirmed"])]
    f = pd.read_parquet(f"{folder}/flights.parquet")[["flight_id", "route_id"]]
    want = b.merge(f, on="flight_id").groupby("route_id").customer_id.nunique().to_dict()
    got = {r["route_id"]: r["distinct_customers"] for r in kpis.route_reach_approx(src).collect()}
    assert got == want


def test_customer_360_and_cards(small):
    src, folder = small
    c = insights.customer_360(src)
    assert c.count() == len(pd.read_parquet(f"{folder}/customers.parquet"))
    cards = dashboard.kpi_customer_cards(src).first()
    assert cards["n_at_risk"] == c.filter("is_atrisk").count()
    roi = dashboard.retention_roi(src).first()
    assert roi["protected_ltv_usd"] == pytest.approx(0.3 * roi["ltv_at_risk_usd"])
