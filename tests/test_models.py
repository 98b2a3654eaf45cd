"""Star schema, costing, P&L and rules on the hand-made airline."""

import pytest

import fixtures
from skyledger.plans import costing, dims, facts, pnl, rules


@pytest.fixture(scope="module")
def src(spark):
    return fixtures.sources(spark)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_cost_lines_round_half_away_from_zero(src):
    c = by_key(costing.flight_cost_allocation(src), "flight_id")
    assert c["F1"]["fuel_cost_usd"] == 1600.0 and c["F1"]["crew_cost_usd"] == 500.0
    assert c["F1"]["airport_fees_usd"] == 450.0 and c["F1"]["nav_fees_usd"] == 75.0
    assert c["F1"]["handling_cost_usd"] == 250.0 and c["F1"]["total_operating_cost_usd"] == 2875.0
    # 0.15 × 670 km × 1 seat / 100 = 1.005 exactly: rounds up to 1.01.
    assert c["F6"]["nav_fees_usd"] == 1.01 and c["F6"]["handling_cost_usd"] == 2.5
    # Missing fuel month, unknown aircraft type and unknown route-type spelling give NULL parts.
    assert c["F4"]["fuel_cost_usd"] is None and c["F4"]["total_operating_cost_usd"] is None
    assert c["F5"]["crew_cost_usd"] is None and c["F5"]["airport_fees_usd"] is None
    assert c["F5"]["nav_fees_usd"] == 60.0


def test_flight_fact(src):
    rows = facts.fct_flights(src).collect()
    assert len(rows) == 7  # F3 appears once per disruption row
    f = {r["flight_id"]: r for r in rows}
    f1 = f["F1"]
    assert (f1["pax_count"], f1["pax_with_ancillary"], f1["total_revenue_usd"]) == (2, 1, 310.0)
    assert f1["margin_usd"] == 310.0 - 2875.0
    assert f1["ask"] == 50000 and f1["rpk"] == 1000 and f1["load_factor"] == pytest.approx(0.02)
    assert f["F2"]["is_delayed"] is False and f["F2"]["margin_pct"] is None and f["F2"]["load_factor"] == 0.0
    assert {r["disruption_root_cause"] for r in rows if r["flight_id"] == "F3"} == {"Weather", "Crew"}
    assert all(r["is_delayed"] for r in rows if r["flight_id"] == "F3")
    f4 = f["F4"]
    assert f4["is_cancelled"] and f4["total_revenue_usd"] == 300.0 and f4["margin_usd"] is None


def test_booking_fact(src):
    rows = facts.fct_bookings(src).collect()
    b = {r["booking_id"]: r for r in rows}
    assert len(rows) == 5
    assert b["B2"]["ticket_price_usd"] == 200.0 and b["B2"]["fare_class"] == "Business"
    assert b["B1"]["anc_lounge_usd"] == 10.0 and b["B1"]["anc_meal_usd"] == 5.0
    assert b["B1"]["anc_item_count"] == 2 and b["B1"]["bought_lounge"] and b["B1"]["has_any_ancillary"]
    assert b["B5"]["route_id"] is None and b["B5"]["is_on_time"] is None
    assert b["B3"]["total_booking_revenue_usd"] == 50.0


def test_review_fact(src):
    rows = facts.fct_reviews_sentiment(src).collect()
    assert len(rows) == 5  # V4 is on F3, which has two disruption rows
    r = {x["review_id"]: x for x in rows}
    assert r["V1"]["has_cabin_comfort"]  # '_' matches any one character
    assert r["V3"]["sentiment_bucket"] == "Passive" and not r["V3"]["is_passive"]
    assert r["V3"]["route_id"] is None and r["V3"]["is_cancelled"] is None
    assert not r["V4"]["has_value_for_money"]  # case-sensitive
    assert r["V2"]["is_detractor"] and r["V2"]["has_baggage"]


def test_customer_dimension(src):
    c = by_key(dims.dim_customer(src), "customer_id")
    assert set(c) == {"C1", "C2", "C3", "C4"}
    c1 = c["C1"]
    assert c1["total_bookings"] == 2 and c1["lifetime_revenue_usd"] == 310.0
    assert c1["bookings_business"] == 1 and c1["bookings_economy"] == 1
    assert c1["loyalty_txn_count"] == 3 and c1["earn_event_count"] == 1 and c1["miles_redeemed"] == 40
    assert c1["support_ticket_count"] == 2 and c1["high_severity_tickets"] == 1
    assert c1["earn_events_per_booking"] == 0.5 and c1["is_premium_loyalty"] and c1["is_high_value_segment"]
    c4 = c["C4"]
    assert c4["total_bookings"] == 0 and c4["earn_events_per_booking"] is None and c4["last_booking_date"] is None
    assert not c["C3"]["is_high_value_segment"]  # ' business' is not an exact match
    assert not c["C2"]["is_premium_loyalty"]


def test_route_pnl(src):
    p = {(r["route_id"], str(r["month_start"])): r for r in pnl.route_pnl_monthly(src).collect()}
    r1 = p[("R1", "2025-07-01")]
    assert r1["flights_count"] == 2 and r1["delayed_count"] == 0 and r1["on_time_count"] == 1
    assert r1["total_revenue_usd"] == 310.0 and r1["route_label"] == "AAA → BBB"
    assert p[("R2", "2025-08-01")]["total_operating_cost_usd"] is None
    assert p[("R3", "2025-07-01")]["destination_city"] is None
    assert not any(k[0] == "R4" for k in p)


def test_calendar(src):
    d = {str(r["date_day"]): r for r in dims.dim_date(src).collect()}
    assert len(d) == 32 and min(d) == "2025-07-01" and max(d) == "2025-08-01"
    row = d["2025-07-06"]
    assert row["day_of_week"] == 0 and row["day_type"] == "Weekend" and row["month_label"] == "Jul 2025"


def test_underperforming_route_rule(src):
    r = by_key(rules.rule_underperforming_route(src), "route_id")
    # R2 (International) carries most capacity and loses money; R3's 'regional' is not strategic.
    assert set(r) == {"R2"}
    assert r["R2"]["cond_meaningful_capacity"] and r["R2"]["is_strategic_underperforming_route"]
