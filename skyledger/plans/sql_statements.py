"""Independent SQL statements of what the main models return.

Each ``sql/<name>.sql`` file states one model in plain SQL over the raw
source tables and the models it names.  ``statement(name)`` inlines those
models as common table expressions, giving one self-contained query that a
second engine (DuckDB in the tests) can run over the same Parquet files to
check the Spark result row by row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Models each statement refers to by name (besides the raw sources).
DEPENDS: dict[str, list[str]] = {
    "current_bookings": [],
    "flight_cost_allocation": [],
    "dim_route": [],
    "fct_flights": ["current_bookings", "flight_cost_allocation"],
    "route_pnl_monthly": ["fct_flights", "dim_route"],
    "dim_customer": ["current_bookings"],
    "rule_atrisk_customer": ["dim_customer"],
    "rule_upsell_ready": ["dim_customer"],
    "rule_underperforming_route": ["fct_flights", "dim_route"],
    "fct_bookings": ["current_bookings"],
    "fct_reviews_sentiment": [],
    "dash_customer_summary": ["dim_customer"],
    "dash_route_summary": ["route_pnl_monthly"],
    "dash_review_trends": ["fct_reviews_sentiment", "dim_route"],
    "dash_ancillary_attach": ["fct_bookings"],
    "dash_ancillary_by_segment": ["fct_bookings", "dim_customer"],
    "kpi_no_show": ["current_bookings"],
    "ancillary_cross_sell": ["current_bookings"],
    "kpi_otp15": [],
    "kpi_disruption_loss": ["current_bookings"],
    "kpi_premium_share": ["current_bookings"],
    "complaint_topics": [],
    "dq_reconcile_ancillary": ["current_bookings"],
    "loyalty_miles": ["current_bookings"],
    "rule_atrisk_v1": ["dim_customer"],
    "rule_atrisk_v2": ["dim_customer"],
    "rule_upsell_v1": ["dim_customer"],
    "kpi_recency": ["dim_customer"],
    "dash_global_kpis": ["route_pnl_monthly"],
    "disruption_mix": ["fct_flights"],
    "flight_status_mix": ["fct_flights"],
    "kpi_tier_mix": [],
    "rating_histogram": [],
    "rating_by_status": ["fct_reviews_sentiment"],
    "kpi_avg_delay": [],
    "kpi_repeat_rate": ["dim_customer"],
    "kpi_revenue_per_customer": ["dim_customer"],
    "metrics_by_fare_class": ["fct_bookings"],
    "metrics_by_sentiment": ["fct_reviews_sentiment"],
    "tool_route_causes": ["fct_flights"],
    "kpi_negative_topic_share": ["fct_reviews_sentiment"],
    "dq_unique": ["current_bookings"],
    "dq_relationships": [],
    "metrics_by_route": ["fct_flights", "fct_bookings", "fct_reviews_sentiment"],
    "metrics_by_month": ["fct_flights", "fct_bookings", "fct_reviews_sentiment"],
    "kpi_item_attach": ["fct_bookings"],
    "kpi_ticket_rate": ["current_bookings"],
    "load_factor_scenario": ["fct_flights"],
    "kpi_loyalty_penetration": [],
    "route_review_samples": ["fct_reviews_sentiment"],
    "tool_route_explain": ["route_pnl_monthly"],
    "route_diagnosis": ["tool_route_explain"],
    "tool_route_satisfaction": ["fct_reviews_sentiment"],
    "tool_route_metrics": ["route_pnl_monthly"],
    "tool_review_stats": ["fct_reviews_sentiment", "dim_route"],
    "tool_at_risk": ["rule_atrisk_customer"],
    "tool_budget_signals": ["route_pnl_monthly", "rule_atrisk_customer", "rule_upsell_ready", "fct_bookings",
                            "rule_underperforming_route"],
    "customer_360": ["dim_customer", "rule_atrisk_customer", "rule_atrisk_v2", "rule_upsell_ready"],
    "dq_expression": ["fct_flights"],
    "dq_accepted_values": [],
    "dq_not_null": [],
    "dash_route_pnl": ["route_pnl_monthly"],
    "dash_channel_mix": ["fct_bookings"],
    "dash_negative_topics": ["fct_reviews_sentiment"],
    "topics_long": ["dash_negative_topics"],
    "kpi_segment_ltv": ["dash_customer_summary"],
    "kpi_customer_cards": ["dim_customer", "dash_customer_summary", "rule_atrisk_customer"],
    "attach_long": ["dash_ancillary_attach"],
    "ancillary_mix": ["dash_ancillary_attach"],
    "kpi_ancillary_cards": ["dash_ancillary_attach", "rule_upsell_ready"],
    "route_opportunity_matrix": ["dash_route_summary"],
    "routes_to_grow": ["dash_route_summary"],
    "worst_nps_routes": ["dash_review_trends"],
    "retention_roi": ["rule_atrisk_customer"],
    "dash_upsell_top20": ["rule_upsell_ready"],
    "ticket_resolution": [],
    "ancillary_item_revenue": ["current_bookings"],
    "normalize_dates": [],
    "export_csv": [],
    "staging_build": [],
    "bookings_current_merge": ["current_bookings"],
    "stream_route_day_revenue": ["current_bookings"],
    "stream_review_nps_daily": [],
    "stream_loyalty_balance": [],
    "dim_aircraft": [],
    "dim_date": [],
    "dq_report": ["dq_not_null", "dq_unique", "dq_accepted_values", "dq_relationships", "dq_expression",
                  "dq_reconcile_ancillary"],
    "warehouse_build": ["dim_route", "dim_aircraft", "dim_date", "dim_customer", "fct_flights", "fct_bookings",
                        "fct_reviews_sentiment", "route_pnl_monthly", "rule_underperforming_route",
                        "rule_atrisk_customer", "rule_upsell_ready", "dq_report"],
    "warehouse_incremental_refresh": ["dim_route", "dim_aircraft", "dim_date", "dim_customer", "fct_flights",
                                      "fct_bookings", "fct_reviews_sentiment", "route_pnl_monthly",
                                      "rule_underperforming_route", "rule_atrisk_customer", "rule_upsell_ready",
                                      "dq_report"],
    "review_search_index": ["fct_reviews_sentiment"],
    "review_search": ["fct_reviews_sentiment"],
    "time_spine": [],
    "metrics_query": ["fct_flights"],
    "allocation_signals": ["tool_budget_signals", "fct_bookings", "fct_reviews_sentiment"],
    "route_metrics_headline": ["tool_route_metrics"],
    "route_scorecard": ["dim_route", "metrics_by_route", "kpi_otp15", "kpi_no_show", "kpi_premium_share",
                        "kpi_disruption_loss"],
}


def body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def statement(name: str) -> str:
    """Self-contained SQL for ``name`` with its model dependencies as CTEs."""
    chain = _order(name, [])
    deps = chain[:-1]
    if not deps:
        return body(name)
    ctes = ",\n".join(f"{d} AS (\n{body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body(name)}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
