"""Runnable jobs: each takes a Spark session and the folder holding the raw
source tables (``<name>.parquet``) and returns the job's result DataFrame.

Jobs that maintain a warehouse table write it (see ``skyledger.warehouse``)
and return the stored table.  Parameterised reports run here with their
default parameters; call the functions in ``skyledger.plans`` directly for
other parameter values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    build,
    costing,
    dashboard,
    dims,
    facts,
    forecast,
    history,
    insights,
    kpis,
    metrics,
    pnl,
    quality,
    refresh,
    reports,
    restatement,
    rules,
    search,
    tools,
    topics,
)
from skyledger.session import checkpoint_dir
from skyledger.sources import export, staging
from skyledger.sources.catalog import Sources
from skyledger.sources.schemas import SOURCE_SCHEMAS
from skyledger.streaming import feeds
from skyledger.warehouse import warehouse_root, write_table


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _stored(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    return write_table(spark, build(_src(spark, source_dir)), name)


def _with_customers(spark: SparkSession, source_dir: str) -> Sources:
    """Sources with a computed customer dimension, for rules that use it for their thresholds and their members."""
    src = _src(spark, source_dir)
    checkpoint_dir(spark)
    src.memo["dim_customer"] = dims.dim_customer(src).checkpoint()
    return src


# Star schema and P&L (written as warehouse tables).
def fct_flights(spark, source_dir):
    """Flight fact: revenue, passengers, cost lines, margin, capacity, unit ratios, flags."""
    return _stored(spark, source_dir, "fct_flights", facts.fct_flights)


def fct_bookings(spark, source_dir):
    """Booking fact: each current booking with item-family spend, purchase flags and flight context."""
    return _stored(spark, source_dir, "fct_bookings", facts.fct_bookings)


def fct_reviews_sentiment(spark, source_dir):
    """Review fact: sentiment bucket, topic flags and the reviewed flight's context."""
    return _stored(spark, source_dir, "fct_reviews_sentiment", facts.fct_reviews_sentiment)


def route_pnl_monthly(spark, source_dir):
    """One row per route and calendar month of flight_date over the flight fact."""
    return _stored(spark, source_dir, "route_pnl_monthly", pnl.route_pnl_monthly)


def dim_customer(spark, source_dir):
    """Customer dimension: booking value, fare mix, loyalty activity, support load, ratios."""
    return _stored(spark, source_dir, "dim_customer", dims.dim_customer)


def rule_underperforming_route(spark, source_dir):
    """Strategic (international or regional) routes over 5 % of network ASK that lose money."""
    return _stored(spark, source_dir, "rule_underperforming_route", rules.rule_underperforming_route)


def rule_atrisk_customer(spark, source_dir):
    """High-value, premium-tier customers with engagement below the cohort median and revenue above its p60."""
    return write_table(spark, rules.rule_atrisk_customer(_with_customers(spark, source_dir)), "rule_atrisk_customer")


def rule_upsell_ready(spark, source_dir):
    """Economy-dominant customers above the cohort's p60 revenue with attach rate below its p25."""
    return write_table(spark, rules.rule_upsell_ready(_with_customers(spark, source_dir)), "rule_upsell_ready")


def dq_report(spark, source_dir):
    """Every checked item with its failure count and pass/fail status (passing items included)."""
    return _stored(spark, source_dir, "dq_report", quality.dq_report)


def dim_route(spark, source_dir):
    """Routes with origin and destination airport attributes and an 'A → B' label."""
    return dims.dim_route(_src(spark, source_dir))


def dim_aircraft(spark, source_dir):
    """Aircraft types with a size class by total seats."""
    return dims.dim_aircraft(_src(spark, source_dir))


def dim_date(spark, source_dir):
    """Calendar dimension: one row per day of the flight date span."""
    return dims.dim_date(_src(spark, source_dir))


def time_spine(spark, source_dir):
    """Daily time spine over the flight date span, the day grain of the metric layer."""
    return dims.time_spine(_src(spark, source_dir))


def flight_cost_allocation(spark, source_dir):
    """One row per flight with its five cost lines and total, in USD."""
    return costing.flight_cost_allocation(_src(spark, source_dir))


# Rules.
def rule_atrisk_v1(spark, source_dir):
    """Silver/Gold members inactive over 120 days with revenue above the network p75."""
    return rules.rule_atrisk_v1(_with_customers(spark, source_dir))


def rule_atrisk_v2(spark, source_dir):
    """Silver/Gold members earning miles on under half their bookings, revenue above the p75."""
    return rules.rule_atrisk_v2(_with_customers(spark, source_dir))


def rule_upsell_v1(spark, source_dir):
    """Economy-only customers above the network p60 revenue attaching extras to under half their bookings."""
    return rules.rule_upsell_v1(_with_customers(spark, source_dir))


def rule_atrisk_approx(spark, source_dir):
    """The at-risk rule with sketch-based cohort quantiles (bounded memory at any cohort size)."""
    return rules.rule_atrisk_approx(_with_customers(spark, source_dir))


# Dashboard.
def dash_route_pnl(spark, source_dir):
    """Route-month P&L for display, best margin first."""
    return dashboard.dash_route_pnl(_src(spark, source_dir))


def dash_route_summary(spark, source_dir):
    """Per-route totals across months, unweighted means of monthly ratios, margin from sums."""
    return dashboard.dash_route_summary(_src(spark, source_dir))


def disruption_mix(spark, source_dir):
    """Disrupted flight rows and their share by root cause."""
    return dashboard.disruption_mix(_src(spark, source_dir))


def flight_status_mix(spark, source_dir):
    """Flight rows and their share by status."""
    return dashboard.flight_status_mix(_src(spark, source_dir))


def dash_customer_summary(spark, source_dir):
    """Customer counts and means by segment and loyalty tier (NULL its own group)."""
    return dashboard.dash_customer_summary(_src(spark, source_dir))


def dash_review_trends(spark, source_dir):
    """Per-route review volume, mean rating, promoter/detractor shares and NPS proxy."""
    return dashboard.dash_review_trends(_src(spark, source_dir))


def dash_negative_topics(spark, source_dir):
    """One row: detractor reviews mentioning each of nine complaint topics."""
    return dashboard.dash_negative_topics(_src(spark, source_dir))


def dash_ancillary_attach(spark, source_dir):
    """Attach rates, spend per booking and item totals by fare family (Flown or Confirmed)."""
    return dashboard.dash_ancillary_attach(_src(spark, source_dir))


def dash_ancillary_by_segment(spark, source_dir):
    """Ancillary spend per booking and upgrade attach by customer segment."""
    return dashboard.dash_ancillary_by_segment(_src(spark, source_dir))


def dash_upsell_top20(spark, source_dir):
    """The twenty upsell-ready customers with the highest lifetime revenue."""
    return dashboard.dash_upsell_top20(_with_customers(spark, source_dir))


def dash_channel_mix(spark, source_dir):
    """Bookings, mean ticket, ancillary spend per booking and revenue by sales channel."""
    return dashboard.dash_channel_mix(_src(spark, source_dir))


def dash_global_kpis(spark, source_dir):
    """Network headline figures over all route-months."""
    return dashboard.dash_global_kpis(_src(spark, source_dir))


def kpi_customer_cards(spark, source_dir):
    """Customer headline cards in one row."""
    return dashboard.kpi_customer_cards(_with_customers(spark, source_dir))


def kpi_segment_ltv(spark, source_dir):
    """Mean lifetime value per segment from the segment-by-tier groups, weighted by size."""
    return dashboard.kpi_segment_ltv(_src(spark, source_dir))


def topics_long(spark, source_dir):
    """Detractor topic counts as (topic, count) rows, largest first."""
    return dashboard.topics_long(_src(spark, source_dir))


def kpi_ancillary_cards(spark, source_dir):
    """Ancillary headline cards in one row."""
    return dashboard.kpi_ancillary_cards(_with_customers(spark, source_dir))


def attach_long(spark, source_dir):
    """Attach percentages by fare family and item, long form."""
    return dashboard.attach_long(_src(spark, source_dir))


def ancillary_mix(spark, source_dir):
    """Ancillary revenue per item family over all fare families (priority not shown)."""
    return dashboard.ancillary_mix(_src(spark, source_dir))


def route_opportunity_matrix(spark, source_dir):
    """Each route in a load-factor × margin quadrant."""
    return dashboard.route_opportunity_matrix(_src(spark, source_dir))


def routes_to_grow(spark, source_dir):
    """Profitable routes with spare capacity."""
    return dashboard.routes_to_grow(_src(spark, source_dir))


def worst_nps_routes(spark, source_dir):
    """The three routes with the lowest NPS proxy."""
    return dashboard.worst_nps_routes(_src(spark, source_dir))


def retention_roi(spark, source_dir):
    """Revenue at stake in the at-risk cohort and the value protected if 30 % are retained."""
    return dashboard.retention_roi(_with_customers(spark, source_dir))


# KPIs.
def kpi_tier_mix(spark, source_dir):
    """Customers per loyalty tier as stored (NULL = no programme) and their share."""
    return kpis.kpi_tier_mix(_src(spark, source_dir))


def kpi_recency(spark, source_dir):
    """Days since each customer's last booking, as of the last flight date."""
    return kpis.kpi_recency(_src(spark, source_dir))


def kpi_no_show(spark, source_dir):
    """No-show rate per route over current Flown and No Show bookings."""
    return kpis.kpi_no_show(_src(spark, source_dir))


def kpi_negative_topic_share(spark, source_dir):
    """Per route and topic, the share of detractor reviews mentioning the topic."""
    return kpis.kpi_negative_topic_share(_src(spark, source_dir))


def top3_negative_topics(spark, source_dir):
    """The three topics most mentioned in each route's detractor reviews."""
    return kpis.top3_negative_topics(_src(spark, source_dir))


def kpi_ticket_rate(spark, source_dir):
    """Support tickets per flown booking, by route and month of the flight."""
    return kpis.kpi_ticket_rate(_src(spark, source_dir))


def kpi_premium_share(spark, source_dir):
    """Share of current bookings in premium cabins per route."""
    return kpis.kpi_premium_share(_src(spark, source_dir))


def kpi_revenue_per_customer(spark, source_dir):
    """Revenue per booking customer by segment."""
    return kpis.kpi_revenue_per_customer(_src(spark, source_dir))


def load_factor_scenario(spark, source_dir):
    """Pro-forma route margin at target load factors: revenue scales with passengers, cost fixed."""
    return kpis.load_factor_scenario(_src(spark, source_dir))


def kpi_item_attach(spark, source_dir):
    """Attach rate of each ancillary item family by customer segment (all statuses)."""
    return kpis.kpi_item_attach(_src(spark, source_dir))


def kpi_otp15(spark, source_dir):
    """On-time performance by the 15-minute rule per route, each flight once."""
    return kpis.kpi_otp15(_src(spark, source_dir))


def kpi_avg_delay(spark, source_dir):
    """Mean delay of Delayed flights per route and month."""
    return kpis.kpi_avg_delay(_src(spark, source_dir))


def kpi_disruption_loss(spark, source_dir):
    """Cancelled flights × the route's mean revenue per operated flight."""
    return kpis.kpi_disruption_loss(_src(spark, source_dir))


def kpi_repeat_rate(spark, source_dir):
    """Share of customers with two or more revenue bookings, per segment and overall ('ALL')."""
    return kpis.kpi_repeat_rate(_src(spark, source_dir))


def kpi_loyalty_penetration(spark, source_dir):
    """Share of customers holding a tier with loyalty activity in the last 90 days."""
    return kpis.kpi_loyalty_penetration(_src(spark, source_dir))


def route_reach_approx(spark, source_dir):
    """Approximate distinct customers flying each route."""
    return kpis.route_reach_approx(_src(spark, source_dir))


# Metric layer.
def metrics_by_route(spark, source_dir):
    """All metrics per route (NULL route from unknown flights is its own row) plus RASK − CASK."""
    return metrics.metrics_by_route(_src(spark, source_dir))


def metrics_by_month(spark, source_dir):
    """All metrics per calendar month, each fact on its own date."""
    return metrics.metrics_by_month(_src(spark, source_dir))


def metrics_by_fare_class(spark, source_dir):
    """Booking metrics and their ratios per fare class."""
    return metrics.metrics_by_fare_class(_src(spark, source_dir))


def metrics_by_sentiment(spark, source_dir):
    """Review metrics per sentiment bucket."""
    return metrics.metrics_by_sentiment(_src(spark, source_dir))


def metrics_network(spark, source_dir):
    """All metrics for the whole network in one row."""
    return metrics.metrics_network(_src(spark, source_dir))


# Quality.
def dq_not_null(spark, source_dir):
    """Rows whose required column is NULL: table, column and the row's first column as text."""
    return quality.dq_not_null(_src(spark, source_dir))


def dq_unique(spark, source_dir):
    """Non-NULL values held by two or more rows of a column that must be unique."""
    return quality.dq_unique(_src(spark, source_dir))


def dq_accepted_values(spark, source_dir):
    """Rows whose enumerated column holds a value outside its allowed list."""
    return quality.dq_accepted_values(_src(spark, source_dir))


def dq_relationships(spark, source_dir):
    """Child rows whose non-NULL foreign key names no parent row."""
    return quality.dq_relationships(_src(spark, source_dir))


def dq_expression(spark, source_dir):
    """Rows breaking business invariants on flights, current bookings and purchase lines."""
    return quality.dq_expression(_src(spark, source_dir))


def dq_reconcile_ancillary(spark, source_dir):
    """Bookings whose ancillary revenue differs from the sum of their distinct purchase lines."""
    return quality.dq_reconcile_ancillary(_src(spark, source_dir))


# Reviews, loyalty and profiles.
def rating_by_status(spark, source_dir):
    """Mean rating by the reviewed flight's status (NULL status for unknown flights)."""
    return insights.rating_by_status(_src(spark, source_dir))


def rating_histogram(spark, source_dir):
    """Reviews per rating value (NULL rating its own row)."""
    return insights.rating_histogram(_src(spark, source_dir))


def complaint_topics(spark, source_dir):
    """Occurrences of each topic tag, exactly as written, in reviews rated 2 or lower."""
    return insights.complaint_topics(_src(spark, source_dir))


def loyalty_miles(spark, source_dir):
    """Expected miles per revenue booking of a programme member against the miles credited."""
    return insights.loyalty_miles(_src(spark, source_dir))


def eligible_items(spark, source_dir):
    """Catalogue items each current booking may buy, by its route's type."""
    return insights.eligible_items(_src(spark, source_dir))


def route_scorecard(spark, source_dir):
    """One scorecard row per route: margin, load factor, punctuality, NPS, no-shows, cabin mix, cancellation loss."""
    return insights.route_scorecard(_src(spark, source_dir))


def customer_360(spark, source_dir):
    """One profile row per customer: value, recency, open tickets, reviews and cohort membership."""
    return insights.customer_360(_with_customers(spark, source_dir))


def booking_lead_time(spark, source_dir):
    """Booking curve per route and fare class: how far ahead revenue bookings are made."""
    return insights.booking_lead_time(_src(spark, source_dir))


def ticket_resolution(spark, source_dir):
    """Support load and resolution time by severity and channel."""
    return insights.ticket_resolution(_src(spark, source_dir))


def ancillary_item_revenue(spark, source_dir):
    """Revenue, volume and buyers per catalogue item from distinct purchase lines of known bookings."""
    return insights.ancillary_item_revenue(_src(spark, source_dir))


# Tool reports (default parameters).
def tool_route_metrics(spark, source_dir):
    """Route roll-up of the monthly P&L, best margin first (no filters)."""
    return tools.tool_route_metrics(_src(spark, source_dir))


def route_metrics_headline(spark, source_dir):
    """One headline row over the route roll-up: routes, profitable routes, best and worst route by margin."""
    return tools.route_metrics_headline(_src(spark, source_dir))


def tool_at_risk(spark, source_dir):
    """At-risk customers with an engagement signal, largest lifetime revenue first."""
    return tools.tool_at_risk(_with_customers(spark, source_dir))


def tool_review_stats(spark, source_dir):
    """Filtered review statistics per route plus one '(network)' row over all passing rows."""
    return tools.tool_review_stats(_src(spark, source_dir))


def tool_review_rows(spark, source_dir):
    """Filtered reviews, worst rating first then newest; at most 50 rows."""
    return tools.tool_review_rows(_src(spark, source_dir))


def tool_budget_signals(spark, source_dir):
    """One row of budget-allocation signals from the P&L, cohorts, ancillaries and rule tables."""
    return tools.tool_budget_signals(_with_customers(spark, source_dir))


def tool_route_explain(spark, source_dir):
    """Full-period P&L per route, with fuel and airport costs and the unit spread."""
    return tools.tool_route_explain(_src(spark, source_dir))


def tool_route_causes(spark, source_dir):
    """The three most frequent disruption root causes on each route."""
    return tools.tool_route_causes(_src(spark, source_dir))


def tool_route_satisfaction(spark, source_dir):
    """Per-route review satisfaction with three complaint counts."""
    return tools.tool_route_satisfaction(_src(spark, source_dir))


def route_diagnosis(spark, source_dir):
    """Healthy / narrow / loss diagnosis per route with seat-fill, demand and unit-cost notes."""
    return tools.route_diagnosis(_src(spark, source_dir))


def reviews_for_index(spark, source_dir):
    """Reviews with non-empty text, their route, sentiment and short topic words."""
    return tools.reviews_for_index(_src(spark, source_dir))


def reviews_by_bucket(spark, source_dir):
    """The ten newest reviews with route label, sentiment bucket and short topic words (no filters)."""
    return tools.reviews_by_bucket(_src(spark, source_dir))


def route_review_samples(spark, source_dir):
    """Per route, the ten best promoter and ten worst detractor reviews."""
    return tools.route_review_samples(_src(spark, source_dir))


# Text search.
def _search_root(spark):
    return f"{warehouse_root(spark)}/review_search"


def review_search_index(spark, source_dir):
    """Build the review TF-IDF index; writes the vocabulary and the document vectors as tables."""
    return search.store_index(spark, source_dir, _search_root(spark)).vectors


def review_search(spark, source_dir, query: str = "delayed flight lost baggage", top_k: int = 8):
    """Rank reviews by TF-IDF cosine similarity to a free-text query (default query shown), in the stored index."""
    index = search.stored_index(spark, source_dir, _search_root(spark))
    return search.review_search(_src(spark, source_dir), query, top_k=top_k, index=index)


# Sources, exports and warehouse maintenance.
def staging_build(spark, source_dir):
    """Stage all twelve sources; one row per source with rows read and rows written."""
    return staging.staging_build(spark, source_dir)


def normalize_dates(spark, source_dir):
    """Customers with every date column rewritten as ISO yyyy-MM-dd text."""
    return staging.normalize_dates(_src(spark, source_dir).customers)


def export_csv(spark, source_dir):
    """Export the review table as header CSV files and return the rows read back from them."""
    path = f"{warehouse_root(spark)}/exports/customer_reviews/{feeds.source_key(source_dir)}"
    export.export_csv(_src(spark, source_dir).customer_reviews, path)
    return export.read_csv_export(spark, path, SOURCE_SCHEMAS["customer_reviews"])


def warehouse_build(spark, source_dir):
    """Rebuild the whole warehouse from the raw sources; returns (table_name, row_count)."""
    return build.warehouse_build(spark, source_dir)


def warehouse_incremental_refresh(spark, source_dir):
    """Apply newly arrived source rows, recomputing only affected flight months and customers."""
    return refresh.warehouse_incremental_refresh(spark, source_dir)


# Streams (available-now runs that resume from their checkpoints).
def bookings_current_merge(spark, source_dir):
    """Upsert the booking change feed into the stored current-state table (latest updated_at wins)."""
    return feeds.bookings_current_merge(spark, source_dir)


def stream_route_day_revenue(spark, source_dir):
    """Passengers and revenue per route and flight day, maintained from the booking stream."""
    return feeds.stream_route_day_revenue(spark, source_dir)


def stream_review_nps_daily(spark, source_dir):
    """Daily review counts and NPS proxy per route, a streaming aggregation over the review feed."""
    return feeds.stream_review_nps_daily(spark, source_dir)


def stream_loyalty_balance(spark, source_dir):
    """Miles balance per customer from the loyalty feed; each transaction id counts once."""
    return feeds.stream_loyalty_balance(spark, source_dir)


def route_cause_shares(spark, source_dir):
    """How each route's disruptions divide among root causes."""
    return tools.route_cause_shares(_src(spark, source_dir))


def dash_at_risk(spark, source_dir):
    """Every at-risk customer for display."""
    return dashboard.dash_at_risk(_with_customers(spark, source_dir))


def dash_underperforming(spark, source_dir):
    """Strategic loss-making routes for display."""
    return dashboard.dash_underperforming(_src(spark, source_dir))


def disruption_recovery_mix(spark, source_dir):
    """Recovery actions per root cause and the ratings that follow them."""
    return insights.disruption_recovery_mix(_src(spark, source_dir))


def fuel_price_sensitivity(spark, source_dir):
    """Route margin with fuel prices 10 % up."""
    return insights.fuel_price_sensitivity(_src(spark, source_dir))


def metrics_query(spark, source_dir):
    """Flight metrics per route, aircraft type and quarter."""
    return metrics.metrics_query(_src(spark, source_dir))


def allocation_signals(spark, source_dir):
    """One row of signals for splitting a budget between routes, retention and upsell."""
    return tools.allocation_signals(_with_customers(spark, source_dir))


def dashboard_reports_build(spark, source_dir):
    """Write all dashboard reports from a stored warehouse build; returns (report_name, row_count)."""
    return reports.dashboard_reports_build(spark, source_dir)


def tool_reports_build(spark, source_dir):
    """Write the reports for questions about routes, customers and reviews from a stored warehouse build."""
    return reports.tool_reports_build(spark, source_dir)


def metrics_daily_store(spark, source_dir):
    """Daily measures from which every metric is answered without reading the facts."""
    return reports.metrics_daily_store(spark, source_dir)


def warehouse_publish(spark, source_dir):
    """Make the warehouse tables readable by their names and profile every column."""
    return reports.warehouse_publish(spark, source_dir)


def route_demand_forecast(spark, source_dir):
    """Forecast and actual passengers per route for each of the last four weeks."""
    return forecast.route_demand_forecast(_src(spark, source_dir))


def review_topic_tags(spark, source_dir):
    """Topics of untagged reviews, learned from the tagged ones."""
    return topics.review_topic_tags(_src(spark, source_dir))


def rule_membership_history(spark, source_dir):
    """When each route or customer entered and left the rule cohorts, by month-end."""
    table = f"{warehouse_root(spark)}/rule_members/{feeds.source_key(source_dir)}"
    return history.rule_membership_history(_src(spark, source_dir), table)


def revenue_restatement(spark, source_dir):
    """Revenue of each route-month at its end and every later month-end, from the stored booking versions."""
    src = _src(spark, source_dir)
    return restatement.revenue_restatement(src, write_table(spark, restatement.booking_versions(src), "booking_versions"))


def loyalty_tier_review(spark, source_dir):
    """Each member's tier against the one earned by the last twelve months of miles."""
    return insights.loyalty_tier_review(_src(spark, source_dir))


def ancillary_cross_sell(spark, source_dir):
    """Which extras are bought together more often than their attach rates suggest."""
    return insights.ancillary_cross_sell(_src(spark, source_dir))
