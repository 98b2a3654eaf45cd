"""Dashboard data: display-ready roll-ups of the marts.

Display rounding is half away from zero at the stated digits; percentages
are 100 × the fraction.  Means of money are taken from exact cent sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numeric import (
    cents,
    count_if,
    money_avg,
    money_sum,
    pct,
    ratio,
    ratio_nonzero,
    round_half_up,
)
from skyledger.operators.quantiles import attach
from skyledger.plans.core import REVENUE_STATUSES
from skyledger.plans.dims import dim_customer, dim_route
from skyledger.plans.facts import fct_bookings, fct_flights, fct_reviews_sentiment
from skyledger.plans.pnl import route_pnl_monthly
from skyledger.plans.rules import rule_atrisk_customer, rule_underperforming_route, rule_upsell_ready
from skyledger.sources.catalog import Sources

# Detractor topics shown on the dashboard (entertainment is not reported).
DASHBOARD_TOPICS = [
    "punctuality", "cabin_comfort", "food_beverage", "staff_service", "baggage",
    "communication", "value_for_money", "cleanliness", "boarding",
]


def dash_route_pnl(src: Sources) -> DataFrame:
    """Route-month P&L for display, best margin first."""
    p = route_pnl_monthly(src)
    return p.select(
        "route_id", "route_label", "route_type", "origin_city", "destination_city", "distance_km",
        "year_month", "flights_count", "cancelled_count", "delayed_count", "on_time_count",
        "pax_count",
        pct(F.col("load_factor")).alias("load_factor_pct"),
        pct(F.col("on_time_performance")).alias("otp_pct"),
        pct(F.col("cancellation_rate")).alias("cancellation_pct"),
        round_half_up(F.col("total_revenue_usd")).alias("revenue_usd"),
        round_half_up(F.col("total_operating_cost_usd")).alias("cost_usd"),
        round_half_up(F.col("margin_usd")).alias("margin_usd"),
        pct(F.col("margin_pct")).alias("margin_pct"),
        round_half_up(F.col("rask"), 4).alias("rask"),
        round_half_up(F.col("cask"), 4).alias("cask"),
        round_half_up(F.col("yield_usd_per_rpk"), 4).alias("yield_usd_per_rpk"),
    ).orderBy(F.col("margin_pct").desc_nulls_last(), "route_id", "year_month")


ROUTE_LABELS = ["route_id", "route_label", "route_type", "origin_city", "destination_city"]


def dash_route_summary(src: Sources) -> DataFrame:
    """Per-route totals across months, unweighted means of monthly ratios, margin from sums."""

    def build(s: Sources) -> DataFrame:
        p = route_pnl_monthly(s)
        g = p.groupBy(*ROUTE_LABELS).agg(
            F.sum("flights_count").alias("flights"),
            F.sum("pax_count").alias("pax"),
            F.avg("load_factor").alias("lf"),
            F.avg("on_time_performance").alias("otp"),
            F.avg("cancellation_rate").alias("cr"),
            money_sum(F.col("total_revenue_usd")).alias("rev"),
            money_sum(F.col("total_operating_cost_usd")).alias("cost"),
            money_sum(F.col("margin_usd")).alias("margin"),
        )
        return g.select(
            *ROUTE_LABELS, "flights", "pax",
            pct(F.col("lf")).alias("avg_load_factor_pct"),
            pct(F.col("otp")).alias("avg_otp_pct"),
            pct(F.col("cr")).alias("avg_cancel_pct"),
            round_half_up(F.col("rev")).alias("total_revenue_usd"),
            round_half_up(F.col("cost")).alias("total_cost_usd"),
            round_half_up(F.col("margin")).alias("total_margin_usd"),
            pct(ratio_nonzero(F.col("margin"), F.col("rev"))).alias("margin_pct"),
        )

    return src.model("dash_route_summary", build)


def _share_of_total(counts: DataFrame, n_col: str) -> DataFrame:
    total = counts.agg(F.sum(n_col).alias("_total"))
    return attach(counts, total).withColumn("share_pct", pct(F.col(n_col) / F.col("_total"))).drop("_total")


def disruption_mix(src: Sources) -> DataFrame:
    """Disrupted flight rows and their share by root cause."""
    f = fct_flights(src).filter(F.col("disruption_root_cause").isNotNull())
    counts = f.groupBy(F.col("disruption_root_cause").alias("root_cause")).agg(
        F.count(F.lit(1)).alias("n_disruptions")
    )
    return _share_of_total(counts, "n_disruptions")


def flight_status_mix(src: Sources) -> DataFrame:
    """Flight rows and their share by status."""
    counts = fct_flights(src).groupBy("flight_status").agg(F.count(F.lit(1)).alias("n"))
    return _share_of_total(counts, "n")


def dash_customer_summary(src: Sources) -> DataFrame:
    """Customer counts and means by segment and loyalty tier (NULL its own group)."""

    def build(s: Sources) -> DataFrame:
        return dim_customer(s).groupBy("customer_segment", "loyalty_tier").agg(
            F.count(F.lit(1)).alias("n_customers"),
            round_half_up(money_avg(F.col("lifetime_revenue_usd"))).alias("avg_ltv"),
            round_half_up(F.avg("total_bookings"), 1).alias("avg_bookings"),
            round_half_up(F.avg("earn_events_per_booking"), 2).alias("avg_engagement"),
            count_if(F.col("has_loyalty_activity")).alias("n_loyalty_active"),
        )

    return src.model("dash_customer_summary", build)


def _review_shares(total: str = "reviews") -> list:
    return [
        F.count(F.lit(1)).alias(total),
        F.avg("rating").alias("_avg_rating"),
        count_if(F.col("is_promoter")).alias("_promoters"),
        count_if(F.col("is_detractor")).alias("_detractors"),
    ]


def dash_review_trends(src: Sources) -> DataFrame:
    """Per-route review volume, mean rating, promoter/detractor shares and NPS proxy."""

    def build(s: Sources) -> DataFrame:
        g = fct_reviews_sentiment(s).groupBy("route_id").agg(*_review_shares())
        routes = dim_route(s).select("route_id", "route_label", "route_type")
        g = g.join(routes, "route_id", "left")
        promo = F.col("_promoters") * 100.0 / F.col("reviews")
        detr = F.col("_detractors") * 100.0 / F.col("reviews")
        return g.select(
            "route_id",
            F.coalesce(F.col("route_label"), F.col("route_id")).alias("route_label"),
            F.coalesce(F.col("route_type"), F.lit("Unknown")).alias("route_type"),
            "reviews",
            round_half_up(F.col("_avg_rating"), 2).alias("avg_rating"),
            round_half_up(promo, 1).alias("pct_promoter"),
            round_half_up(detr, 1).alias("pct_detractor"),
            round_half_up(promo - detr, 1).alias("nps_proxy"),
        )

    return src.model("dash_review_trends", build)


def dash_negative_topics(src: Sources) -> DataFrame:
    """One row: detractor reviews mentioning each of nine complaint topics."""

    def build(s: Sources) -> DataFrame:
        r = fct_reviews_sentiment(s)
        return r.agg(
            *[count_if(F.col("is_detractor") & F.col(f"has_{t}")).alias(t) for t in DASHBOARD_TOPICS]
        )

    return src.model("dash_negative_topics", build)


def _revenue_fct_bookings(s: Sources) -> DataFrame:
    return fct_bookings(s).filter(F.col("booking_status").isin(REVENUE_STATUSES))


ATTACH_ITEMS = [("lounge", "bought_lounge"), ("upgrade", "bought_upgrade"), ("meal", "bought_meal"), ("seat", "bought_seat_selection")]


def dash_ancillary_attach(src: Sources) -> DataFrame:
    """Attach rates, spend per booking and item totals by fare family (Flown or Confirmed)."""

    def build(s: Sources) -> DataFrame:
        b = _revenue_fct_bookings(s)
        n = F.count(F.lit(1))
        g = b.groupBy("fare_family").agg(
            n.alias("bookings"),
            round_half_up(money_avg(F.col("ticket_price_usd"))).alias("avg_ticket_usd"),
            round_half_up(money_avg(F.col("ancillary_revenue_usd")), 2).alias("arpu_ancillary"),
            pct(count_if(F.col("has_any_ancillary")) / n).alias("attach_rate_pct"),
            *[pct(count_if(F.col(flag)) / n).alias(f"attach_{item}_pct") for item, flag in ATTACH_ITEMS],
            *[
                round_half_up(money_sum(F.col(f"anc_{t}_usd"))).alias(f"total_{t}_usd")
                for t in ["lounge", "upgrade", "meal", "seat", "baggage"]
            ],
        )
        return g

    return src.model("dash_ancillary_attach", build)


def dash_ancillary_by_segment(src: Sources) -> DataFrame:
    """Ancillary spend per booking and upgrade attach by customer segment.

    Bookings are first reduced to one row per customer (partial sums), so the
    join with the customer dimension carries one row per customer even for
    a customer that holds a large share of all bookings.
    """
    b = _revenue_fct_bookings(src)
    per_customer = b.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents(F.col("ancillary_revenue_usd"))).alias("anc"),
        F.sum(cents(F.col("anc_lounge_usd"))).alias("lounge"),
        F.sum(cents(F.col("anc_upgrade_usd"))).alias("upgrade"),
        F.sum(cents(F.col("anc_meal_usd"))).alias("meal"),
        count_if(F.col("bought_upgrade")).alias("upg"),
    )
    seg = dim_customer(src).select("customer_id", "customer_segment")
    g = per_customer.join(seg, "customer_id", "inner").groupBy("customer_segment").agg(
        F.sum("n").alias("bookings"),
        F.sum("anc").alias("anc"), F.sum("lounge").alias("lounge"),
        F.sum("upgrade").alias("upgrade"), F.sum("meal").alias("meal"), F.sum("upg").alias("upg"),
    )

    def per_booking(c: str):
        return round_half_up(F.col(c) / 100.0 / F.col("bookings"), 2)

    return g.select(
        "customer_segment", "bookings",
        per_booking("anc").alias("arpu_ancillary"),
        per_booking("lounge").alias("avg_lounge"),
        per_booking("upgrade").alias("avg_upgrade"),
        per_booking("meal").alias("avg_meal"),
        pct(F.col("upg") / F.col("bookings")).alias("upgrade_attach_pct"),
    )


def dash_upsell_top20(src: Sources, k: int = 20) -> DataFrame:
    """The ``k`` upsell-ready customers with the highest lifetime revenue."""
    u = rule_upsell_ready(src).select(
        "customer_id", "customer_segment", "loyalty_tier", "total_bookings",
        round_half_up(F.col("lifetime_revenue_usd")).alias("ltv_usd"),
        pct(F.col("personal_ancillary_attach_rate")).alias("attach_pct"),
        pct(F.col("p25_attach_economy")).alias("p25_threshold_pct"),
    )
    return u.orderBy(F.col("ltv_usd").desc(), F.col("customer_id").asc()).limit(k)


def dash_channel_mix(src: Sources) -> DataFrame:
    """Bookings, mean ticket, ancillary spend per booking and revenue by sales channel."""
    b = _revenue_fct_bookings(src)
    return b.groupBy("booking_channel").agg(
        F.count(F.lit(1)).alias("bookings"),
        round_half_up(money_avg(F.col("ticket_price_usd"))).alias("avg_ticket_usd"),
        round_half_up(money_avg(F.col("ancillary_revenue_usd")), 2).alias("arpu_ancillary"),
        round_half_up(
            F.sum(cents(F.col("ticket_price_usd")) + cents(F.col("ancillary_revenue_usd"))) / 100.0
        ).alias("total_revenue_usd"),
    )


def dash_global_kpis(src: Sources) -> DataFrame:
    """Network headline figures over all route-months."""
    p = route_pnl_monthly(src)
    g = p.agg(
        money_sum(F.col("total_revenue_usd")).alias("rev"),
        money_sum(F.col("total_operating_cost_usd")).alias("cost"),
        money_sum(F.col("margin_usd")).alias("margin"),
        F.avg("load_factor").alias("lf"),
        F.avg("on_time_performance").alias("otp"),
        F.sum("flights_count").alias("total_flights"),
        F.sum("pax_count").alias("total_pax"),
    )
    return g.select(
        F.col("rev").cast("bigint").alias("total_revenue"),
        F.col("cost").cast("bigint").alias("total_cost"),
        F.col("margin").cast("bigint").alias("total_margin"),
        F.coalesce(pct(ratio_nonzero(F.col("margin"), F.col("rev"))), F.lit(0.0)).alias("margin_pct"),
        pct(F.col("lf")).alias("avg_load_factor"),
        pct(F.col("otp")).alias("avg_otp"),
        "total_flights", "total_pax",
    )


def kpi_customer_cards(src: Sources) -> DataFrame:
    """Customer headline cards in one row."""
    d = dim_customer(src).agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_if(F.col("has_loyalty_activity")).alias("loyalty_active"),
    ).withColumn("loyalty_active_share", ratio(F.col("loyalty_active"), F.col("total_customers")))
    s = dash_customer_summary(src).agg(
        (F.sum(F.col("avg_ltv") * F.col("n_customers")) / F.sum("n_customers")).alias("avg_ltv")
    )
    r = rule_atrisk_customer(src).agg(F.count(F.lit(1)).alias("n_at_risk"))
    return attach(attach(d, s), r).select(
        "total_customers", "loyalty_active", "loyalty_active_share", "avg_ltv", "n_at_risk"
    )


def kpi_segment_ltv(src: Sources) -> DataFrame:
    """Mean lifetime value per segment from the segment-by-tier groups, weighted by size."""
    s = dash_customer_summary(src)
    return s.groupBy("customer_segment").agg(
        F.sum("n_customers").alias("n_customers"),
        (F.sum(F.col("avg_ltv") * F.col("n_customers")) / F.sum("n_customers")).alias("avg_ltv"),
    )


def topics_long(src: Sources) -> DataFrame:
    """Detractor topic counts as (topic, count) rows, largest first."""
    wide = dash_negative_topics(src)
    long = wide.unpivot([], DASHBOARD_TOPICS, "topic", "count")
    return long.orderBy(F.col("count").desc(), F.col("topic").asc())


def kpi_ancillary_cards(src: Sources) -> DataFrame:
    """Ancillary headline cards in one row."""
    a = dash_ancillary_attach(src).agg(
        F.sum("bookings").alias("total_bookings"),
        F.sum(F.col("arpu_ancillary") * F.col("bookings")).alias("total_ancillary_usd"),
        (F.sum(F.col("attach_rate_pct") * F.col("bookings")) / F.sum("bookings")).alias("avg_attach_pct"),
    )
    u = rule_upsell_ready(src).agg(F.count(F.lit(1)).alias("n_upsell"))
    return attach(a, u)


def attach_long(src: Sources) -> DataFrame:
    """Attach percentages by fare family and item, long form."""
    a = dash_ancillary_attach(src).select(
        "fare_family",
        F.col("attach_lounge_pct").alias("Lounge"),
        F.col("attach_upgrade_pct").alias("Upgrade"),
        F.col("attach_meal_pct").alias("Meal"),
        F.col("attach_seat_pct").alias("Seat"),
    )
    return a.unpivot(["fare_family"], ["Lounge", "Upgrade", "Meal", "Seat"], "item", "attach_pct")


def ancillary_mix(src: Sources) -> DataFrame:
    """Ancillary revenue per item family over all fare families (priority not shown)."""
    a = dash_ancillary_attach(src).agg(
        F.sum("total_baggage_usd").alias("Baggage"),
        F.sum("total_seat_usd").alias("Seat"),
        F.sum("total_meal_usd").alias("Meal"),
        F.sum("total_lounge_usd").alias("Lounge"),
        F.sum("total_upgrade_usd").alias("Upgrade"),
    )
    return a.unpivot([], ["Baggage", "Seat", "Meal", "Lounge", "Upgrade"], "item", "revenue")


def route_opportunity_matrix(src: Sources) -> DataFrame:
    """Each route in a load-factor × margin quadrant."""
    s = dash_route_summary(src)
    lf, m = F.col("avg_load_factor_pct"), F.col("margin_pct")
    quadrant = (
        F.when(lf.isNull() | m.isNull(), F.lit(None).cast("string"))
        .when((lf > 50) & (m > 0), "Grow")
        .when(m > 0, "Defend / Reprice")
        .when(lf > 50, "Fix demand")
        .otherwise("Review")
    )
    return s.select("route_id", "route_label", "avg_load_factor_pct", "margin_pct", quadrant.alias("quadrant"))


def routes_to_grow(src: Sources, max_load_factor_pct: float = 70.0) -> DataFrame:
    """Profitable routes with spare capacity."""
    s = dash_route_summary(src)
    return s.filter((F.col("margin_pct") > 0) & (F.col("avg_load_factor_pct") < max_load_factor_pct)).select(
        "route_id", "route_label", "margin_pct", "avg_load_factor_pct"
    )


def worst_nps_routes(src: Sources, k: int = 3) -> DataFrame:
    """The ``k`` routes with the lowest NPS proxy."""
    t = dash_review_trends(src).select("route_id", "route_label", "reviews", "nps_proxy")
    return t.orderBy(F.col("nps_proxy").asc_nulls_last(), F.col("route_id").asc_nulls_last()).limit(k)


def retention_roi(src: Sources, retained_share: float = 0.3) -> DataFrame:
    """Revenue at stake in the at-risk cohort and the value protected at ``retained_share``."""
    r = rule_atrisk_customer(src).agg(
        F.count(F.lit(1)).alias("n_at_risk"),
        F.coalesce(money_sum(F.col("lifetime_revenue_usd")), F.lit(0.0)).alias("ltv_at_risk_usd"),
    )
    return r.withColumn("protected_ltv_usd", F.col("ltv_at_risk_usd") * retained_share)


def dash_at_risk(src: Sources) -> DataFrame:
    """Every at-risk customer for display, largest lifetime revenue first."""
    return (
        rule_atrisk_customer(src)
        .select(
            "customer_id", "customer_segment", "loyalty_tier", "total_bookings",
            round_half_up(F.col("lifetime_revenue_usd")).alias("ltv_usd"),
            "earn_event_count",
            round_half_up(F.col("earn_events_per_booking"), 2).alias("engagement_ratio"),
            round_half_up(F.col("cohort_median_engagement"), 2).alias("cohort_median"),
            "high_severity_tickets",
        )
        .orderBy(F.desc("ltv_usd"))
    )


def dash_underperforming(src: Sources) -> DataFrame:
    """Strategic loss-making routes for display, greatest loss first."""
    return (
        rule_underperforming_route(src)
        .select(
            "route_id", "route_label", "route_type", "origin_city", "destination_city", "flights_count", "total_pax",
            round_half_up(F.col("route_revenue_usd")).alias("revenue_usd"),
            round_half_up(F.col("route_margin_usd")).alias("margin_usd"),
            pct(F.col("margin_pct")).alias("margin_pct"),
            pct(F.col("ask_share")).alias("ask_share_pct"),
            pct(F.col("load_factor")).alias("load_factor_pct"),
        )
        .orderBy("margin_usd")
    )
