"""Rule cohorts ("ontology" tables): strategic loss-making routes, at-risk
high-value customers and upsell-ready customers, plus earlier rule versions.

Each rule is a set of named conditions; the kept rows carry one evidence
column per condition.  Quantile thresholds are one global aggregate over the
peer cohort, attached to the candidates as a broadcast single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numeric import ratio, ratio_or_zero
from skyledger.operators.quantiles import attach, kept_quantiles, thresholds, value_counts
from skyledger.operators.rules import apply_rule
from skyledger.plans.dims import dim_customer, dim_route
from skyledger.plans.parts import bucket_part
from skyledger.plans.pnl import route_totals
from skyledger.sources.catalog import Sources

STRATEGIC_ROUTE_TYPES = ["International", "Regional"]
MIN_ASK_SHARE = 0.05
PREMIUM_TIERS = ["Silver", "Gold"]


def route_economics(src: Sources) -> DataFrame:
    """Per-route totals with margin, load factor and share of network capacity."""

    def build(s: Sources) -> DataFrame:
        t = route_totals(s).select(
            "route_id", "flights_count", F.col("pax_count").alias("total_pax"), "ask", "rpk",
            F.col("total_revenue_usd").alias("route_revenue_usd"),
            F.col("total_operating_cost_usd").alias("route_cost_usd"),
            F.col("margin_usd").alias("route_margin_usd"),
        )
        network = t.agg(F.sum("ask").alias("network_ask"))
        t = attach(t, network)
        return (
            t.withColumn("margin_pct", ratio(F.col("route_margin_usd"), F.col("route_revenue_usd")))
            .withColumn("ask_share", ratio(F.col("ask"), F.col("network_ask")))
            .withColumn("load_factor", ratio_or_zero(F.col("rpk"), F.col("ask")))
        )

    return src.model("route_economics", build)


def rule_underperforming_route(src: Sources) -> DataFrame:
    """Strategic (international or regional) routes over 5 % of network ASK that lose money."""

    def build(s: Sources) -> DataFrame:
        routes = dim_route(s).select(
            "route_id", "route_label", "origin_city", "destination_city", "route_type"
        )
        r = route_economics(s).join(routes, "route_id", "left")
        out = apply_rule(
            r,
            {
                "cond_strategic_route_type": F.col("route_type").isin(STRATEGIC_ROUTE_TYPES),
                "cond_meaningful_capacity": F.col("ask_share") > MIN_ASK_SHARE,
                "cond_unprofitable": F.col("margin_pct") < 0,
            },
            "is_strategic_underperforming_route",
        )
        return out.select(
            "route_id", "route_label", "origin_city", "destination_city", "route_type",
            "flights_count", "total_pax", "route_revenue_usd", "route_cost_usd",
            "route_margin_usd", "margin_pct", "ask_share", "load_factor",
            "cond_strategic_route_type", "cond_meaningful_capacity", "cond_unprofitable",
            "is_strategic_underperforming_route",
        )

    return src.model("rule_underperforming_route", build)


def cohort_measures() -> dict[str, Column]:
    """What customers are compared by: a value for each member of the cohort, NULL for all others."""
    revenue = F.col("lifetime_revenue_usd")
    engagement, attach_rate = F.col("earn_events_per_booking"), F.col("personal_ancillary_attach_rate")
    valued = F.col("is_high_value_segment") & F.col("is_premium_loyalty")
    economy = F.col("bookings_economy") > F.col("bookings_business") + F.col("bookings_premium_eco")
    return {
        "revenue": revenue,
        "valued_engagement": F.when(valued, engagement),
        "valued_revenue": F.when(valued & engagement.isNotNull(), revenue),
        "economy_attach_rate": F.when(economy, attach_rate),
        "economy_revenue": F.when(economy & attach_rate.isNotNull(), revenue),
    }


def cohort_values(src: Sources) -> DataFrame:
    """Counted values of all cohort measures, for each bucket of customers."""
    return src.model("cohort_values", lambda s: value_counts(dim_customer(s), cohort_measures(), bucket_part("customer_id").alias("bucket")))


def cohort_bands(src: Sources) -> DataFrame:
    """``cohort_values`` summed over bands of similar values."""
    return src.model("cohort_bands", lambda s: cohort_values(s).groupBy("bucket", "measure", "band").agg(F.sum("n").alias("n")))


def cohort_thresholds(src: Sources, specs: dict[str, tuple[str, float]], exact: bool = True) -> DataFrame:
    """One row with the quantile ``name -> (measure, p)``, from stored counts where the warehouse keeps them."""
    if exact and {"cohort_values", "cohort_bands"} <= src.memo.keys():
        return kept_quantiles(cohort_values(src), cohort_bands(src), specs)
    measures = cohort_measures()
    return thresholds(dim_customer(src), {name: (measures[m], p) for name, (m, p) in specs.items()}, exact)


def _atrisk(src: Sources, exact: bool) -> DataFrame:
    d = dim_customer(src)
    high_value = F.col("is_high_value_segment")
    premium = F.col("is_premium_loyalty")
    epb = F.col("earn_events_per_booking")
    th = cohort_thresholds(
        src, {"cohort_median_engagement": ("valued_engagement", 0.5), "cohort_p60_revenue": ("valued_revenue", 0.6)}, exact
    )
    candidates = attach(d.filter(high_value & premium), th)
    return apply_rule(
        candidates,
        {
            "cond_high_value_segment": high_value,
            "cond_premium_loyalty": premium,
            "cond_below_median_engagement": F.coalesce(epb, F.lit(0.0)) < F.col("cohort_median_engagement"),
            "cond_above_p60_revenue": F.col("lifetime_revenue_usd") > F.col("cohort_p60_revenue"),
        },
        "is_highvalue_atrisk_customer",
    )


def rule_atrisk_customer(src: Sources) -> DataFrame:
    """High-value, premium-tier customers with engagement below the cohort median and revenue above its p60."""
    return src.model(
        "rule_atrisk_customer",
        lambda s: _atrisk(s, exact=True).select(
            "customer_id", "customer_segment", "loyalty_tier", "country", "total_bookings",
            "lifetime_revenue_usd", "earn_event_count", "earn_events_per_booking",
            "last_loyalty_activity_date", "high_severity_tickets", "cohort_median_engagement",
            "cohort_p60_revenue", "cond_high_value_segment", "cond_premium_loyalty",
            "cond_below_median_engagement", "cond_above_p60_revenue",
            "is_highvalue_atrisk_customer",
        ),
    )


def rule_atrisk_approx(src: Sources) -> DataFrame:
    """The at-risk rule with sketch-based cohort quantiles (bounded memory at any cohort size)."""
    return _atrisk(src, exact=False).select(
        "customer_id", "lifetime_revenue_usd", "earn_events_per_booking",
        "cohort_median_engagement", "cohort_p60_revenue",
    )


def rule_upsell_ready(src: Sources) -> DataFrame:
    """Economy-dominant customers above the cohort's p60 revenue with attach rate below its p25."""

    def build(s: Sources) -> DataFrame:
        d = dim_customer(s).withColumn(
            "bookings_above_economy", F.col("bookings_business") + F.col("bookings_premium_eco")
        )
        economy_dominant = F.col("bookings_economy") > F.col("bookings_above_economy")
        attach_rate = F.col("personal_ancillary_attach_rate")
        th = cohort_thresholds(s, {"p60_revenue_all": ("economy_revenue", 0.6), "p25_attach_economy": ("economy_attach_rate", 0.25)})
        out = apply_rule(
            attach(d.filter(economy_dominant), th),
            {
                "cond_economy_dominant": economy_dominant,
                "cond_above_p60_revenue": F.col("lifetime_revenue_usd") > F.col("p60_revenue_all"),
                "cond_low_attach_vs_peers": F.coalesce(attach_rate, F.lit(0.0)) < F.col("p25_attach_economy"),
            },
            "is_upsell_ready_segment",
        )
        return out.select(
            "customer_id", "customer_segment", "loyalty_tier", "country", "total_bookings",
            "bookings_economy", "bookings_above_economy", "lifetime_revenue_usd",
            "lifetime_ancillary_revenue_usd", "personal_ancillary_attach_rate",
            "p60_revenue_all", "p25_attach_economy", "cond_economy_dominant",
            "cond_above_p60_revenue", "cond_low_attach_vs_peers", "is_upsell_ready_segment",
        )

    return src.model("rule_upsell_ready", build)


def default_as_of(src: Sources) -> DataFrame:
    """One-row frame with the as-of date: the greatest flight_date (never the run date)."""
    return src.flights.agg(F.max("flight_date").alias("as_of"))


def customer_recency(src: Sources, as_of: dt.date | None = None) -> DataFrame:
    """dim_customer with days_since_last_booking at ``as_of`` (NULL without bookings)."""
    ref = default_as_of(src) if as_of is None else src.spark.range(1).select(F.lit(as_of).alias("as_of"))
    d = attach(dim_customer(src), ref)
    return d.withColumn(
        "days_since_last_booking", F.datediff(F.col("as_of"), F.col("last_booking_date"))
    )


def _p_over_all(src: Sources, p: float, name: str) -> DataFrame:
    return cohort_thresholds(src, {name: ("revenue", p)})


def rule_atrisk_v1(src: Sources, as_of: dt.date | None = None) -> DataFrame:
    """Silver/Gold members inactive over 120 days with revenue above the network p75."""
    d = attach(customer_recency(src, as_of), _p_over_all(src, 0.75, "p75_revenue"))
    kept = d.filter(
        F.col("loyalty_tier").isin(PREMIUM_TIERS)
        & (F.col("days_since_last_booking") > 120)
        & (F.col("lifetime_revenue_usd") > F.col("p75_revenue"))
    )
    return kept.select(
        "customer_id", "loyalty_tier", "customer_segment", "days_since_last_booking",
        "lifetime_revenue_usd", "p75_revenue",
    )


def rule_atrisk_v2(src: Sources) -> DataFrame:
    """Silver/Gold members earning miles on under half their bookings, revenue above the p75."""

    def build(s: Sources) -> DataFrame:
        d = attach(dim_customer(s), _p_over_all(s, 0.75, "p75_revenue"))
        kept = d.filter(
            F.col("loyalty_tier").isin(PREMIUM_TIERS)
            & (F.col("earn_events_per_booking") < 0.5)
            & (F.col("lifetime_revenue_usd") > F.col("p75_revenue"))
        )
        return kept.select(
            "customer_id", "loyalty_tier", "customer_segment", "earn_events_per_booking",
            "lifetime_revenue_usd", "p75_revenue",
        )

    return src.model("rule_atrisk_v2", build)


def rule_upsell_v1(src: Sources) -> DataFrame:
    """Economy-only customers above the network p60 revenue attaching extras to under half their bookings."""
    d = attach(dim_customer(src), _p_over_all(src, 0.6, "p60_revenue"))
    kept = d.filter(
        (F.col("total_bookings") > 0)
        & (F.col("bookings_economy") == F.col("total_bookings"))
        & (F.col("lifetime_revenue_usd") > F.col("p60_revenue"))
        & (F.col("personal_ancillary_attach_rate") < 0.5)
    )
    return kept.select(
        "customer_id", "total_bookings", "lifetime_revenue_usd",
        "personal_ancillary_attach_rate", "p60_revenue",
    )
