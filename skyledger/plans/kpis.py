"""Documented KPIs: punctuality, delay, cancellation loss, customer behaviour,
cabin mix, support load and ancillary attach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numeric import count_if, money_sum, ratio
from skyledger.operators.quantiles import attach
from skyledger.operators.ranking import top_k_per_group
from skyledger.plans.core import current_bookings, revenue_bookings
from skyledger.plans.dims import dim_customer
from skyledger.plans.facts import ITEM_TYPES, TOPIC_TAGS, fct_bookings, fct_flights, fct_reviews_sentiment, flight_revenue
from skyledger.plans.rules import customer_recency
from skyledger.sources.catalog import Sources

PREMIUM_CABINS = ["Premium Economy", "Business"]
SCENARIO_LOAD_FACTORS = [0.65, 0.75]


def _flight_routes(src: Sources) -> DataFrame:
    return src.flights.select("flight_id", "route_id", "flight_date")


def kpi_tier_mix(src: Sources) -> DataFrame:
    """Customers per loyalty tier as stored (NULL = no programme) and their share."""
    c = src.customers.groupBy("loyalty_tier").agg(F.count(F.lit(1)).alias("customers"))
    total = c.agg(F.sum("customers").alias("_all"))
    return attach(c, total).select(
        "loyalty_tier", "customers", (F.col("customers") / F.col("_all")).alias("share")
    )


def kpi_recency(src: Sources, as_of: dt.date | None = None) -> DataFrame:
    """Days since each customer's last booking at ``as_of`` (default: last flight date)."""
    d = customer_recency(src, as_of).filter(F.col("last_booking_date").isNotNull())
    return d.select("customer_id", "last_booking_date", "days_since_last_booking")


def kpi_no_show(src: Sources) -> DataFrame:
    """No-show rate per route over current Flown and No Show bookings."""
    b = current_bookings(src).filter(F.col("booking_status").isin("Flown", "No Show"))
    b = b.select("flight_id", "booking_status").join(_flight_routes(src), "flight_id", "left")
    g = b.groupBy("route_id").agg(
        count_if(F.col("booking_status") == "Flown").alias("flown"),
        count_if(F.col("booking_status") == "No Show").alias("no_shows"),
    )
    return g.withColumn("no_show_rate", F.col("no_shows") / (F.col("flown") + F.col("no_shows")))


def kpi_negative_topic_share(src: Sources) -> DataFrame:
    """Per route and topic, the share of detractor reviews mentioning the topic."""

    def build(s: Sources) -> DataFrame:
        r = fct_reviews_sentiment(s).filter(F.col("is_detractor"))
        wide = r.groupBy("route_id").agg(
            F.count(F.lit(1)).alias("detractor_reviews"),
            *[count_if(F.col(f"has_{t}")).alias(t) for t in TOPIC_TAGS],
        )
        long = wide.unpivot(["route_id", "detractor_reviews"], TOPIC_TAGS, "topic", "topic_mentions")
        return long.select(
            "route_id", "topic", "detractor_reviews", "topic_mentions",
            (F.col("topic_mentions") / F.col("detractor_reviews")).alias("share"),
        )

    return src.model("kpi_negative_topic_share", build)


def top3_negative_topics(src: Sources, k: int = 3) -> DataFrame:
    """The ``k`` topics most mentioned in each route's detractor reviews."""
    s = kpi_negative_topic_share(src).filter(F.col("topic_mentions") > 0)
    ranked = top_k_per_group(s, ["route_id"], [F.col("topic_mentions").desc(), F.col("topic").asc()], k)
    return ranked.select("route_id", F.col("rank").cast("int"), "topic", "topic_mentions")


def kpi_ticket_rate(src: Sources) -> DataFrame:
    """Support tickets per flown booking, by route and month of the flight.

    Both sides are counted per (route, month) before they meet, so the join
    is between two small aggregates.
    """
    flights = _flight_routes(src).withColumn("month_start", F.trunc("flight_date", "month"))
    flown = (
        current_bookings(src).filter(F.col("booking_status") == "Flown").select("flight_id")
        .join(flights, "flight_id", "inner")
        .groupBy("route_id", "month_start").agg(F.count(F.lit(1)).alias("flown_bookings"))
    )
    tickets = (
        src.support_tickets.filter(F.col("related_flight_id").isNotNull())
        .select(F.col("related_flight_id").alias("flight_id"))
        .join(flights, "flight_id", "inner")
        .groupBy("route_id", "month_start").agg(F.count(F.lit(1)).alias("tickets"))
    )
    j = flown.join(tickets, ["route_id", "month_start"], "left")
    return j.select(
        "route_id", "month_start", "flown_bookings",
        F.coalesce(F.col("tickets"), F.lit(0)).alias("tickets"),
        (F.coalesce(F.col("tickets"), F.lit(0)) / F.col("flown_bookings")).alias("ticket_rate"),
    )


def kpi_premium_share(src: Sources) -> DataFrame:
    """Share of current bookings in premium cabins per route."""
    b = current_bookings(src).select("flight_id", "fare_class").join(_flight_routes(src), "flight_id", "left")
    g = b.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        count_if(F.col("fare_class").isin(PREMIUM_CABINS)).alias("premium_bookings"),
    )
    return g.withColumn("premium_share", F.col("premium_bookings") / F.col("bookings"))


def kpi_revenue_per_customer(src: Sources) -> DataFrame:
    """Revenue per booking customer by segment."""
    d = dim_customer(src).filter(F.col("total_bookings") > 0)
    g = d.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.col("lifetime_revenue_usd")).alias("revenue_usd"),
    )
    return g.withColumn("revenue_per_customer", F.col("revenue_usd") / F.col("customers"))


def load_factor_scenario(src: Sources, targets: list[float] | None = None) -> DataFrame:
    """Pro-forma route margin at target load factors: revenue scales with passengers, cost fixed."""
    targets = targets or SCENARIO_LOAD_FACTORS
    f = fct_flights(src)
    g = f.groupBy("route_id").agg(
        money_sum(F.col("total_revenue_usd")).alias("revenue_usd"),
        money_sum(F.col("total_operating_cost_usd")).alias("cost_usd"),
        money_sum(F.col("margin_usd")).alias("actual_margin_usd"),
        F.sum("rpk").alias("rpk"),
        F.sum("ask").alias("ask"),
    ).withColumn("actual_load_factor", ratio(F.col("rpk"), F.col("ask")))
    t = src.spark.createDataFrame([(float(x),) for x in targets], "target_load_factor double")
    j = g.crossJoin(F.broadcast(t))
    lf = F.col("actual_load_factor")
    proforma = F.when(
        lf.isNotNull() & (lf != 0) & F.col("cost_usd").isNotNull(),
        F.col("revenue_usd") * F.col("target_load_factor") / lf - F.col("cost_usd"),
    )
    return j.select(
        "route_id", "target_load_factor", "actual_load_factor", "revenue_usd", "cost_usd",
        "actual_margin_usd", proforma.alias("proforma_margin_usd"),
    )


def kpi_item_attach(src: Sources) -> DataFrame:
    """Attach rate of each ancillary item family by customer segment (all statuses).

    Bookings are reduced to one row per customer before the customer lookup,
    so a very large customer adds one row per map task to the shuffle.
    """
    b = fct_bookings(src)
    per_customer = b.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        *[count_if(F.col(f"anc_{t}_usd") > 0).alias(t) for t in ITEM_TYPES],
    )
    seg = src.customers.select("customer_id", "customer_segment")
    g = per_customer.join(seg, "customer_id", "left").groupBy("customer_segment").agg(
        F.sum("bookings").alias("bookings"), *[F.sum(t).alias(t) for t in ITEM_TYPES]
    )
    long = g.unpivot(["customer_segment", "bookings"], ITEM_TYPES, "item_type", "buying")
    return long.select(
        "customer_segment", "item_type", "bookings", "buying",
        (F.col("buying") / F.col("bookings")).alias("attach_rate"),
    )


def kpi_otp15(src: Sources) -> DataFrame:
    """On-time performance by the 15-minute rule per route, each flight once."""
    f = src.flights
    on_time = (F.col("flight_status") != "Cancelled") & (F.col("delay_min") <= 15)
    g = f.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("flights"),
        count_if(on_time).alias("on_time_15"),
    )
    return g.withColumn("otp15", F.col("on_time_15") / F.col("flights"))


def kpi_avg_delay(src: Sources) -> DataFrame:
    """Mean delay of Delayed flights per route and month."""
    f = src.flights.filter((F.col("flight_status") == "Delayed") & F.col("delay_min").isNotNull())
    return f.groupBy("route_id", F.trunc("flight_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("delayed_flights"),
        F.avg("delay_min").alias("avg_delay_min"),
    )


def kpi_disruption_loss(src: Sources) -> DataFrame:
    """Cancelled flights × the route's mean revenue per operated flight."""
    rev = flight_revenue(src).select(
        "flight_id", (F.col("ticket_cents") + F.col("ancillary_cents")).alias("rev_cents")
    )
    f = src.flights.select("flight_id", "route_id", "flight_status").join(rev, "flight_id", "left")
    cancelled = F.col("flight_status") == "Cancelled"
    operated = F.coalesce(~cancelled, F.lit(True))
    g = f.groupBy("route_id").agg(
        count_if(cancelled).alias("cancelled_flights"),
        F.sum(F.when(operated, F.coalesce(F.col("rev_cents"), F.lit(0)))).alias("_rev"),
        count_if(operated).alias("_n"),
    )
    avg = ratio(F.col("_rev") / 100.0, F.col("_n"))
    return g.select(
        "route_id", "cancelled_flights",
        avg.alias("avg_revenue_per_flight"),
        (F.col("cancelled_flights") * avg).alias("revenue_loss_usd"),
    )


def kpi_repeat_rate(src: Sources) -> DataFrame:
    """Share of customers with two or more revenue bookings, per segment and overall ('ALL')."""
    d = dim_customer(src)
    aggs = [
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("total_bookings") >= 2).alias("repeat_customers"),
    ]
    per_segment = d.groupBy("customer_segment").agg(*aggs)
    overall = d.agg(*aggs).select(F.lit("ALL").alias("customer_segment"), "customers", "repeat_customers")
    both = per_segment.unionByName(overall)
    return both.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def kpi_loyalty_penetration(src: Sources, as_of: dt.date | None = None, window_days: int = 90) -> DataFrame:
    """Share of customers holding a tier with loyalty activity in the last ``window_days`` days."""
    ly = src.loyalty_transactions
    ref = (
        ly.agg(F.max("txn_date").alias("as_of"))
        if as_of is None
        else src.spark.range(1).select(F.lit(as_of).alias("as_of"))
    )
    recent = (
        attach(ly.select("customer_id", "txn_date"), ref)
        .filter(F.col("txn_date").between(F.date_sub(F.col("as_of"), window_days - 1), F.col("as_of")))
        .select("customer_id").distinct()
    )
    c = src.customers.select("customer_id", "loyalty_tier")
    active = c.filter(F.col("loyalty_tier").isNotNull()).join(recent, "customer_id", "left_semi")
    n_all = c.agg(F.count(F.lit(1)).alias("customers"))
    n_active = active.agg(F.count(F.lit(1)).alias("active_90d"))
    out = attach(attach(ref, n_all), n_active)
    return out.select(
        "as_of", "customers", "active_90d",
        ratio(F.col("active_90d"), F.col("customers")).alias("penetration"),
    )


def route_reach_approx(src: Sources, log_size: int = 14) -> DataFrame:
    """Approximate distinct customers flying each route.

    One theta sketch a route holds up to 2^``log_size`` customer hashes: exact up
    to that number, and within about a percent beyond it.
    """
    trips = revenue_bookings(src).select("flight_id", "customer_id").join(src.flights.select("flight_id", "route_id"), "flight_id")
    reach = F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_size))
    return trips.groupBy("route_id").agg(reach.alias("distinct_customers"))
