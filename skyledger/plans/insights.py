"""Review distributions, loyalty accrual audit, catalogue eligibility and the
per-route and per-customer profile tables that combine several marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numeric import count_if, money_sum, ratio
from skyledger.plans.core import current_bookings, loyalty_rows, purchase_lines, revenue_bookings
from skyledger.plans.dims import dim_route
from skyledger.plans.facts import fct_flights, fct_reviews_sentiment
from skyledger.plans.kpis import kpi_disruption_loss, kpi_no_show, kpi_otp15, kpi_premium_share
from skyledger.plans.metrics import metrics_by_route
from skyledger.plans.rules import customer_recency, rule_atrisk_customer, rule_atrisk_v2, rule_upsell_ready
from skyledger.sources.catalog import Sources

# Miles credited per USD of ticket price by loyalty tier.
TIER_MILES_PER_USD = {"Explorer": "1", "Silver": "1.25", "Gold": "1.5"}

def rating_histogram(src: Sources) -> DataFrame:
    """Reviews per rating value (NULL rating its own row)."""
    return src.customer_reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))


def complaint_topics(src: Sources, max_rating: int = 2) -> DataFrame:
    """Occurrences of each topic tag, exactly as written, in reviews rated ``max_rating`` or lower."""
    r = src.customer_reviews.filter((F.col("rating") <= max_rating) & F.col("topics").isNotNull())
    tags = r.select(F.explode(F.split(F.col("topics"), ";")).alias("tag")).filter(F.col("tag") != "")
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("mentions"))


def rating_by_status(src: Sources) -> DataFrame:
    """Mean rating by the reviewed flight's status (NULL status for unknown flights)."""
    return fct_reviews_sentiment(src).groupBy("flight_status").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
    )


def loyalty_miles(src: Sources) -> DataFrame:
    """Expected miles per revenue booking of a programme member against the miles credited.

    Expected miles round half to even.  Credited miles are the distinct Earn
    rows naming the booking, summed per booking before the join.
    """
    tier = F.col("loyalty_tier")
    members = src.customers.filter(tier.isin(list(TIER_MILES_PER_USD))).select("customer_id", "loyalty_tier")
    rate = F.lit(None).cast("decimal(4,2)")
    for name, mult in TIER_MILES_PER_USD.items():
        rate = F.when(tier == name, F.lit(mult).cast("decimal(4,2)")).otherwise(rate)
    b = revenue_bookings(src).select("booking_id", "customer_id", "ticket_price_usd").join(
        members, "customer_id", "inner"
    )
    expected = F.bround(F.col("ticket_price_usd").cast("decimal(18,2)") * rate, 0).cast("bigint")
    credited = (
        loyalty_rows(src)
        .filter((F.col("txn_type") == "Earn") & F.col("related_booking_id").isNotNull())
        .groupBy(F.col("related_booking_id").alias("booking_id"))
        .agg(F.sum(F.col("miles_amount").cast("bigint")).alias("credited_miles"))
    )
    out = b.withColumn("expected_miles", expected).join(credited, "booking_id", "left")
    return out.select(
        "booking_id", "customer_id", "loyalty_tier", "ticket_price_usd", "expected_miles",
        "credited_miles", (F.col("credited_miles") - F.col("expected_miles")).alias("gap"),
    )


def sold_items(src: Sources) -> DataFrame:
    """Item catalogue as the purchases show it: each item with its usual price and the route types it sells on."""
    lines = purchase_lines(src).select("booking_id", "item_id", "item_type", "item_name", "unit_price_usd")
    trips = current_bookings(src).select("booking_id", "flight_id").join(src.flights.select("flight_id", "route_id"), "flight_id")
    types = trips.join(src.routes.select("route_id", "route_type"), "route_id").select("booking_id", "route_type")
    return lines.join(types, "booking_id").groupBy("item_id", "route_type").agg(
        F.min("item_type").alias("item_type"),
        F.min("item_name").alias("item_name"),
        F.min("unit_price_usd").alias("base_price_usd"),
    )


def eligible_items(src: Sources, catalogue: DataFrame | None = None) -> DataFrame:
    """Catalogue items each current booking may buy, by its route's type.

    ``catalogue`` has item_id, item_type, item_name, base_price_usd and
    applies_to_route_type, 'ALL' or a comma list.  Without one, an item applies
    to the route types on which it has been sold.  Items are worked out per
    route first, so each booking meets only those of its own route.
    """
    routes = src.routes.select("route_id", "route_type")
    if catalogue is None:
        offers = routes.join(sold_items(src), "route_type")
    else:
        named = catalogue.withColumn("applies", F.explode(F.split("applies_to_route_type", ",")))
        fits = (F.col("applies") == "ALL") | (F.trim("applies") == F.col("route_type"))
        offers = routes.join(named, fits).dropDuplicates(["route_id", "item_id"])
    trips = current_bookings(src).select("booking_id", "flight_id").join(src.flights.select("flight_id", "route_id"), "flight_id")
    return trips.join(offers, "route_id").select(
        "booking_id", "flight_id", "route_id", "route_type", "item_id", "item_type", "item_name", "base_price_usd"
    )


def disruption_recovery_mix(src: Sources) -> DataFrame:
    """Recovery actions per disruption root cause, with the ratings of the affected flights' reviews.

    Each review counts once per action and once per cause, however many
    disruption rows its flight has.  No recorded action is a group of its own.
    """
    log = src.disruption_log.select("flight_id", "root_cause", "recovery_action").join(
        src.flights.select("flight_id").distinct(), "flight_id", "left_semi"
    )
    ratings = src.customer_reviews.filter(F.col("rating").isNotNull()).select("review_id", "flight_id", "rating")

    def rated(keys: list[str], count: str, mean: str) -> DataFrame:
        hits = log.select("flight_id", *keys).distinct().join(ratings, "flight_id")
        return hits.groupBy(*keys).agg(F.count("*").alias(count), F.avg("rating").alias(mean))

    groups = log.groupBy("root_cause", "recovery_action").agg(F.count("*").alias("disruptions"))
    total = F.sum("disruptions").over(Window.partitionBy("root_cause"))
    by_action = rated(["root_cause", "recovery_action"], "rated_reviews", "mean_rating").withColumnsRenamed(
        {"root_cause": "cause", "recovery_action": "action"}
    )
    by_cause = rated(["root_cause"], "cause_reviews", "cause_mean_rating").withColumnRenamed("root_cause", "cause")
    same_cause = F.col("root_cause").eqNullSafe(F.col("cause"))
    return (
        groups.withColumn("share_of_cause", ratio(F.col("disruptions"), total))
        .join(by_action, same_cause & F.col("recovery_action").eqNullSafe(F.col("action")), "left")
        .drop("cause", "action")
        .join(by_cause, same_cause, "left")
        .select(
            "root_cause", "recovery_action", "disruptions", "share_of_cause",
            F.coalesce("rated_reviews", F.lit(0)).alias("rated_reviews"),
            "mean_rating", "cause_mean_rating",
            (F.col("mean_rating") - F.col("cause_mean_rating")).alias("rating_effect"),
        )
    )


def fuel_price_sensitivity(src: Sources, changes: tuple[float, ...] = (0.10,)) -> DataFrame:
    """Route margin if fuel prices changed by each fraction, all else as it is."""
    routes = fct_flights(src).groupBy("route_id").agg(
        F.sum("total_revenue_usd").alias("revenue_usd"),
        F.sum(F.when(F.col("margin_usd").isNotNull(), F.col("fuel_cost_usd"))).alias("fuel_cost_usd"),
        F.sum("margin_usd").alias("margin_usd"),
    )
    shocked = routes.withColumn("fuel_price_change", F.explode(F.array(*(F.lit(float(x)) for x in changes)))).withColumn(
        "shocked_margin_usd", F.col("margin_usd") - F.col("fuel_price_change") * F.col("fuel_cost_usd")
    )
    return shocked.select(
        "route_id", "fuel_price_change", "revenue_usd", "fuel_cost_usd", "margin_usd", "shocked_margin_usd",
        ratio(F.col("margin_usd"), F.col("revenue_usd")).alias("margin_pct"),
        ratio(F.col("shocked_margin_usd"), F.col("revenue_usd")).alias("shocked_margin_pct"),
    )


def route_scorecard(src: Sources) -> DataFrame:
    """One row per route combining profitability, capacity, punctuality, satisfaction,
    no-shows, cabin mix and cancellation loss (all inputs are per-route aggregates)."""
    r = dim_route(src).select("route_id", "route_label", "route_type")
    flights = src.flights.groupBy("route_id").agg(F.count(F.lit(1)).alias("flights"))
    m = metrics_by_route(src).select(
        "route_id", F.col("route_margin_pct").alias("margin_pct"), "load_factor",
        (F.col("nps_proxy") * 100).alias("nps_proxy"),
    )
    out = (
        r.join(flights, "route_id", "left")
        .join(m, "route_id", "left")
        .join(kpi_otp15(src).select("route_id", "otp15"), "route_id", "left")
        .join(kpi_no_show(src).select("route_id", "no_show_rate"), "route_id", "left")
        .join(kpi_premium_share(src).select("route_id", "premium_share"), "route_id", "left")
        .join(kpi_disruption_loss(src).select("route_id", "revenue_loss_usd"), "route_id", "left")
    )
    return out.select(
        "route_id", "route_label", "route_type",
        F.coalesce(F.col("flights"), F.lit(0)).alias("flights"),
        "margin_pct", "load_factor", "otp15", "nps_proxy", "no_show_rate", "premium_share",
        "revenue_loss_usd",
    )


def customer_360(src: Sources, as_of: dt.date | None = None) -> DataFrame:
    """One profile row per customer: value, recency, open tickets, reviews and cohort membership.

    Every input is reduced to one row per customer before the joins, and the
    cohort tables are already one row per member.
    """
    d = customer_recency(src, as_of).select(
        "customer_id", "customer_segment", "loyalty_tier", "total_bookings",
        "lifetime_revenue_usd", "days_since_last_booking",
    )
    tickets = src.support_tickets.groupBy("customer_id").agg(
        count_if(F.col("status") == "Open").alias("open_tickets")
    )
    reviews = src.customer_reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews_written"), F.avg("rating").alias("avg_rating_given")
    )

    def member(df: DataFrame, flag: str) -> DataFrame:
        return df.select("customer_id").distinct().withColumn(flag, F.lit(True))

    out = (
        d.join(tickets, "customer_id", "left")
        .join(reviews, "customer_id", "left")
        .join(member(rule_atrisk_customer(src), "is_atrisk"), "customer_id", "left")
        .join(member(rule_atrisk_v2(src), "is_atrisk_v2"), "customer_id", "left")
        .join(member(rule_upsell_ready(src), "is_upsell_ready"), "customer_id", "left")
    )
    return out.select(
        "customer_id", "customer_segment", "loyalty_tier", "total_bookings", "lifetime_revenue_usd",
        "days_since_last_booking",
        F.coalesce(F.col("open_tickets"), F.lit(0)).alias("open_tickets"),
        F.coalesce(F.col("reviews_written"), F.lit(0)).alias("reviews_written"),
        "avg_rating_given",
        F.coalesce(F.col("is_atrisk"), F.lit(False)).alias("is_atrisk"),
        F.coalesce(F.col("is_atrisk_v2"), F.lit(False)).alias("is_atrisk_v2"),
        F.coalesce(F.col("is_upsell_ready"), F.lit(False)).alias("is_upsell_ready"),
    )


def booking_lead_time(src: Sources, late_window_days: int = 7) -> DataFrame:
    """Booking curve per route and fare class: how far ahead revenue bookings are made.

    Lead time is flight date minus booking date in days, over current
    Flown or Confirmed bookings of known flights.  The median is a
    per-group sketch (bounded memory however large a hub route grows).
    """
    b = revenue_bookings(src).select("flight_id", "fare_class", "booking_date").join(
        src.flights.select("flight_id", "route_id", "flight_date"), "flight_id", "inner"
    )
    lead = F.datediff(F.col("flight_date"), F.col("booking_date"))
    return b.groupBy("route_id", "fare_class").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg(lead).alias("avg_lead_days"),
        F.percentile_approx(lead, 0.5, 10_000).alias("median_lead_days"),
        (count_if(lead <= late_window_days) / F.count(F.lit(1))).alias("late_booking_share"),
    )


def ticket_resolution(src: Sources) -> DataFrame:
    """Support load and resolution time by severity and channel.

    Resolution hours are averaged over closed tickets that report them;
    tickets closed before they were opened are counted as data errors.
    """
    t = src.support_tickets
    closed = F.col("status") == "Closed"
    return t.groupBy("severity", "channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        count_if(F.col("status") == "Open").alias("open_tickets"),
        count_if(closed).alias("closed_tickets"),
        F.avg(F.when(closed, F.col("resolution_hours"))).alias("avg_resolution_hours"),
        count_if(F.col("close_date") < F.col("open_date")).alias("closed_before_opened"),
    )


def ancillary_item_revenue(src: Sources) -> DataFrame:
    """Revenue, volume and buyers per catalogue item from distinct purchase lines of known bookings."""
    lines = purchase_lines(src).join(current_bookings(src).select("booking_id"), "booking_id", "left_semi")
    return lines.groupBy("item_type", "item_id", "item_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        money_sum(F.col("total_price_usd")).alias("revenue_usd"),
        F.countDistinct("booking_id").alias("bookings"),
    )


# Tiers from the lowest, with the miles of twelve months that earn them.
TIERS = [("Explorer", 0), ("Silver", 10_000), ("Gold", 50_000)]


def loyalty_tier_review(src: Sources, as_of: dt.date | None = None) -> DataFrame:
    """Each member's tier against the one that twelve months of earned miles up to ``as_of`` give.

    By default up to the last transaction.  miles_to_next is what is missing to
    the tier above the earned one, NULL at the top.
    """
    rows = loyalty_rows(src)
    end = src.spark.range(1).select(F.lit(as_of).alias("as_of")) if as_of else rows.agg(F.max("txn_date").alias("as_of"))
    year = (F.col("txn_date") > F.add_months("as_of", -12)) & (F.col("txn_date") <= F.col("as_of"))
    earned = rows.where("txn_type = 'Earn'").crossJoin(F.broadcast(end)).where(year)
    earned = earned.groupBy("customer_id").agg(F.sum("miles_amount").alias("miles"))
    members = src.customers.where(F.col("loyalty_tier").isin([tier for tier, _ in TIERS])).join(earned, "customer_id", "left")
    miles = F.coalesce("miles", F.lit(0)).cast("bigint")
    tier, missing = F.lit(TIERS[0][0]), F.lit(None).cast("bigint")
    for name, least in TIERS[1:]:
        tier = F.when(miles >= least, name).otherwise(tier)
    for _, least in reversed(TIERS[1:]):
        missing = F.when(miles < least, least - miles).otherwise(missing)
    order = F.array(*[F.lit(name) for name, _ in TIERS])
    step = F.array_position(order, tier) - F.array_position(order, F.col("loyalty_tier"))
    return members.select(
        "customer_id", F.col("loyalty_tier").alias("held_tier"), miles.alias("qualifying_miles"), tier.alias("earned_tier"),
        F.when(step > 0, "up").when(step < 0, "down").otherwise("same").alias("move"), missing.alias("miles_to_next"),
    )


def ancillary_cross_sell(src: Sources) -> DataFrame:
    """Ordered pairs of items held by the same revenue booking, with confidence and lift.

    Bookings with the same set of items are counted together first, so pairs are
    formed once for each distinct basket and not for each booking.
    """
    sold = revenue_bookings(src).select("booking_id")
    baskets = (
        src.ancillary_purchases.join(sold, "booking_id", "left_semi")
        .groupBy("booking_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        .groupBy("items").agg(F.count("*").alias("bookings"))
    )
    held = baskets.select(F.explode("items").alias("item_id"), "items", "bookings")
    single = held.groupBy("item_id").agg(F.sum("bookings").alias("item_bookings"))
    pairs = (
        held.select("item_id", F.explode("items").alias("with_item_id"), "bookings").where("item_id != with_item_id")
        .groupBy("item_id", "with_item_id").agg(F.sum("bookings").alias("both_bookings"))
    )
    other = single.select(F.col("item_id").alias("with_item_id"), F.col("item_bookings").alias("with_item_bookings"))
    confidence = F.col("both_bookings") / F.col("item_bookings")
    return (
        pairs.join(single, "item_id").join(other, "with_item_id").crossJoin(F.broadcast(sold.agg(F.count("*").alias("all_bookings"))))
        .select(
            "item_id", "with_item_id", "item_bookings", "with_item_bookings", "both_bookings", confidence.alias("confidence"),
            (confidence / (F.col("with_item_bookings") / F.col("all_bookings"))).alias("lift"),
        )
    )
