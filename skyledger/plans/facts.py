"""The three facts (flight, booking, review grain) and the shared dimensions.

Each fact keeps its own grain so that no aggregate is inflated by a join
fan-out: bookings are reduced to one row per flight before they meet the
flight fact, purchase lines to one row per booking before they meet the
booking fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numeric import cents, count_if, ratio, ratio_or_zero
from skyledger.plans.core import (
    current_bookings,
    flight_context,
    purchase_lines,
    revenue_bookings,
    status_flags,
)
from skyledger.plans.costing import COST_COLUMNS, costed_flights
from skyledger.sources.catalog import Sources

# Ancillary item families in the order of the booking fact's columns.
ITEM_TYPES = ["baggage", "seat", "meal", "lounge", "priority", "upgrade"]

# Review topic tags, in the order of the review fact's flag columns.
TOPIC_TAGS = [
    "punctuality", "cabin_comfort", "food_beverage", "staff_service", "cleanliness",
    "baggage", "value_for_money", "boarding", "entertainment", "communication",
]

FCT_FLIGHTS_COLUMNS = [
    "flight_id", "flight_number", "route_id", "aircraft_type", "flight_date",
    "seat_capacity", "flight_status", "delay_min", "is_on_time", "is_delayed",
    "is_cancelled", "disruption_root_cause", "disruption_sub_cause", "pax_count",
    "pax_with_ancillary", "ask", "rpk", "load_factor", "ticket_revenue_usd",
    "ancillary_revenue_usd", "total_revenue_usd", *COST_COLUMNS, "margin_usd",
    "margin_pct", "rask", "cask",
]


def flight_revenue(src: Sources) -> DataFrame:
    """Revenue bookings reduced to one row per flight (cents, passengers).

    A hash aggregate with map-side partial sums: the shuffle carries one row
    per flight and map task, whatever the number of bookings.
    """

    def build(s: Sources) -> DataFrame:
        return revenue_bookings(s).groupBy("flight_id").agg(
            F.sum(cents(F.col("ticket_price_usd"))).alias("ticket_cents"),
            F.sum(cents(F.col("ancillary_revenue_usd"))).alias("ancillary_cents"),
            F.count(F.lit(1)).alias("pax_count"),
            count_if(F.col("ancillary_revenue_usd") > 0).alias("pax_with_ancillary"),
        )

    return src.model("flight_revenue", build)


def fct_flights(src: Sources) -> DataFrame:
    """Flight fact: revenue, passengers, cost lines, margin, capacity, unit ratios, flags."""

    def build(s: Sources) -> DataFrame:
        disruptions = s.disruption_log.select(
            "flight_id",
            F.col("root_cause").alias("disruption_root_cause"),
            F.col("sub_cause").alias("disruption_sub_cause"),
        )
        f = costed_flights(s).join(flight_revenue(s), "flight_id", "left")
        ticket_c = F.coalesce(F.col("ticket_cents"), F.lit(0))
        anc_c = F.coalesce(F.col("ancillary_cents"), F.lit(0))
        total_c = ticket_c + anc_c
        cost_c = cents(F.col("total_operating_cost_usd"))
        seats = F.col("seat_capacity").cast("bigint")
        dist = F.col("distance_km").cast("bigint")
        pax = F.coalesce(F.col("pax_count"), F.lit(0)).cast("bigint")
        f = f.withColumns({
            "pax_count": pax,
            "pax_with_ancillary": F.coalesce(F.col("pax_with_ancillary"), F.lit(0)).cast("bigint"),
            "ask": seats * dist,
            "rpk": pax * dist,
            "ticket_revenue_usd": ticket_c / 100.0,
            "ancillary_revenue_usd": anc_c / 100.0,
            "total_revenue_usd": total_c / 100.0,
            "margin_usd": (total_c - cost_c) / 100.0,
            **{c: F.col(c).cast("double") for c in COST_COLUMNS},
        })
        f = f.withColumns({
            "load_factor": ratio_or_zero(F.col("rpk"), F.col("ask")),
            "margin_pct": ratio(F.col("margin_usd"), F.col("total_revenue_usd")),
            "rask": ratio(F.col("total_revenue_usd"), F.col("ask")),
            "cask": ratio(F.col("total_operating_cost_usd"), F.col("ask")),
        })
        f = status_flags(f).join(disruptions, "flight_id", "left")
        return f.select(*FCT_FLIGHTS_COLUMNS)

    return src.model("fct_flights", build)


def booking_purchases(src: Sources) -> DataFrame:
    """Distinct purchase lines pivoted to one row per booking: spend per item family and in all, line count."""

    def build(s: Sources) -> DataFrame:
        price = cents(F.col("total_price_usd"))
        aggs = [
            F.sum(F.when(F.col("item_type") == t, price).otherwise(0)).alias(f"anc_{t}_cents")
            for t in ITEM_TYPES
        ]
        return purchase_lines(s).groupBy("booking_id").agg(
            *aggs, F.sum(price).alias("anc_cents"), F.count(F.lit(1)).alias("anc_item_count")
        )

    return src.model("booking_purchases", build)


FCT_BOOKINGS_COLUMNS = [
    "booking_id", "customer_id", "flight_id", "route_id", "flight_date", "booking_date",
    "fare_class", "fare_family", "booking_channel", "booking_status", "ticket_price_usd",
    "ancillary_revenue_usd", "total_booking_revenue_usd",
    *[f"anc_{t}_usd" for t in ITEM_TYPES], "anc_item_count", "bought_lounge",
    "bought_upgrade", "bought_meal", "bought_seat_selection", "has_any_ancillary",
    "flight_status", "is_on_time", "is_delayed", "is_cancelled",
]


def fct_bookings(src: Sources) -> DataFrame:
    """Booking fact: each current booking with item-family spend, purchase flags and flight context.

    Both joins are on keys with bounded multiplicity (a booking has a few
    purchase lines, a flight at most two disruption rows), so the big
    booking side shuffles once per key and no key is hot.
    """

    def build(s: Sources) -> DataFrame:
        ctx = flight_context(s).select(
            "flight_id", "route_id", "flight_date", "flight_status",
            "is_on_time", "is_delayed", "is_cancelled",
        )
        b = current_bookings(s).join(booking_purchases(s), "booking_id", "left")
        spend = {t: F.coalesce(F.col(f"anc_{t}_cents"), F.lit(0)) for t in ITEM_TYPES}
        b = b.withColumns({
            **{f"anc_{t}_usd": c / 100.0 for t, c in spend.items()},
            "anc_item_count": F.coalesce(F.col("anc_item_count"), F.lit(0)).cast("bigint"),
            "total_booking_revenue_usd": (
                cents(F.col("ticket_price_usd")) + cents(F.col("ancillary_revenue_usd"))
            ) / 100.0,
            "bought_lounge": spend["lounge"] > 0,
            "bought_upgrade": spend["upgrade"] > 0,
            "bought_meal": spend["meal"] > 0,
            "bought_seat_selection": spend["seat"] > 0,
            "has_any_ancillary": F.coalesce(F.col("ancillary_revenue_usd") > 0, F.lit(False)),
        })
        return b.join(ctx, "flight_id", "left").select(*FCT_BOOKINGS_COLUMNS)

    return src.model("fct_bookings", build)


FCT_REVIEWS_COLUMNS = [
    "review_id", "booking_id", "customer_id", "flight_id", "route_id", "flight_date",
    "review_date", "rating", "review_text", "language", "topics", "sentiment_bucket",
    "is_promoter", "is_detractor", "is_passive", *[f"has_{t}" for t in TOPIC_TAGS],
    "flight_status", "is_on_time", "is_delayed", "is_cancelled",
]


def sentiment_columns(df: DataFrame) -> DataFrame:
    """Rating bucket, three sentiment flags and ten topic flags of a review row.

    A topic flag is a LIKE '%tag%' match on the raw tag list ('_' matches any
    one character, case-sensitive); NULL topics give false.
    """
    rating = F.col("rating")
    return df.withColumns({
        "sentiment_bucket": F.when(rating >= 4, "Promoter").when(rating <= 2, "Detractor").otherwise("Passive"),
        "is_promoter": F.coalesce(rating >= 4, F.lit(False)),
        "is_detractor": F.coalesce(rating <= 2, F.lit(False)),
        "is_passive": F.coalesce(rating == 3, F.lit(False)),
        **{f"has_{t}": F.coalesce(F.col("topics").like(f"%{t}%"), F.lit(False)) for t in TOPIC_TAGS},
    })


def fct_reviews_sentiment(src: Sources) -> DataFrame:
    """Review fact: sentiment bucket, topic flags and the reviewed flight's context."""

    def build(s: Sources) -> DataFrame:
        ctx = flight_context(s).select(
            "flight_id", "route_id", "flight_date", "flight_status",
            "is_on_time", "is_delayed", "is_cancelled",
        )
        r = sentiment_columns(s.customer_reviews).join(ctx, "flight_id", "left")
        return r.select(*FCT_REVIEWS_COLUMNS)

    return src.model("fct_reviews_sentiment", build)
