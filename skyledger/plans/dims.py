"""Dimensions: route, aircraft, customer and calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numeric import cents, count_if, ratio
from skyledger.plans.core import loyalty_rows, revenue_bookings
from skyledger.sources.catalog import Sources

DIM_ROUTE_COLUMNS = [
    "route_id", "origin_airport_code", "origin_city", "origin_country",
    "destination_airport_code", "destination_city", "destination_country",
    "route_type", "distance_km", "block_time_min", "route_label",
]


def dim_route(src: Sources) -> DataFrame:
    """Routes with origin and destination airport attributes and an 'A → B' label.

    The airport table plays two roles; both lookups are left joins against
    a small fixed table, so a code missing from airports yields NULL city
    and country instead of dropping the route.
    """

    def build(s: Sources) -> DataFrame:
        a = s.airports.select("airport_code", "city", "country")
        o = a.select(
            F.col("airport_code").alias("origin_airport_code"),
            F.col("city").alias("origin_city"),
            F.col("country").alias("origin_country"),
        )
        d = a.select(
            F.col("airport_code").alias("destination_airport_code"),
            F.col("city").alias("destination_city"),
            F.col("country").alias("destination_country"),
        )
        r = (
            s.routes.join(o, "origin_airport_code", "left")
            .join(d, "destination_airport_code", "left")
            .withColumn(
                "route_label",
                F.concat(F.col("origin_airport_code"), F.lit(" → "), F.col("destination_airport_code")),
            )
        )
        return r.select(*DIM_ROUTE_COLUMNS)

    return src.model("dim_route", build)


def dim_aircraft(src: Sources) -> DataFrame:
    """Aircraft types with a size class by total seats."""
    seats = F.col("seats_total")
    return src.aircraft_fleet.withColumn(
        "aircraft_class",
        F.when(seats >= 200, "Long-Haul").when(seats >= 150, "Medium-Haul").otherwise("Short-Haul"),
    )


def calendar(days: DataFrame) -> DataFrame:
    """Calendar attributes for a frame with one ``date_day`` column."""
    d = F.col("date_day")
    dow = F.dayofweek(d) - 1
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.when(dow.isin(0, 6), "Weekend").otherwise("Weekday").alias("day_type"),
        F.date_format(d, "MMM yyyy").alias("month_label"),
    )


def dim_date(src: Sources, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (default: the flight date span).

    The span is a one-row aggregate exploded into days on the executors; the
    flight table is only scanned for its date column.
    """
    f = src.flights
    lo = F.lit(start) if start is not None else F.min("flight_date")
    hi = F.lit(end) if end is not None else F.max("flight_date")
    span = f.agg(lo.alias("lo"), hi.alias("hi"))
    days = span.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("interval 1 day"))).alias("date_day")
    )
    return calendar(days)


def time_spine(src: Sources, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily time spine (one ``date_day`` row per day, both ends included) for metric time grains."""
    return dim_date(src, start, end).select("date_day")


DIM_CUSTOMER_COLUMNS = [
    "customer_id", "customer_segment", "loyalty_tier", "country", "signup_date",
    "total_bookings", "lifetime_revenue_usd", "lifetime_ticket_revenue_usd",
    "lifetime_ancillary_revenue_usd", "first_booking_date", "last_booking_date",
    "bookings_business", "bookings_premium_eco", "bookings_economy",
    "bookings_with_ancillary", "loyalty_txn_count", "earn_event_count",
    "redeem_event_count", "miles_earned", "miles_redeemed",
    "last_loyalty_activity_date", "has_loyalty_activity", "support_ticket_count",
    "high_severity_tickets", "earn_events_per_booking", "personal_ancillary_attach_rate",
    "is_premium_loyalty", "is_high_value_segment",
]


def dim_customer(src: Sources) -> DataFrame:
    """Customer dimension: booking value, fare mix, loyalty activity, support load, ratios.

    Bookings, loyalty and tickets are each reduced to one row per customer
    with map-side partial aggregation before any join, so a customer holding
    a large share of all rows (a corporate travel desk) costs one row per map
    task in the shuffle.  The three left joins then meet on the same
    customer_id hash partitioning.
    """

    def build(s: Sources) -> DataFrame:
        b = revenue_bookings(s)
        ticket = cents(F.col("ticket_price_usd"))
        anc = cents(F.col("ancillary_revenue_usd"))
        fare = F.col("fare_class")
        bk = b.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum(ticket + anc).alias("rev_cents"),
            F.sum(ticket).alias("ticket_cents"),
            F.sum(anc).alias("anc_cents"),
            F.min("booking_date").alias("first_booking_date"),
            F.max("booking_date").alias("last_booking_date"),
            count_if(fare == "Business").alias("bookings_business"),
            count_if(fare == "Premium Economy").alias("bookings_premium_eco"),
            count_if(fare == "Economy").alias("bookings_economy"),
            count_if(F.col("ancillary_revenue_usd") > 0).alias("bookings_with_ancillary"),
        )
        typ = F.col("txn_type")
        miles = F.col("miles_amount").cast("bigint")
        ly = loyalty_rows(s).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("loyalty_txn_count"),
            count_if(typ == "Earn").alias("earn_event_count"),
            count_if(typ == "Redeem").alias("redeem_event_count"),
            F.sum(F.when(typ == "Earn", miles)).alias("miles_earned"),
            F.sum(F.when(typ == "Redeem", F.abs(miles))).alias("miles_redeemed"),
            F.max("txn_date").alias("last_loyalty_activity_date"),
        )
        tk = s.support_tickets.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("support_ticket_count"),
            count_if(F.col("severity") == "High").alias("high_severity_tickets"),
        )
        c = s.customers.select(
            "customer_id", "customer_segment", "loyalty_tier", "country", "signup_date"
        )
        c = c.join(bk, "customer_id", "left").join(ly, "customer_id", "left").join(tk, "customer_id", "left")
        zero_counts = [
            "total_bookings", "bookings_business", "bookings_premium_eco", "bookings_economy",
            "bookings_with_ancillary", "loyalty_txn_count", "earn_event_count",
            "redeem_event_count", "miles_earned", "miles_redeemed", "support_ticket_count",
            "high_severity_tickets",
        ]
        c = c.withColumns({col: F.coalesce(F.col(col), F.lit(0)).cast("bigint") for col in zero_counts})
        c = c.withColumns({
            "lifetime_revenue_usd": F.coalesce(F.col("rev_cents"), F.lit(0)) / 100.0,
            "lifetime_ticket_revenue_usd": F.coalesce(F.col("ticket_cents"), F.lit(0)) / 100.0,
            "lifetime_ancillary_revenue_usd": F.coalesce(F.col("anc_cents"), F.lit(0)) / 100.0,
            "has_loyalty_activity": F.col("loyalty_txn_count") > 0,
            "earn_events_per_booking": ratio(F.col("earn_event_count"), F.col("total_bookings")),
            "personal_ancillary_attach_rate": ratio(F.col("bookings_with_ancillary"), F.col("total_bookings")),
            "is_premium_loyalty": F.coalesce(F.col("loyalty_tier").isin("Silver", "Gold"), F.lit(False)),
            "is_high_value_segment": F.coalesce(F.col("customer_segment").isin("Business", "Premium"), F.lit(False)),
        })
        return c.select(*DIM_CUSTOMER_COLUMNS)

    return src.model("dim_customer", build)
