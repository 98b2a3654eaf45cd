"""Declared schemas of the twelve raw sources.

Sources are always read with these schemas, never inferred, so a feed that
changes a column's name or type is caught at the edge instead of silently
flowing into the marts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, DT, TS = StringType(), IntegerType(), DoubleType(), DateType(), TimestampNTZType()

AIRPORTS = _schema(
    ("airport_code", S), ("airport_name", S), ("city", S), ("country", S),
    ("timezone", S), ("latitude", D), ("longitude", D),
)
ROUTES = _schema(
    ("route_id", S), ("origin_airport_code", S), ("destination_airport_code", S),
    ("route_type", S), ("distance_km", I), ("block_time_min", I),
)
AIRCRAFT_FLEET = _schema(
    ("aircraft_type", S), ("manufacturer", S), ("seats_total", I), ("seats_business", I),
    ("seats_premium_eco", I), ("seats_economy", I), ("fuel_burn_kg_per_hour", I),
    ("cost_per_block_hour_usd", I), ("crew_cost_per_hour_usd", I),
    ("introduced_year", I), ("fleet_count", I),
)
FUEL_PRICES_MONTHLY = _schema(
    ("year_month", S), ("jet_fuel_usd_per_kg", D), ("jet_fuel_usd_per_gallon", D),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("gender", S),
    ("birth_date", S), ("country", S), ("city", S), ("customer_segment", S),
    ("loyalty_tier", S), ("signup_date", DT), ("preferred_channel", S),
)
FLIGHTS = _schema(
    ("flight_id", S), ("flight_number", S), ("route_id", S), ("flight_date", DT),
    ("scheduled_departure", S), ("actual_departure", S), ("scheduled_arrival", S),
    ("actual_arrival", S), ("aircraft_type", S), ("seat_capacity", I),
    ("flight_status", S), ("delay_min", I),
)
BOOKINGS = _schema(
    ("booking_id", S), ("customer_id", S), ("flight_id", S), ("booking_date", DT),
    ("fare_class", S), ("fare_family", S), ("booking_channel", S), ("booking_status", S),
    ("ticket_price_usd", D), ("ancillary_revenue_usd", D), ("updated_at", TS),
)
ANCILLARY_PURCHASES = _schema(
    ("ancillary_purchase_id", S), ("booking_id", S), ("item_id", S), ("item_type", S),
    ("item_name", S), ("quantity", I), ("unit_price_usd", D), ("total_price_usd", D),
)
LOYALTY_TRANSACTIONS = _schema(
    ("loyalty_txn_id", S), ("customer_id", S), ("txn_date", DT), ("txn_type", S),
    ("miles_amount", I), ("related_booking_id", S), ("description", S),
)
DISRUPTION_LOG = _schema(
    ("disruption_id", S), ("flight_id", S), ("root_cause", S), ("sub_cause", S),
    ("description", S), ("recovery_action", S),
)
SUPPORT_TICKETS = _schema(
    ("ticket_id", S), ("customer_id", S), ("related_booking_id", S),
    ("related_flight_id", S), ("open_date", DT), ("close_date", DT), ("channel", S),
    ("category", S), ("severity", S), ("status", S), ("resolution_hours", D),
)
CUSTOMER_REVIEWS = _schema(
    ("review_id", S), ("booking_id", S), ("customer_id", S), ("flight_id", S),
    ("review_date", DT), ("rating", I), ("review_text", S), ("language", S), ("topics", S),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "airports": AIRPORTS,
    "routes": ROUTES,
    "aircraft_fleet": AIRCRAFT_FLEET,
    "fuel_prices_monthly": FUEL_PRICES_MONTHLY,
    "customers": CUSTOMERS,
    "flights": FLIGHTS,
    "bookings": BOOKINGS,
    "ancillary_purchases": ANCILLARY_PURCHASES,
    "loyalty_transactions": LOYALTY_TRANSACTIONS,
    "disruption_log": DISRUPTION_LOG,
    "support_tickets": SUPPORT_TICKETS,
    "customer_reviews": CUSTOMER_REVIEWS,
}

# Personal columns that never leave the staging layer.
CUSTOMER_PERSONAL_COLUMNS = (
    "first_name", "last_name", "gender", "birth_date", "city", "preferred_channel",
)
