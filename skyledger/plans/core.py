"""Shared building blocks: current bookings, purchase lines, flight context.

Every fact starts here.  The booking feed holds several versions per
booking; a booking's current state is its latest version.  Revenue counts
only current bookings that are Flown or Confirmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.latest import distinct_rows, latest_per_key
from skyledger.sources.catalog import Sources

REVENUE_STATUSES = ["Flown", "Confirmed"]


def current_bookings(src: Sources) -> DataFrame:
    """One row per booking_id: its version with the greatest updated_at."""
    return src.model(
        "current_bookings",
        lambda s: latest_per_key(s.bookings, "booking_id", "updated_at"),
    )


def revenue_bookings(src: Sources) -> DataFrame:
    """Current bookings that earn revenue (status Flown or Confirmed)."""
    return current_bookings(src).filter(F.col("booking_status").isin(REVENUE_STATUSES))


def purchase_lines(src: Sources) -> DataFrame:
    """Ancillary purchase lines with exact repeated rows removed, the lines of a booking side by side."""
    return src.model("purchase_lines", lambda s: distinct_rows(s.ancillary_purchases.repartition("booking_id")))


def loyalty_rows(src: Sources) -> DataFrame:
    """Loyalty transactions with exact repeated rows removed."""
    return src.model("loyalty_rows", lambda s: distinct_rows(s.loyalty_transactions))


def status_flags(df: DataFrame) -> DataFrame:
    """Add is_on_time, is_delayed (more than 15 minutes late) and is_cancelled; never NULL."""
    status = F.col("flight_status")
    return df.withColumns({
        "is_on_time": F.coalesce(status == "On Time", F.lit(False)),
        "is_delayed": F.coalesce((status == "Delayed") & (F.col("delay_min") > 15), F.lit(False)),
        "is_cancelled": F.coalesce(status == "Cancelled", F.lit(False)),
    })


def flight_context(src: Sources) -> DataFrame:
    """Flight rows as they appear in the flight fact, without the money columns.

    One row per flight and matching disruption row (a flight logged twice is
    two rows, as in fct_flights).  Bookings and reviews take their route,
    date, status and flags from here; joining this instead of fct_flights
    keeps the booking aggregation out of their plans.
    """

    def build(s: Sources) -> DataFrame:
        disruptions = s.disruption_log.select(
            "flight_id",
            F.col("root_cause").alias("disruption_root_cause"),
            F.col("sub_cause").alias("disruption_sub_cause"),
        )
        flights = s.flights.select(
            "flight_id", "route_id", "flight_date", "flight_status", "delay_min"
        )
        return status_flags(flights.join(disruptions, "flight_id", "left"))

    return src.model("flight_context", build)
