"""Per-flight operating cost allocation.

Cost lines come from the route's block time, the aircraft type's fuel burn
and crew rate, the month's fuel price, the route type's airport fee and the
flight's seat capacity.  All arithmetic is exact decimal and each line is
rounded to cents half away from zero, so the total is the sum of the
printed parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.catalog import Sources

# Airport and handling fee per departure by route type, USD (exact, case-sensitive).
AIRPORT_FEE_USD = {"Domestic": 450, "Regional": 1200, "International": 5000}
# Navigation fee: 0.15 USD per km per 100 seats.  Handling: 250 USD per 100 seats.
NAV_FEE_PER_KM_PER_100_SEATS = "0.15"
HANDLING_PER_100_SEATS = 250

COST_COLUMNS = [
    "fuel_cost_usd", "crew_cost_usd", "airport_fees_usd", "nav_fees_usd",
    "handling_cost_usd", "total_operating_cost_usd",
]


def _dec(c: Column, scale: int = 6) -> Column:
    return c.cast(f"decimal(20,{scale})")


def _to_cents(c: Column) -> Column:
    """Round an exact decimal to cents, half away from zero."""
    return F.round(c, 2).cast("decimal(18,2)")


def costed_flights(src: Sources) -> DataFrame:
    """Flights with the five cost lines (decimal(18,2)) and their total.

    The lookup tables (routes, aircraft_fleet, fuel_prices_monthly) are
    small and fixed in size; their Parquet scans fall under the broadcast
    threshold, so the flights side is never shuffled for these lookups.
    """

    def build(s: Sources) -> DataFrame:
        routes = s.routes.select("route_id", "route_type", "distance_km", "block_time_min")
        fleet = s.aircraft_fleet.select(
            "aircraft_type", "fuel_burn_kg_per_hour", "crew_cost_per_hour_usd"
        )
        fuel = s.fuel_prices_monthly.select("year_month", "jet_fuel_usd_per_kg")
        f = (
            s.flights.withColumn("year_month", F.date_format("flight_date", "yyyy-MM"))
            .join(routes, "route_id", "left")
            .join(fleet, "aircraft_type", "left")
            .join(fuel, "year_month", "left")
        )
        minutes = _dec(F.col("block_time_min"), 0)
        fuel_cost = _to_cents(
            minutes * _dec(F.col("fuel_burn_kg_per_hour"), 0)
            * _dec(F.col("jet_fuel_usd_per_kg"), 6) / F.lit(60)
        )
        crew_cost = _to_cents(minutes * _dec(F.col("crew_cost_per_hour_usd"), 0) / F.lit(60))
        fee = F.lit(None).cast("decimal(18,2)")
        for route_type, usd in AIRPORT_FEE_USD.items():
            fee = F.when(F.col("route_type") == route_type, F.lit(usd).cast("decimal(18,2)")).otherwise(fee)
        seats = _dec(F.col("seat_capacity"), 0)
        nav = _to_cents(
            F.lit(NAV_FEE_PER_KM_PER_100_SEATS).cast("decimal(6,2)")
            * _dec(F.col("distance_km"), 0) * seats / F.lit(100)
        )
        handling = _to_cents(F.lit(HANDLING_PER_100_SEATS) * seats / F.lit(100))
        out = f.withColumns({
            "fuel_cost_usd": fuel_cost,
            "crew_cost_usd": crew_cost,
            "airport_fees_usd": fee,
            "nav_fees_usd": nav,
            "handling_cost_usd": handling,
        })
        total = (
            F.col("fuel_cost_usd") + F.col("crew_cost_usd") + F.col("airport_fees_usd")
            + F.col("nav_fees_usd") + F.col("handling_cost_usd")
        )
        return out.withColumn("total_operating_cost_usd", total.cast("decimal(18,2)"))

    return src.model("costed_flights", build)


def flight_cost_allocation(src: Sources) -> DataFrame:
    """One row per flight with its five cost lines and total, in USD."""
    f = costed_flights(src)
    return f.select("flight_id", *[F.col(c).cast("double").alias(c) for c in COST_COLUMNS])
