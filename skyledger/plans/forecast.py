"""Weekly passenger demand per route, forecast from the schedule.

Each scheduled flight is expected to fill its seats as its route did before the
cutoff.  Routes with little history lean on the network's average.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numeric import count_if
from skyledger.operators.quantiles import attach
from skyledger.plans.core import REVENUE_STATUSES
from skyledger.sources.catalog import Sources

WEEKS = 4
#: Seats at the network's average demand that every route's history starts with.
PRIOR_SEATS = 500


def _cutoff(src: Sources, cutoff: dt.date | None) -> DataFrame:
    if cutoff is not None:
        return src.spark.range(1).select(F.lit(cutoff).alias("cutoff"))
    return src.flights.agg(F.date_sub(F.max("flight_date"), 7 * WEEKS - 1).alias("cutoff"))


def flight_demand(src: Sources, day: DataFrame) -> DataFrame:
    """Passengers of each flight today and as known before the one-row ``day``'s cutoff.

    One aggregation finds both versions of a booking, so the feed is shuffled once.
    """
    version = F.struct("updated_at", "flight_id", "booking_status")
    versions = attach(src.bookings, day).groupBy("booking_id").agg(
        F.max(version).alias("now"),
        F.max(F.when(F.col("updated_at") < F.col("cutoff"), version)).alias("before"),
    )
    states = versions.select(F.explode(F.array(
        F.struct(F.lit(True).alias("final"), F.col("now").alias("b")),
        F.struct(F.lit(False).alias("final"), F.col("before").alias("b")),
    )).alias("s")).select("s.final", "s.b.flight_id", "s.b.booking_status")
    return states.where(F.col("booking_status").isin(REVENUE_STATUSES)).groupBy("flight_id").agg(
        count_if(F.col("final")).alias("pax"), count_if(~F.col("final")).alias("known_pax")
    )


def route_demand_forecast(src: Sources, cutoff: dt.date | None = None) -> DataFrame:
    """Forecast and actual passengers per route for each of the four weeks from ``cutoff``.

    The cutoff is 27 days before the last flight date by default.  The forecast
    uses the schedule and the bookings as they stood before the cutoff.
    """
    day = _cutoff(src, cutoff)
    schedule = src.flights.select("flight_id", "route_id", "flight_date", F.col("seat_capacity").cast("double").alias("seats"))
    flights = attach(schedule.join(flight_demand(src, day), "flight_id", "left"), day)
    past = F.col("flight_date") < F.col("cutoff")
    week = F.floor(F.datediff("flight_date", "cutoff") / 7).cast("int")
    # One row per route and week; week -1 stands for all flights before the cutoff.
    weekly = flights.groupBy("route_id", F.when(past, -1).otherwise(week).alias("week")).agg(
        F.sum("seats").alias("seats"),
        F.coalesce(F.sum("pax"), F.lit(0)).alias("pax"),
        F.coalesce(F.sum("known_pax"), F.lit(0)).alias("known_pax"),
    )
    history = weekly.where("week = -1")
    network = history.agg(F.coalesce(F.sum("known_pax") / F.sum("seats"), F.lit(0.0)).alias("fill"))
    prior = F.lit(PRIOR_SEATS)
    routes = attach(schedule.select("route_id").distinct().join(
        history.select("route_id", F.col("seats").alias("past_seats"), F.col("known_pax").alias("past_pax")), "route_id", "left"
    ), network).select(
        "route_id",
        ((F.coalesce("past_pax", F.lit(0)) + prior * F.col("fill")) / (F.coalesce("past_seats", F.lit(0.0)) + prior)).alias("fill"),
        F.explode(F.array(*map(F.lit, range(WEEKS)))).alias("week"),
    )
    return attach(routes.join(weekly.drop("known_pax"), ["route_id", "week"], "left"), day).select(
        "route_id",
        F.date_add("cutoff", F.col("week") * 7).alias("week_start"),
        F.coalesce(F.col("seats") * F.col("fill"), F.lit(0.0)).alias("forecast_pax"),
        F.coalesce("pax", F.lit(0)).cast("bigint").alias("actual_pax"),
    )
