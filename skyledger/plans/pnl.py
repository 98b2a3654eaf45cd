"""Monthly route profit and loss, and per-route roll-ups of the flight fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numeric import count_if, money_sum, ratio, ratio_or_zero
from skyledger.plans.costing import COST_COLUMNS
from skyledger.plans.dims import dim_route
from skyledger.plans.facts import fct_flights
from skyledger.sources.catalog import Sources

MONEY_COLUMNS = [
    "ticket_revenue_usd", "ancillary_revenue_usd", "total_revenue_usd", *COST_COLUMNS, "margin_usd",
]

ROUTE_PNL_COLUMNS = [
    "route_id", "route_label", "origin_city", "destination_city", "route_type", "distance_km",
    "month_start", "year_month", "flights_count", "cancelled_count", "delayed_count",
    "on_time_count", "pax_count", "on_time_performance", "cancellation_rate", "ask", "rpk",
    "load_factor", "ticket_revenue_usd", "ancillary_revenue_usd", "total_revenue_usd",
    "yield_usd_per_rpk", "rask", "fuel_cost_usd", "crew_cost_usd", "airport_fees_usd",
    "nav_fees_usd", "handling_cost_usd", "total_operating_cost_usd", "cask", "margin_usd",
    "margin_pct",
]


def flight_totals(keys: list) -> list:
    """Aggregates of flight-fact rows shared by every route roll-up."""
    return [
        F.count(F.lit(1)).alias("flights_count"),
        count_if(F.col("is_cancelled")).alias("cancelled_count"),
        count_if(F.col("is_delayed")).alias("delayed_count"),
        count_if(F.col("is_on_time")).alias("on_time_count"),
        F.sum("pax_count").alias("pax_count"),
        F.sum("ask").alias("ask"),
        F.sum("rpk").alias("rpk"),
        *[money_sum(F.col(c)).alias(c) for c in MONEY_COLUMNS],
    ]


def route_pnl_monthly(src: Sources) -> DataFrame:
    """One row per route and calendar month of flight_date over the flight fact.

    The flight fact is aggregated first (partial aggregation absorbs the hub
    routes' skew), and only the small result meets the route dimension.
    """

    def build(s: Sources) -> DataFrame:
        f = fct_flights(s).withColumn("month_start", F.trunc("flight_date", "month"))
        g = f.groupBy("route_id", "month_start").agg(*flight_totals([]))
        g = g.withColumns({
            "year_month": F.date_format("month_start", "yyyy-MM"),
            "on_time_performance": F.col("on_time_count") / F.col("flights_count"),
            "cancellation_rate": F.col("cancelled_count") / F.col("flights_count"),
            "load_factor": ratio_or_zero(F.col("rpk"), F.col("ask")),
            "yield_usd_per_rpk": ratio(F.col("total_revenue_usd"), F.col("rpk")),
            "rask": ratio(F.col("total_revenue_usd"), F.col("ask")),
            "cask": ratio(F.col("total_operating_cost_usd"), F.col("ask")),
            "margin_pct": ratio(F.col("margin_usd"), F.col("total_revenue_usd")),
        })
        routes = dim_route(s).select(
            "route_id", "route_label", "origin_city", "destination_city", "route_type", "distance_km"
        )
        return g.join(routes, "route_id", "left").select(*ROUTE_PNL_COLUMNS)

    return src.model("route_pnl_monthly", build)


def route_totals(src: Sources) -> DataFrame:
    """The flight fact rolled up to one row per route (whole period)."""

    def build(s: Sources) -> DataFrame:
        return fct_flights(s).groupBy("route_id").agg(*flight_totals([]))

    return src.model("route_totals", build)
