"""How each route-month's revenue moved after month-end as late booking corrections arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numeric import cents
from skyledger.plans.core import REVENUE_STATUSES
from skyledger.sources.catalog import Sources


def booking_versions(src: Sources) -> DataFrame:
    """Every version of every booking with the period in which it was current.

    valid_to is when the next version replaced it, NULL for current bookings.
    """
    later = Window.partitionBy("booking_id").orderBy("updated_at")
    versions = src.bookings.dropDuplicates(["booking_id", "updated_at"]).withColumn("valid_to", F.lead("updated_at").over(later))
    return versions.withColumnRenamed("updated_at", "valid_from")


def revenue_restatement(src: Sources, versions: DataFrame | None = None) -> DataFrame:
    """Passengers and revenue of each route and flight month as they stood at its end and at every later month-end.

    A version adds its revenue in the month in which it became current and takes
    it back in the month in which it was replaced, so one pass over ``versions``
    (by default those of ``src``) and a running sum give all month-ends.
    """
    versions = booking_versions(src) if versions is None else versions
    month = F.trunc("flight_date", "month").alias("month_start")
    flights = src.flights.select("flight_id", "route_id", month)
    last = src.bookings.agg(F.max("updated_at").cast("date").alias("last"))
    ends = F.sequence("month_start", F.greatest("month_start", F.trunc("last", "month")), F.expr("interval 1 month"))
    months = flights.select("route_id", "month_start").distinct().crossJoin(F.broadcast(last))
    grid = months.select("route_id", "month_start", F.explode(ends).alias("at"))
    revenue = F.coalesce(cents(F.col("ticket_price_usd")), F.lit(0)) + F.coalesce(cents(F.col("ancillary_revenue_usd")), F.lit(0))
    steps = F.array(
        F.struct(F.col("valid_from").alias("moment"), F.lit(1).alias("sign")), F.struct(F.col("valid_to").alias("moment"), F.lit(-1).alias("sign"))
    )
    moves = (
        versions.where(F.col("booking_status").isin(REVENUE_STATUSES))
        .select("flight_id", revenue.alias("cents"), F.inline(steps)).where("moment is not null")
        .join(flights, "flight_id")
        .groupBy("route_id", "month_start", F.greatest("month_start", F.trunc("moment", "month")).alias("at"))
        .agg(F.sum("sign").alias("pax"), F.sum(F.col("sign") * F.col("cents")).alias("cents"))
    )
    route_month = Window.partitionBy("route_id", "month_start").orderBy("at")
    stood = grid.join(moves, ["route_id", "month_start", "at"], "left").select(
        "route_id", "month_start", F.last_day("at").alias("as_of"),
        *[F.coalesce(F.sum(c).over(route_month), F.lit(0)).alias(c) for c in ["pax", "cents"]],
    )
    first = F.first("cents").over(Window.partitionBy("route_id", "month_start").orderBy("as_of"))
    return stood.select(
        "route_id", "month_start", "as_of", "pax", (F.col("cents") / 100.0).alias("revenue_usd"),
        ((F.col("cents") - first) / 100.0).alias("change_usd"),
    )
