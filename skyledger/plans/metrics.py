"""Semantic metric layer: 26 metrics over the three facts.

Simple metrics are aggregates of one fact; ratio metrics divide two
aggregates after aggregation (NULL when the denominator is 0 or NULL); the
derived NPS proxy is promoter share minus detractor share.  Metrics of
different facts are aggregated separately and only then combined on the
shared dimension, so no fact's rows are multiplied by another's.

Every metric can also be answered from a daily store of measures that add up,
which is far smaller than the facts.

The combination is a union of the per-fact aggregates followed by a group
by the dimension: one small shuffle, NULL dimension values form their own
group, and no outer join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numeric import count_if, money_sum, ratio_nonzero
from skyledger.plans.facts import fct_bookings, fct_flights, fct_reviews_sentiment
from skyledger.sources.catalog import Sources

FLIGHT_MEASURES = {
    "total_revenue_usd": lambda: money_sum(F.col("total_revenue_usd")),
    "total_operating_cost_usd": lambda: money_sum(F.col("total_operating_cost_usd")),
    "margin_usd": lambda: money_sum(F.col("margin_usd")),
    "ask": lambda: F.sum("ask"),
    "rpk": lambda: F.sum("rpk"),
    "flights_count": lambda: F.count(F.lit(1)),
    "on_time_flights": lambda: count_if(F.col("is_on_time")),
    "cancelled_flights": lambda: count_if(F.col("is_cancelled")),
}
BOOKING_MEASURES = {
    "bookings_count": lambda: F.count(F.lit(1)),
    "bookings_with_ancillary": lambda: count_if(F.col("has_any_ancillary")),
    "ancillary_revenue_usd": lambda: money_sum(F.col("ancillary_revenue_usd")),
}
REVIEW_MEASURES = {
    "reviews_count": lambda: F.count(F.lit(1)),
    "average_review_rating": lambda: F.avg("rating"),
    "promoter_count": lambda: count_if(F.col("is_promoter")),
    "detractor_count": lambda: count_if(F.col("is_detractor")),
}
MEASURE_TYPES = {
    **{k: "double" for k in ["total_revenue_usd", "total_operating_cost_usd", "margin_usd",
                               "ancillary_revenue_usd", "average_review_rating"]},
}

RATIOS: dict[str, tuple[str, str]] = {
    "route_margin_pct": ("margin_usd", "total_revenue_usd"),
    "load_factor": ("rpk", "ask"),
    "rask": ("total_revenue_usd", "ask"),
    "cask": ("total_operating_cost_usd", "ask"),
    "on_time_performance": ("on_time_flights", "flights_count"),
    "cancellation_rate": ("cancelled_flights", "flights_count"),
    "ancillary_attach_rate": ("bookings_with_ancillary", "bookings_count"),
    "arpu_ancillary_usd": ("ancillary_revenue_usd", "bookings_count"),
    "promoter_share": ("promoter_count", "reviews_count"),
    "detractor_share": ("detractor_count", "reviews_count"),
}
MEASURE_ORDER = [*FLIGHT_MEASURES, *BOOKING_MEASURES, *REVIEW_MEASURES]
METRIC_ORDER = [*MEASURE_ORDER, *RATIOS, "nps_proxy"]
FLIGHT_METRICS = [*FLIGHT_MEASURES, *(name for name, (num, _) in RATIOS.items() if num in FLIGHT_MEASURES)]


class Fact(NamedTuple):
    """A fact with its measures, the date that places its rows in time, and the dimensions it can be grouped by."""

    name: str
    rows: Callable[[Sources], DataFrame]
    date: str
    dimensions: tuple[str, ...]
    measures: dict


FACTS = [
    Fact("flights", fct_flights, "flight_date", ("route_id", "flight_status", "aircraft_type"), FLIGHT_MEASURES),
    Fact("bookings", fct_bookings, "booking_date", ("route_id", "fare_class", "fare_family", "booking_channel"), BOOKING_MEASURES),
    Fact("reviews", fct_reviews_sentiment, "review_date", ("route_id", "sentiment_bucket"), REVIEW_MEASURES),
]
GRAINS = ["day", "week", "month", "quarter", "year"]

# The daily store keeps measures that add up: a mean is kept as its sum and its count.
DAILY_STORE = "metrics_daily_store"
MEAN_PARTS = {"rating_sum": lambda: F.sum("rating").cast("bigint"), "rated_reviews": lambda: F.count("rating")}
DAILY_MEASURES = [m for name in MEASURE_ORDER for m in (MEAN_PARTS if name == "average_review_rating" else [name])]
DAILY_DIMENSIONS = ["route_id", "flight_status", "aircraft_type", "fare_class", "fare_family", "booking_channel", "sentiment_bucket"]


def daily_measures(src: Sources) -> DataFrame:
    """Additive measures per fact, day and combination of that fact's dimensions; see ``answered_from``."""
    parts = []
    for fact in FACTS:
        measures = {m: fn for m, fn in (fact.measures | (MEAN_PARTS if "average_review_rating" in fact.measures else {})).items() if m in DAILY_MEASURES}
        rows = fact.rows(src).groupBy(F.col(fact.date).alias("metric_date"), *fact.dimensions)
        day = rows.agg(*[fn().alias(m) for m, fn in measures.items()])
        parts.append(day.select(
            F.lit(fact.name).alias("fact"), "metric_date",
            *[(F.col(d) if d in fact.dimensions else F.lit(None)).cast("string").alias(d) for d in DAILY_DIMENSIONS],
            *[(F.col(m) if m in measures else F.lit(None)).cast(_measure_type(m)).alias(m) for m in DAILY_MEASURES],
        ))
    return reduce(DataFrame.union, parts)


def answered_from(spark: SparkSession, store: DataFrame) -> Sources:
    """Sources for which every metric function here takes its answer from a daily store, without any fact."""
    src = Sources.from_frames(spark, {})
    src.memo[DAILY_STORE] = store
    return src


def _stored_measure(name: str) -> Callable[[], Column]:
    if name == "average_review_rating":
        return lambda: ratio_nonzero(F.sum("rating_sum"), F.sum("rated_reviews"))
    if _measure_type(name) == "double":
        return lambda: money_sum(F.col(name))
    return lambda: F.sum(name) if name in ("ask", "rpk") else F.coalesce(F.sum(name), F.lit(0))


def _rows_and_measures(src: Sources, fact: Fact) -> tuple[DataFrame, dict]:
    """A fact's rows, or its rows of a daily store where ``src`` has one, with the aggregates that suit them."""
    if DAILY_STORE not in src.memo:
        return fact.rows(src), fact.measures
    rows = src.memo[DAILY_STORE].where(F.col("fact") == fact.name).withColumnRenamed("metric_date", fact.date)
    return rows, {name: _stored_measure(name) for name in fact.measures}


def _measure_type(name: str) -> str:
    return MEASURE_TYPES.get(name, "bigint")


def _aggregate(fact: DataFrame, dims: list[Column], measures: dict, dim_names: list[str]) -> DataFrame:
    """Aggregate one fact to the dimension and pad the other facts' measures with NULL."""
    g = fact.groupBy(*dims).agg(*[fn().alias(name) for name, fn in measures.items()])
    return g.select(
        *dim_names,
        *[
            (F.col(m) if m in measures else F.lit(None)).cast(_measure_type(m)).alias(m)
            for m in MEASURE_ORDER
        ],
    )


def with_ratios(df: DataFrame) -> DataFrame:
    """Ratio and derived metrics computed from the aggregated measures."""
    df = df.withColumns({name: ratio_nonzero(F.col(num), F.col(den)) for name, (num, den) in RATIOS.items()})
    return df.withColumn("nps_proxy", F.col("promoter_share") - F.col("detractor_share"))


def metrics_by(src: Sources, flight_dim: Column | None, booking_dim: Column | None,
               review_dim: Column | None, dim_name: str | None) -> DataFrame:
    """All 26 metrics grouped by one dimension (or over everything when ``dim_name`` is None)."""
    names = [dim_name] if dim_name else []
    parts = []
    for fact, dim in zip(FACTS, [flight_dim, booking_dim, review_dim], strict=True):
        rows, measures = _rows_and_measures(src, fact)
        parts.append(_aggregate(rows, [dim.alias(dim_name)] if dim_name else [], measures, names))
    return _combine(parts, names).select(*names, *METRIC_ORDER)


def _combine(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """One row per group from the aggregates of several facts, with ratios; NULL groups meet each other."""
    united = reduce(DataFrame.unionByName, parts)
    return with_ratios(united.groupBy(*names).agg(*[F.max(m).alias(m) for m in MEASURE_ORDER]))


def _measures_of(metric: str) -> set[str]:
    """The aggregates that a metric is made of."""
    if metric == "nps_proxy":
        return _measures_of("promoter_share") | _measures_of("detractor_share")
    if metric not in METRIC_ORDER:
        raise ValueError(f"unknown metric {metric!r}; choose from {METRIC_ORDER}")
    return set(RATIOS.get(metric, (metric,)))


def metrics_query(
    src: Sources,
    metrics: Collection[str] = FLIGHT_METRICS,
    dimensions: Collection[str] = ("route_id", "aircraft_type"),
    grain: str | None = "quarter",
    where: dict[str, Collection] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Chosen metrics per group of ``dimensions`` and, with a ``grain``, per period_start.

    ``where`` gives the values allowed for a dimension (None stands for NULL);
    ``start`` and ``end``, both inclusive, bound each fact's own date.  Only the
    facts that the metrics need are read, each filtered and aggregated alone.  A
    dimension that one of them lacks is an error.  By default: flight metrics per
    route, aircraft type and quarter.
    """
    if grain is not None and grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {GRAINS}")
    needed = set().union(*map(_measures_of, metrics))
    names = [*dimensions, *(["period_start"] if grain else [])]
    parts = []
    for fact in FACTS:
        if not needed & set(fact.measures):
            continue
        if missing := {*dimensions, *(where or {})} - set(fact.dimensions):
            raise ValueError(f"{sorted(missing)} cannot group or filter {sorted(needed & set(fact.measures))}")
        rows, measures = _rows_and_measures(src, fact)
        for name, allowed in (where or {}).items():
            rows = rows.where(reduce(Column.__or__, (F.col(name).eqNullSafe(v) for v in allowed), F.lit(False)))
        if start:
            rows = rows.where(F.col(fact.date) >= F.lit(start))
        if end:
            rows = rows.where(F.col(fact.date) <= F.lit(end))
        period = [F.date_trunc(grain, fact.date).cast("date").alias("period_start")] if grain else []
        parts.append(_aggregate(rows, [*map(F.col, dimensions), *period], measures, names))
    if not parts:
        raise ValueError("choose at least one metric")
    return _combine(parts, names).select(*names, *metrics)


def metrics_by_route(src: Sources) -> DataFrame:
    """All metrics per route (NULL route from unknown flights is its own row) plus RASK − CASK."""
    r = F.col("route_id")
    m = metrics_by(src, r, r, r, "route_id")
    return m.withColumn("rask_cask_spread", F.col("rask") - F.col("cask"))


def metrics_by_month(src: Sources) -> DataFrame:
    """All metrics per calendar month, each fact on its own date."""
    return metrics_by(
        src,
        F.trunc("flight_date", "month"),
        F.trunc("booking_date", "month"),
        F.trunc("review_date", "month"),
        "month_start",
    )


def metrics_network(src: Sources) -> DataFrame:
    """All metrics for the whole network in one row."""
    return metrics_by(src, None, None, None, None)


def metrics_by_fare_class(src: Sources) -> DataFrame:
    """Booking metrics and their ratios per fare class."""
    rows, measures = _rows_and_measures(src, FACTS[1])
    g = rows.groupBy("fare_class").agg(*[fn().alias(name) for name, fn in measures.items()])
    return g.select(
        "fare_class", *BOOKING_MEASURES,
        ratio_nonzero(F.col("bookings_with_ancillary"), F.col("bookings_count")).alias("ancillary_attach_rate"),
        ratio_nonzero(F.col("ancillary_revenue_usd"), F.col("bookings_count")).alias("arpu_ancillary_usd"),
    )


def metrics_by_sentiment(src: Sources) -> DataFrame:
    """Review metrics per sentiment bucket."""
    rows, measures = _rows_and_measures(src, FACTS[2])
    return rows.groupBy("sentiment_bucket").agg(*[fn().alias(name) for name, fn in measures.items()])
