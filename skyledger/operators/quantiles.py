"""Cohort quantile thresholds as a one-row DataFrame.

Rules compare every candidate with thresholds computed over a peer cohort.
The thresholds form a single row that is attached to the candidates with a
broadcast one-row cross join, so the candidate side is never shuffled.

Exact quantiles are a distributed selection, not a single-task sort: the
column's distinct values with their counts are range-partitioned, each
range computes running counts locally, the per-range totals (one row per
range) give each range its offset, and the value(s) holding the wanted
ranks are picked out.  No task ever holds more than one range of distinct
values, however large the cohort or however many rows share one value.
The ranges are stored before they are used: both the running counts and the
totals must see the same ones, and Spark may cut them anew in each use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_dir

# Accuracy of the approximate variant: rank error at most n / 10 000.
APPROX_ACCURACY = 10_000


def approx_quantile(c: Column, p: float) -> Column:
    """Sketch-based quantile of ``c`` at ``p``: a member of the column whose rank is
    within n / APPROX_ACCURACY of p·(n−1), with bounded memory per task."""
    return F.percentile_approx(c, F.lit(p), F.lit(APPROX_ACCURACY)).cast("double")


def exact_quantiles(df: DataFrame, specs: dict[str, tuple[Column, float]], ranges: int | None = None) -> DataFrame:
    """One row with, per ``name -> (column, p)``, the continuous quantile of the column at ``p``.

    Linear interpolation between the order statistics at ranks floor(p·(n−1))
    and ceil(p·(n−1)) (0-based) of the column's non-NULL values:
    lo + (hi − lo)·frac; NULL when the column has no values.  All columns are
    stacked as (k, value) rows so that every threshold is found in the same
    few distributed steps.
    """
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("k"), c.cast("double").alias("v")) for i, (c, _) in enumerate(specs.values())
        ])).alias("s")
    ).select("s.k", "s.v").filter(F.col("v").isNotNull())
    counts = stacked.groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
    return quantiles_of_counts(counts, {name: p for name, (_, p) in specs.items()}, ranges)


def quantiles_of_counts(counts: DataFrame, wanted: dict[str, float], ranges: int | None = None) -> DataFrame:
    """``exact_quantiles`` from counted values: ``counts`` holds (k, v, c), k the place of ``name -> p`` in ``wanted``."""
    spark = counts.sparkSession
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = counts.repartitionByRange(parts, "k", "v").withColumn("r", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("r", "k").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("local_before", F.coalesce(F.sum("c").over(before), F.lit(0)))
    totals = ranged.groupBy("r", "k").agg(F.sum("c").alias("t"))
    earlier = Window.partitionBy("k").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    p_of_k = F.element_at(F.array(*[F.lit(float(p)) for p in wanted.values()]), F.col("k") + 1)
    pos = (F.col("n") - 1) * p_of_k
    target = totals.select(
        "r", "k",
        F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("offset"),
        F.sum("t").over(Window.partitionBy("k")).alias("n"),
    ).select("r", "k", "offset", F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"), (pos - F.floor(pos)).alias("frac"))
    ranked = local.join(F.broadcast(target), ["r", "k"]).withColumn("first", F.col("offset") + F.col("local_before"))

    def holds(rank: str) -> Column:
        return (F.col("first") <= F.col(rank)) & (F.col(rank) < F.col("first") + F.col("c"))

    picked = ranked.filter(holds("lo") | holds("hi")).groupBy("k").agg(
        F.max(F.when(holds("lo"), F.col("v"))).alias("v_lo"),
        F.max(F.when(holds("hi"), F.col("v"))).alias("v_hi"),
        F.max("frac").alias("frac"),
    )
    value = F.when(F.col("frac") == 0, F.col("v_lo")).otherwise(
        F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    )
    return picked.agg(*[F.max(F.when(F.col("k") == i, value)).alias(name) for i, name in enumerate(wanted)])


def exact_quantile(df: DataFrame, c: Column, p: float, name: str, ranges: int | None = None) -> DataFrame:
    """One-row frame ``name``: the continuous quantile of ``c`` at ``p`` over ``df``."""
    return exact_quantiles(df, {name: (c, p)}, ranges)


def value_band(value: Column) -> Column:
    """Number of the band that holds ``value``: about 1.6 % wide, and rising with the value (NaN is in the top one)."""
    width = F.floor(F.log1p(F.least(F.abs(value), F.lit(1e300))) * 64)
    return F.when(value < 0, -width).otherwise(width)


def value_counts(df: DataFrame, measures: dict[str, Column], *by: Column) -> DataFrame:
    """How often each non-NULL value of each measure occurs, for each combination of ``by``: (by, measure, band, value, n).

    Such counts can be added up, so those of the changed rows alone keep quantiles up to date.
    """
    values = F.array(*[F.struct(F.lit(name).alias("measure"), c.cast("double").alias("value")) for name, c in measures.items()])
    rows = df.select(*by, F.inline(values)).where("value is not null").withColumn("band", value_band(F.col("value")))
    keys = [c for c in rows.columns if c not in ("measure", "band", "value")]
    return rows.groupBy(*keys, "measure", "band", "value").agg(F.count("*").alias("n"))


def kept_quantiles(values: DataFrame, bands: DataFrame, specs: dict[str, tuple[str, float]]) -> DataFrame:
    """One row with the exact quantile ``name -> (measure, p)`` of counted values.

    ``values`` holds (measure, band, value, n) and ``bands`` the sums (measure, band, n).
    The sums, some thousand rows a measure, tell which bands hold the wanted
    ranks; only these are read from ``values``, all others count as a whole.
    """
    spark = values.sparkSession
    wanted = spark.createDataFrame([(k, m, float(p)) for k, (m, p) in enumerate(specs.values())], "k int, measure string, p double")
    whole, so_far = Window.partitionBy("k"), Window.partitionBy("k").orderBy("band")
    position = (F.sum("n").over(whole) - 1) * F.col("p")
    ranked = (
        bands.groupBy("measure", "band").agg(F.sum("n").alias("n")).join(F.broadcast(wanted), "measure")
        .withColumns({"position": position, "end": F.sum("n").over(so_far)})
        .withColumns({"below": F.col("end") <= F.floor("position"), "above": F.col("end") - F.col("n") > F.ceil("position")})
    )
    opened = ranked.where("not below and not above").select("k", "measure", "band").collect()
    within = F.lit(False)
    for measure, band in {(r["measure"], r["band"]) for r in opened}:
        within = within | ((F.col("measure") == measure) & (F.col("band") == band))
    places = spark.createDataFrame([tuple(r) for r in opened], "k int, measure string, band bigint")
    inside = values.where(within).join(F.broadcast(places), ["measure", "band"]).select("k", F.col("value").alias("v"), "n")
    end = F.when(F.col("below"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    outside = ranked.where("below or above").select("k", end.alias("v"), "n")
    counts = inside.union(outside).groupBy("k", "v").agg(F.sum("n").alias("c"))
    return quantiles_of_counts(counts, {name: p for name, (_, p) in specs.items()})


def thresholds(cohort: DataFrame, specs: dict[str, tuple[Column, float]], exact: bool = True) -> DataFrame:
    """One row with a column per threshold ``name -> (column, p)`` over ``cohort``."""
    if not exact:
        return cohort.agg(*[approx_quantile(c, p).alias(name) for name, (c, p) in specs.items()])
    return exact_quantiles(cohort, specs)


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast nested-loop, 1 row)."""
    return df.crossJoin(F.broadcast(one_row))
