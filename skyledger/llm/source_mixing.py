"""Mixing of sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all document rates that meet
it, entropy balancing takes those closest to even rates: their odds are tilted
exponentially by document size, ``rate = repeats / (1 + exp(-t * size))``.  The
tilt ``t`` of a source minimises a convex dual function, found by Newton steps.
The constraints of different sources share no document, so the dual splits by
source and sources are solved side by side.  Each needs only its documents'
counts by size, which Spark adds up before the shuffle.  Rates are then rounded
into whole copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.lineage import cut

WORD = r"[^\x20\x09-\x0D]+"
CELL = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: list[int], share: float, repeats: int) -> DataFrame:
    """Target words of each source (source, source_size).

    Sources by code point, null last, take the weights in turn.  A target that
    would exceed ``repeats`` times its source's size stops there, and the rest is
    shared by weight among the others, until none is above.  Works on one row a
    source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # Sources fill up in the order of size over weight; the first that the common level leaves open ends it.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    total = F.sum("source_size").over(all_rows)
    level = (share * total - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / (
        F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    open_level = F.when(level * F.col("weight") < repeats * F.col("source_size"), level)
    return ranked.withColumn("open", open_level).select(
        "source",
        "source_size",
        F.least(
            F.coalesce(F.max("open").over(all_rows) * F.col("weight"), (repeats * F.col("source_size")).cast("double")),
            (repeats * F.col("source_size")).cast("double"),
        ).alias("target"),
    )


def tilt(sizes: np.ndarray, counts: np.ndarray, target: float, repeats: int) -> np.ndarray:
    """Rates between 0 and ``repeats`` for each size, whose words add up to ``target``."""
    words = float(counts @ sizes)
    if target <= 0 or words <= 0:
        return np.zeros(len(sizes))
    if target >= repeats * words:
        return np.full(len(sizes), float(repeats))
    x = sizes * counts.sum() / words
    want = target * counts.sum() / words
    t, low, high = 0.0, -math.inf, math.inf
    for _ in range(200):
        rates = repeats / (1 + np.exp(-np.clip(t * x, -700, 700)))
        gap = float(counts @ (rates * x)) - want
        if abs(gap) <= 1e-12 * want:
            break
        low, high = (low, t) if gap > 0 else (t, high)
        slope = float(counts @ (rates * (1 - rates / repeats) * x * x))
        step = t - gap / slope if slope > 0 else math.nan
        # A Newton step that leaves the bracket of the root gives way to a wider or halved one.
        if not low < step < high:
            step = (low + high) / 2 if math.isfinite(low) and math.isfinite(high) else t * 2 + (1 if gap < 0 else -1)
        if step == t:
            break
        t = step
    return rates


def whole_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, repeats: int) -> np.ndarray:
    """Copies for all documents of each size together; words rounded off at one size carry over to the next smaller."""
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for i in np.argsort(-sizes):
        if sizes[i] > 0:
            wanted = rates[i] * counts[i] * sizes[i] + owed
            copies[i] = min(max(math.floor(wanted / sizes[i] + 0.5), 0), repeats * counts[i])
            owed = wanted - copies[i] * sizes[i]
    return copies


def mix_sources(
    docs: DataFrame, weights: list[int] = (5, 2, 1), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """Copies of each document (doc_id, text, source) for a mix of ``share`` times all words.

    Returns doc_id, size (words), source_size, target (its source's), copies (0
    to ``repeats``), taken (copies * size) and rate (before rounding).

    - Null and empty texts have size 0 and no copies; a null source is a source.
    - Documents of one source and size are told apart by a hash of doc_id and
      text, so reruns agree; repeated rows may differ in their copies.
    - An empty table gives an empty result; other columns are ignored.
    - Work for a source grows with its number of distinct sizes, not its rows.
    """
    sized = cut(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text").cast("string")).alias("size"),
            F.xxhash64("doc_id", "text").alias("draw"),
        )
    )
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    goals = targets(
        counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), list(weights), share, repeats
    )

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size", ignore_index=True)
        sizes, n = part["size"].to_numpy(np.float64), part["n"].to_numpy(np.float64)
        rates = tilt(sizes, n, float(part["target"].iloc[0]), repeats)
        return part.assign(rate=rates, total=whole_copies(sizes, n, rates, repeats))

    cells = (
        counts.join(goals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(solve, "source string, size long, n long, source_size long, target double, rate double, total long")
        .select(F.col("source").alias("of"), F.col("size").alias("at"), "n", "source_size", "target", "rate", "total")
    )
    # Cells bound how many documents of one source and size are ranked together.
    cell = F.pmod(F.col("draw"), F.ceil(F.col("n") / CELL))
    same = Window.partitionBy("source", "size", "cell")
    share_of_cell = F.col("total") * F.count("*").over(same) / F.col("n")
    dither = F.when(F.col("n") <= CELL, 0.5).otherwise(
        F.pmod(F.xxhash64("source", "size", "cell"), F.lit(1000)) / 1000
    )
    quota = F.floor(share_of_cell + dither)
    rank = F.row_number().over(same.orderBy("draw", "doc_id")) - 1
    members = F.count("*").over(same)
    return (
        sized.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("at")))
        .withColumn("cell", cell)
        .withColumn("quota", F.least(quota, repeats * members))
        .withColumn("copies", F.floor(F.col("quota") / members) + (rank < F.col("quota") % members).cast("long"))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")
    )
