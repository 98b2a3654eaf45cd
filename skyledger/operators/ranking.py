"""Top-k per group and global top-k with a deterministic tie-break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """First ``k`` rows of each group in ``order`` with their 1-based rank.

    ``row_number() <= k`` becomes a WindowGroupLimit, so every map task keeps
    at most ``k`` rows per group before the shuffle: a hot group costs k rows
    of network traffic per task, not its full size.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top-k: planned as TakeOrderedAndProject (k rows per task, then k)."""
    return df.orderBy(*order).limit(k)
