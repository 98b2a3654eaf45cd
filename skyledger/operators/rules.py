"""Rule cohorts: named conditions that filter rows and stay as evidence columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_rule(df: DataFrame, conditions: dict[str, Column], flag: str) -> DataFrame:
    """Keep rows where every condition is true and record each as a boolean column.

    A NULL condition keeps nothing (SQL filter semantics).  Each condition is
    defined once and reused for both the filter and its evidence flag.
    """
    all_true = reduce(lambda a, b: a & b, conditions.values())
    out = df.filter(all_true)
    flags = {name: F.coalesce(cond, F.lit(False)) for name, cond in conditions.items()}
    return out.withColumns({**flags, flag: F.lit(True)})


def all_of(conds: list[Column]) -> Column:
    """Conjunction of optional filters; TRUE for an empty list."""
    return reduce(lambda a, b: a & b, conds, F.lit(True))
