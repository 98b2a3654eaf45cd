"""Change-feed operators: current version per key and exact-copy removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], version_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col``.

    Rows equal in key and version are copies, so which copy survives does not
    matter.  Rows meet their key first and are sorted once, after that shuffle:
    few rows are superseded, so sorting all of them before it as well costs more
    than it saves.  Keys are unique booking ids and similar, so no key is hot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return (
        df.repartition(*keys)
        .withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (NULLs compare equal), partial-aggregated per map task."""
    return df.distinct()
