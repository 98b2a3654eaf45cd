"""Labels of the parts that large warehouse tables are cut into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 16


def month_part(date: str) -> Column:
    """Label of the month that a row belongs to; rows of unknown flights share one."""
    return F.coalesce(F.date_format(date, "'m'yyyy-MM"), F.lit("none"))


def bucket_part(key: str) -> Column:
    return F.concat(F.lit("b"), F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string"))
