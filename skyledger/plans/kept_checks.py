"""Failure counts that the warehouse keeps, so that a refresh checks only what changed.

Counts are kept by part: flight invariants by flight month, booking checks by
bucket of the booking id, and checks of raw rows as one sum, to which new rows
add theirs.  Foreign keys without a parent are kept as such, since the parent
may arrive later.  The quality report adds everything up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.core import current_bookings
from skyledger.plans.facts import fct_flights
from skyledger.plans.parts import bucket_part, month_part
from skyledger.plans.quality import (
    broken_invariants,
    check_report,
    counted_keys,
    dq_reconcile_ancillary,
    missing_key_counts,
    missing_keys,
    parent_keys,
    unique_values,
    value_check_counts,
)
from skyledger.sources.catalog import Sources

#: The part with the sums over raw rows.
RAW_ROWS = "rows"
ITEM = ["check_type", "table_name", "column_name"]
VALUE = ["table_name", "column_name", "value"]


def _counted(failing: DataFrame, scope: Column, check_type: str, table: Column, column: Column) -> DataFrame:
    items = [scope.alias("scope"), F.lit(check_type).alias("check_type"), table.alias("table_name"), column.alias("column_name")]
    return failing.groupBy(*items).agg(F.count("*").alias("failures"))


def flight_failures(src: Sources) -> DataFrame:
    """Broken flight invariants by month."""
    broken = broken_invariants(fct_flights(src), "fct_flights")
    return _counted(broken, month_part("flight_date"), "expression", F.lit("fct_flights"), F.col("check_name"))


def booking_failures(src: Sources) -> DataFrame:
    """Failures of current bookings, repeated ids and unequal purchase sums among them, by bucket."""
    bookings, bucket, table = current_bookings(src), bucket_part("booking_id"), F.lit("bookings")
    repeated = bookings.where("booking_id is not null").groupBy("booking_id").count().where("count > 1")
    return (
        _counted(broken_invariants(bookings, "bookings"), bucket, "expression", table, F.col("check_name"))
        .union(_counted(repeated, bucket, "unique", table, F.lit("booking_id")))
        .union(_counted(dq_reconcile_ancillary(src), bucket, "reconcile", table, F.lit("ancillary_revenue_usd")))
    )


def row_failures(src: Sources, new: Sources | None = None) -> DataFrame:
    """Failures of all raw rows, or those that the rows of ``new`` add to the others of ``src``.

    A value counts once, when its second row arrives.  Only values among the
    new rows are looked up in the older ones.
    """
    rows = new or src
    counts = unique_values(rows).where("table_name != 'bookings'").groupBy(*VALUE).agg(F.count("*").alias("arrived"))
    if new is None:
        repeated = counts.where("arrived > 1")
    else:
        held = unique_values(src).where("table_name != 'bookings'").join(counts, VALUE, "left_semi")
        present = held.groupBy(*VALUE).agg(F.count("*").alias("present"))
        repeated = present.join(counts, VALUE).where("present > 1 and present - arrived <= 1")
    scope, purchases = F.lit(RAW_ROWS), "ancillary_purchases"
    return (
        value_check_counts(rows).select(scope.alias("scope"), *ITEM, "failures")
        .union(_counted(repeated, scope, "unique", F.col("table_name"), F.col("column_name")))
        .union(_counted(broken_invariants(rows.table(purchases), purchases), scope, "expression", F.lit(purchases), F.col("check_name")))
    )


def check_failures(src: Sources) -> DataFrame:
    """All kept counts (scope, check_type, table_name, column_name, failures) but those of foreign keys."""
    return reduce(DataFrame.union, [flight_failures(src), booking_failures(src), row_failures(src)])


def still_missing(src: Sources, new: Sources, missing: DataFrame) -> DataFrame:
    """Foreign keys without a parent, from those ``missing`` before and those of the ``new`` rows.

    Parents are cut down to the keys in question before they are shuffled.
    """
    item = ["table_name", "column_name", "parent", "value"]
    keys = missing.select(*item, "failures").union(counted_keys(new).select(*item, "failures"))
    keys = keys.groupBy(*item).agg(F.sum("failures").alias("failures"))
    found = parent_keys(src).join(keys, ["parent", "value"], "left_semi").distinct()
    return keys.join(found, ["parent", "value"], "left_anti")


def kept_report(src: Sources) -> DataFrame:
    """The quality report from kept counts; equals ``quality.dq_report`` over all rows."""

    def build(s: Sources) -> DataFrame:
        counts = s.model("check_failures", check_failures).select(*ITEM, "failures")
        return check_report(counts.union(missing_key_counts(s.model("missing_keys", missing_keys))))

    return src.model("dq_report", build)
