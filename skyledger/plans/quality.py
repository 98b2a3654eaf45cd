"""Data-quality checks as DataFrames of failing rows, and the suite report.

Each check is a distributed filter, anti-join or aggregate over the whole
table; the report counts failures per checked item and lists passing items
too.  Checks never stop the job: failures are data, not exceptions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numeric import cents, count_if
from skyledger.plans.core import current_bookings
from skyledger.plans.facts import booking_purchases, fct_flights
from skyledger.sources.catalog import Sources
from skyledger.sources.schemas import SOURCE_SCHEMAS

# Required columns: the first column of every source, and review ratings.
NOT_NULL = [(t, SOURCE_SCHEMAS[t].fields[0].name) for t in SOURCE_SCHEMAS] + [("customer_reviews", "rating")]

# Columns that must hold each value once (booking_id is checked on current bookings).
UNIQUE = [
    (t, SOURCE_SCHEMAS[t].fields[0].name)
    for t in SOURCE_SCHEMAS if t != "bookings"
] + [("disruption_log", "flight_id"), ("bookings", "booking_id")]

# Allowed values per enumerated column (exact, case-sensitive; NULL passes).
ACCEPTED_VALUES = [
    ("routes", "route_type", ["Domestic", "Regional", "International"]),
    ("customers", "customer_segment", ["Budget", "Standard", "Business", "Premium"]),
    ("customers", "loyalty_tier", ["Explorer", "Silver", "Gold", "None"]),
    ("flights", "flight_status", ["On Time", "Delayed", "Cancelled"]),
    ("bookings", "fare_class", ["Economy", "Premium Economy", "Business"]),
    ("bookings", "booking_status", ["Confirmed", "Flown", "Cancelled", "No Show", "Changed"]),
    ("loyalty_transactions", "txn_type", ["Earn", "Redeem"]),
    ("disruption_log", "root_cause", ["Weather", "Technical", "Crew", "ATC", "Ground_Handling", "Other"]),
    ("customer_reviews", "rating", [1, 2, 3, 4, 5]),
]

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("routes", "origin_airport_code", "airports", "airport_code"),
    ("routes", "destination_airport_code", "airports", "airport_code"),
    ("bookings", "customer_id", "customers", "customer_id"),
    ("loyalty_transactions", "customer_id", "customers", "customer_id"),
    ("support_tickets", "customer_id", "customers", "customer_id"),
    ("bookings", "flight_id", "flights", "flight_id"),
    ("disruption_log", "flight_id", "flights", "flight_id"),
    ("ancillary_purchases", "booking_id", "bookings", "booking_id"),
    ("customer_reviews", "booking_id", "bookings", "booking_id"),
]

# What holds for every row of a table (NULL passes).
INVARIANTS = {
    "fct_flights": {"pax_le_seats": "pax_count <= seat_capacity", "load_factor_0_1": "load_factor >= 0 and load_factor <= 1"},
    "bookings": {"ticket_nonneg": "ticket_price_usd >= 0", "ancillary_nonneg": "ancillary_revenue_usd >= 0"},
    "ancillary_purchases": {"line_price_nonneg": "unit_price_usd >= 0"},
}
EXPRESSION_CHECKS = [(table, name) for table, checks in INVARIANTS.items() for name in checks]


def _first_col(table: str) -> str:
    return SOURCE_SCHEMAS[table].fields[0].name


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dq_not_null(src: Sources) -> DataFrame:
    """Rows whose required column is NULL: table, column and the row's first column as text."""
    frames = []
    for table, col in NOT_NULL:
        t = src.table(table)
        frames.append(
            t.filter(F.col(col).isNull()).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(_first_col(table)).cast("string").alias("row_key"),
            )
        )
    return _union(frames)


def unique_values(src: Sources) -> DataFrame:
    """(table_name, column_name, value) of every non-NULL value of every must-be-unique column."""
    frames = []
    for table, col in UNIQUE:
        t = current_bookings(src) if table == "bookings" else src.table(table)
        frames.append(
            t.filter(F.col(col).isNotNull()).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("value"),
            )
        )
    return _union(frames)


def dq_unique(src: Sources) -> DataFrame:
    """Non-NULL values held by two or more rows of a column that must be unique.

    All checked columns are stacked into one long (table, column, value)
    frame and counted in a single partial-aggregated group by.
    """
    keys = ["table_name", "column_name", "value"]
    counts = unique_values(src).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") > 1)


def dq_accepted_values(src: Sources) -> DataFrame:
    """Rows whose enumerated column holds a value outside its allowed list."""
    frames = []
    for table, col, allowed in ACCEPTED_VALUES:
        t = src.table(table)
        frames.append(
            t.filter(F.col(col).isNotNull() & ~F.col(col).isin(allowed)).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.col(_first_col(table)).cast("string").alias("row_key"),
                F.col(col).cast("string").alias("value"),
            )
        )
    return _union(frames)


def _foreign_keys(src: Sources) -> DataFrame:
    """(table_name, column_name, row_key, value, parent) of every non-NULL foreign key, from one scan per child table."""
    by_child: dict[str, list] = {}
    for child, ccol, parent, pcol in RELATIONSHIPS:
        by_child.setdefault(child, []).append((ccol, f"{parent}.{pcol}"))
    return _union([
        src.table(child).select(
            F.col(_first_col(child)).cast("string").alias("row_key"),
            F.explode(F.array(*[
                F.struct(F.lit(ccol).alias("column_name"), F.lit(parent).alias("parent"),
                         F.col(ccol).cast("string").alias("value"))
                for ccol, parent in fks
            ])).alias("fk"),
        ).select(
            F.lit(child).alias("table_name"), "fk.column_name", "row_key", "fk.value", "fk.parent"
        ).filter(F.col("value").isNotNull())
        for child, fks in by_child.items()
    ])


def counted_keys(src: Sources) -> DataFrame:
    """Foreign keys with the number of rows that hold them, as ``failures`` if they turn out to be missing."""
    return _foreign_keys(src).groupBy("table_name", "column_name", "parent", "value").agg(F.count("*").alias("failures"))


def parent_keys(src: Sources) -> DataFrame:
    """(parent, value) of every row that a foreign key can name."""
    return _union([
        src.table(parent).filter(F.col(pcol).isNotNull()).select(
            F.lit(f"{parent}.{pcol}").alias("parent"), F.col(pcol).cast("string").alias("value")
        )
        for parent, pcol in sorted({(parent, pcol) for _, _, parent, pcol in RELATIONSHIPS})
    ])


def missing_keys(src: Sources) -> DataFrame:
    """Foreign keys that name no parent row, with the number of rows that hold them.

    Keys and parents are counted together, value by value and first in each map
    task, so no side is sorted and a customer with a large share of all bookings
    is one row a task.
    """
    held = [
        src.table(child).select(
            F.lit(f"{parent}.{pcol}").alias("parent"), F.col(ccol).cast("string").alias("value"), F.lit(i).alias("item")
        ).where("value is not null")
        for i, (child, ccol, parent, pcol) in enumerate(RELATIONSHIPS)
    ]
    met = _union([*held, parent_keys(src).withColumn("item", F.lit(-1))]).groupBy("parent", "value").agg(
        F.max(F.col("item") < 0).alias("known"), *[count_if(F.col("item") == i).alias(f"held{i}") for i in range(len(held))]
    )
    holders = F.array(*[
        F.struct(F.lit(child).alias("table_name"), F.lit(ccol).alias("column_name"), F.col(f"held{i}").alias("failures"))
        for i, (child, ccol, _, _) in enumerate(RELATIONSHIPS)
    ])
    return met.where("not known").select("parent", "value", F.inline(holders)).where("failures > 0")


def dq_relationships(src: Sources) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent row.

    Missing keys are found first; only rows that hold one of them are fetched.
    """
    rows = _foreign_keys(src).join(missing_keys(src), ["table_name", "column_name", "value"], "left_semi")
    return rows.select("table_name", "column_name", "row_key", "value")


def broken_invariants(rows: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` with the check_name of an invariant that they break; a row that breaks two is there twice."""
    broken = F.array(*[F.when(~F.expr(holds), F.lit(name)) for name, holds in INVARIANTS[table].items()])
    return rows.withColumn("check_name", F.explode(F.array_compact(broken)))


def dq_expression(src: Sources) -> DataFrame:
    """Rows breaking business invariants on flights, current bookings and purchase lines."""
    checked = [
        ("fct_flights", fct_flights(src), "flight_id"),
        ("bookings", current_bookings(src), "booking_id"),
        ("ancillary_purchases", src.ancillary_purchases, "ancillary_purchase_id"),
    ]
    return _union([
        broken_invariants(rows, table).select("check_name", F.col(key).cast("string").alias("row_key"))
        for table, rows, key in checked
    ])


def dq_reconcile_ancillary(src: Sources, tolerance_usd: float = 0.005) -> DataFrame:
    """Bookings whose ancillary revenue differs from the sum of their distinct purchase lines."""
    lines = booking_purchases(src).select("booking_id", F.col("anc_cents").alias("_lines"))
    b = current_bookings(src).select(
        "booking_id", F.col("ancillary_revenue_usd").alias("booking_ancillary_usd")
    )
    j = b.join(lines, "booking_id", "full")
    lines_total = F.coalesce(F.col("_lines"), F.lit(0)) / 100.0
    diff = (F.coalesce(cents(F.col("booking_ancillary_usd")), F.lit(0)) - F.coalesce(F.col("_lines"), F.lit(0))) / 100.0
    out = j.select(
        "booking_id", "booking_ancillary_usd",
        lines_total.alias("lines_total_usd"),
        diff.alias("diff_usd"),
    )
    return out.filter(F.abs(F.col("diff_usd")) > tolerance_usd)


def value_check_counts(src: Sources) -> DataFrame:
    """Not-null and accepted-value failure counts: one aggregate pass per table."""
    frames = []
    tables = sorted({t for t, _ in NOT_NULL} | {t for t, _, _ in ACCEPTED_VALUES})
    for table in tables:
        checks = [("not_null", col, F.col(col).isNull()) for t, col in NOT_NULL if t == table]
        checks += [
            ("accepted_values", col, F.col(col).isNotNull() & ~F.col(col).isin(allowed))
            for t, col, allowed in ACCEPTED_VALUES if t == table
        ]
        names = [f"c{i}" for i in range(len(checks))]
        row = src.table(table).agg(*[F.count(F.when(cond, 1)).alias(n) for n, (_, _, cond) in zip(names, checks)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(kind).alias("check_type"), F.lit(col).alias("column_name"), F.col(n).alias("failures"))
            for n, (kind, col, _) in zip(names, checks)
        ]))
        frames.append(row.select(stacked.alias("x")).select(
            "x.check_type", F.lit(table).alias("table_name"), "x.column_name", "x.failures"
        ))
    return _union(frames)


def check_report(counts: DataFrame) -> DataFrame:
    """Every checked item with its failures, added up from ``counts``, and its status; items without any pass."""
    items = (
        [("not_null", t, c) for t, c in NOT_NULL]
        + [("unique", t, c) for t, c in UNIQUE]
        + [("accepted_values", t, c) for t, c, _ in ACCEPTED_VALUES]
        + [("relationships", t, c) for t, c, _, _ in RELATIONSHIPS]
        + [("expression", t, c) for t, c in EXPRESSION_CHECKS]
        + [("reconcile", "bookings", "ancillary_revenue_usd")]
    )
    keys = ["check_type", "table_name", "column_name"]
    catalog = counts.sparkSession.createDataFrame(items, "check_type string, table_name string, column_name string")
    report = catalog.join(F.broadcast(counts.groupBy(*keys).agg(F.sum("failures").alias("failures"))), keys, "left")
    report = report.withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint"))
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def missing_key_counts(missing: DataFrame) -> DataFrame:
    """Failures of the foreign-key checks, one row for each missing key."""
    return missing.select(F.lit("relationships").alias("check_type"), "table_name", "column_name", "failures")


def dq_report(src: Sources) -> DataFrame:
    """Every checked item with its failure count and pass/fail status (passing items included).

    The suite runs as a handful of wide jobs: one aggregate pass per table
    for the value checks, one group by over all stacked unique columns, one
    anti-join over all stacked foreign keys, the invariant filters and the
    reconciliation.
    """
    expr_table = F.create_map(*[x for t, c in EXPRESSION_CHECKS for x in (F.lit(c), F.lit(t))])
    one = F.lit(1).alias("failures")
    return check_report(_union([
        dq_unique(src).select(F.lit("unique").alias("check_type"), "table_name", "column_name", one),
        dq_expression(src).select(
            F.lit("expression").alias("check_type"), expr_table[F.col("check_name")].alias("table_name"),
            F.col("check_name").alias("column_name"), one,
        ),
        dq_reconcile_ancillary(src).select(
            F.lit("reconcile").alias("check_type"), F.lit("bookings").alias("table_name"),
            F.lit("ancillary_revenue_usd").alias("column_name"), one,
        ),
        value_check_counts(src),
        missing_key_counts(missing_keys(src)),
    ]))
