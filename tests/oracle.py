"""Run an SQL statement in DuckDB over a data folder and compare with a Spark result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from skyledger.sources.schemas import SOURCE_SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    return v


def rows_of_duck(con, sql: str, digits: int = 10) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v, digits) for v in r) for r in rel.fetchall())


def rows_of_spark(df, digits: int = 10) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def _close(a, b, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def assert_same(df, con, sql: str, digits: int = 10) -> None:
    """Equal as multisets, floats compared to ``digits`` significant digits.

    Rows left unmatched by the rounded comparison (a value sitting on a
    rounding boundary) are paired again with a relative tolerance of 1e-9.
    """
    s_cols, s_rows = rows_of_spark(df, digits)
    d_cols, d_rows = rows_of_duck(con, sql, digits)
    assert s_cols == d_cols, (s_cols, d_cols)
    only_s = list((s_rows - d_rows).elements())
    only_d = list((d_rows - s_rows).elements())
    for row in list(only_s):
        match = next((i for i, other in enumerate(only_d) if _close(row, other)), None)
        if match is not None:
            only_s.remove(row)
            only_d.pop(match)
    assert not only_s and not only_d, (
        f"{sum(s_rows.values())} spark rows vs {sum(d_rows.values())} sql rows; "
        f"spark only: {only_s[:3]}; sql only: {only_d[:3]}"
    )
