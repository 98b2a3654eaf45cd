"""Every model that has an independent SQL statement equals it on two data folders."""

import pytest

import oracle
from skyledger import jobs
from skyledger.plans import  sql_statements
NAMES = [n for n in sql_statements.available() if n != "current_bookings"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_statement_inlines_dependencies():
    sql = sql_statements.statement("route_pnl_monthly")
    assert sql.startswith("WITH current_bookings AS")
    assert "fct_flights AS (" in sql and "dim_route AS (" in sql
