"""skyledger: airline growth analytics on Apache Spark.

Raw operator feeds (flights, bookings, customers, ancillaries, loyalty,
disruptions, support tickets, reviews) become a typed star schema, a monthly
route profit-and-loss, rule-based customer and route cohorts, a metric layer,
parameterised reports, review text search and data-quality checks.  Every
step is a lazy DataFrame built from built-in Spark SQL functions, so Catalyst
prunes columns, pushes filters into the Parquet scans and plans the shuffles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
