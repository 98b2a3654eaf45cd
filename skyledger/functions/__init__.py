"""Column-level helpers built only from built-in Spark SQL functions."""
