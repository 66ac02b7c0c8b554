"""Jobs: each takes a SparkSession and the folder holding the input tables and
returns a DataFrame (writing any files its job delivers along the way).

Module constants ending in ``_SQL`` state the same results in portable SQL
over the input tables; the test suite runs them in DuckDB and compares.
"""
