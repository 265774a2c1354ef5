"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`. Where a query can be expressed in
plain SQL, `sql/` contains the DuckDB equivalent, and the tests compare the two results.
"""
