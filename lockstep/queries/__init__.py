"""Predefined queries on the rate-lock portfolio.

Each query takes a SparkSession and the directory of the portfolio's Parquet tables, and returns a DataFrame. Queries
that write output use a new subdirectory of the cluster's shared scratch directory. Where a result can be expressed
in SQL, a constant next to the query holds the DuckDB equivalent, which the tests use as an independent reference.
"""
