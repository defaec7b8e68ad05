"""Queries of the warehouse: each takes a SparkSession and a warehouse folder
holding the parquet tables, and returns a DataFrame."""
