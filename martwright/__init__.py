"""Retail sales warehouse on Spark.

Landed raw feeds are screened into typed staging tables, loaded into a star
schema with type 2 customer and product history, and aggregated into marts.
Every operator is a function from DataFrames to DataFrames; the durable
pipeline in :mod:`martwright.plans` strings them together over Parquet.
"""

__version__ = "0.1.0"
