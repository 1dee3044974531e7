"""Warehouse operators: pure functions over DataFrames."""
