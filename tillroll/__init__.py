"""Retail sales analytics on Spark.

From a table of invoice lines the package profiles and cleans the data, computes
revenue, basket, product and return metrics, scores and segments customers by
recency, frequency and spend, models churn, forecasts revenue and flags unusual
days for many series at once, and compares markets with rank-based tests.

Every operator is a function from DataFrames to DataFrames, so the work stays in
Spark plans: aggregations shuffle on their keys, global orderings use a
range-partitioned prefix sum instead of a single-task window, and Python runs
only inside per-series grouped maps.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
