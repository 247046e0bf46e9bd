"""Retail analytics on Spark: cleaning, revenue analyses, customer features, segments, churn and forecasts."""

__version__ = "0.1.0"
