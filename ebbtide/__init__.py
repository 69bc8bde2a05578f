"""Engagement and churn analytics for page-view logs, on Apache Spark."""

__version__ = "0.1.0"
