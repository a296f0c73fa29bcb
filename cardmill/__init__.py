"""Credit-card customer analytics on Apache Spark: monthly features, a propensity model and reports."""

__version__ = "0.2.0"
