"""Football results, pre-match features and forecasts for many leagues at once, on Apache Spark."""

__version__ = "0.1.0"
