"""Finance, fund reporting and warehouse monitoring on Apache Spark."""

__version__ = "0.1.0"
