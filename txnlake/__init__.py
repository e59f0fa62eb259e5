"""Data quality, warehouse loading and reporting for bank transaction feeds on Apache Spark."""

__version__ = "0.1.0"
