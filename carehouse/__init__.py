"""Load, warehouse and analyse a hospital group's operational data on Apache Spark."""

__version__ = "0.1.0"
