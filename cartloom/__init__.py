"""Basket analytics and cross-selling recommendations on Apache Spark."""

__version__ = "0.1.0"
