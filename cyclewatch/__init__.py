"""Audit recurring billing cycles with Apache Spark."""

__version__ = "0.1.0"
