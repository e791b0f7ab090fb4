"""Spark pipelines that build fact tables and reports from raw customs trade statistics."""

__version__ = "0.1.0"
