"""Normalize supplier feeds into a product catalog, enrich it from web pages and search it with Spark."""

__version__ = "0.1.0"
