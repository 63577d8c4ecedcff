"""Batch and streaming air-traffic punctuality analytics on Apache Spark."""

__version__ = "0.1.0"
