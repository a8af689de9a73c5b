"""Batch and streaming sentiment analysis of short messages on Apache Spark."""

__version__ = "0.1.0"
