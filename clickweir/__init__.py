"""Clickstream analytics on Spark: a Lambda architecture with speed, batch and serving layers."""

__version__ = "0.1.0"
