"""Taxi trip and weather analytics on Spark."""

__version__ = "0.1.0"
