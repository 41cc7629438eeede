"""Spark reports, monitors, audits and repairs for a contactless transit fare back office."""

__version__ = "0.1.0"
