"""Tillroll: ingestion, reporting and analytics for retail invoice lines on Apache Spark."""

__version__ = "0.1.0"
