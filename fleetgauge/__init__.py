"""Spark jobs that turn the request telemetry of an AI-agent fleet into metrics and reports."""

__version__ = "0.1.0"
