"""Spark jobs for road-sensor streams, dashboards, file ingestion and table profiling."""

__version__ = "0.1.0"
