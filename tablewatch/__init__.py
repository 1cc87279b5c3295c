"""Data-quality monitoring for warehouse tables, implemented as Spark jobs."""

__version__ = "0.1.0"
