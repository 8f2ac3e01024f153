"""Spark jobs for an online marketplace's bronze, silver and gold data lake layers."""

__version__ = "0.1.0"
