"""Spark jobs for taxi trips, a public ledger, graphs derived from both, and web server logs."""

__version__ = "0.1.0"
