"""Readers for flight tables, CSV folders and received CSV lines."""

from tarmac.sources.tables import read_table, FlightTables

__all__ = ["read_table", "FlightTables"]
