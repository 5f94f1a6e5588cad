"""Readers for typed tables, CSV exports and tar archives, and writers for CSV output."""
