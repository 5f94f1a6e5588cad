"""Approximate queries with known error bounds, computed from compact summaries of the poll log."""
