"""Analyses of the poll and status logs at device, network area and fleet level."""
