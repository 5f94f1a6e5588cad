"""Models trained on the same per-order context shown in the report."""
