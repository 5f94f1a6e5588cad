"""Per-order analyses, drill-downs to the underlying log rows, and roll-ups."""
