"""Full, per-date and incremental builds of the per-order connectivity report."""
