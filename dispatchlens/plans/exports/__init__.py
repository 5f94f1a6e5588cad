"""Jobs that process raw exports: CSV files in directories and tar archives."""
