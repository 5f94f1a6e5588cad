"""Data quality checks and cleanup for input issues that would distort the report."""
