"""Column expressions for timestamps, missing values and CSV fields, all evaluated in the JVM."""
