"""Models fitted with Spark ML."""
