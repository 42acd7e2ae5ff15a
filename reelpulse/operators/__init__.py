"""Reusable DataFrame -> DataFrame steps.  They take column names as arguments,
trigger no action and accept batch or streaming input wherever Spark does."""
