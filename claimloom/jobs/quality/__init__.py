"""Data quality checks for the reported data."""
