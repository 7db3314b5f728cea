"""Models trained on historical claims data to prioritize new records for review."""
