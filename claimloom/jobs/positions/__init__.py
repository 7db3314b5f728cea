"""Reports on current and historical claim positions."""
