"""Jobs that decode, validate and audit the report request log."""
