"""Jobs that load the reporting model and keep its claims up to date."""
