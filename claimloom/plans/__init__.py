"""Query plans for the three reports. Each plan handles a single request or a batch."""
