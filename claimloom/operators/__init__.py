"""Reusable DataFrame operators for building reports and jobs."""
