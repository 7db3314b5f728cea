"""Billing statements and their reconciliation with claims."""
