"""Staffing dashboard subscriptions, emailed as images."""
