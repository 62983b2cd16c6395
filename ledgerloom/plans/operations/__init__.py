"""Operational jobs that span multiple business domains."""
