"""Pipelines for employee expenses, ingested as paginated XML from the report service."""
