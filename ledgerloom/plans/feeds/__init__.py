"""Pipelines that convert workbooks landing on the shared drive for downstream loaders."""
