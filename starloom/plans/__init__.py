"""Warehouse pipelines: staging, dimensions, facts and load orchestration."""
