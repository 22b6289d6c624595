"""Warehouse plans: staging, dimensions, facts, reports, storage and load pipelines."""
