"""Warehouse monitoring based on statement and build logs: performance, errors, cost, access and alerts."""
