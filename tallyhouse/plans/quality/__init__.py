"""Data quality: freshness, keys, missing values, reconciliation between layers, and business validations."""
