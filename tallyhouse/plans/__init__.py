"""Business models, with one package per subject area.

In each package, models are functions that transform DataFrames into a DataFrame. ``reports`` runs them on a source
directory, ``jobs`` persists the results, and ``sql`` provides independent reference implementations for the tests.
"""
