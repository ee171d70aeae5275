"""Shared defaults for reports and jobs. Each can be overridden by an argument."""

from datetime import date

# Default business date for reporting. Models never read the system clock, so reruns are deterministic.
BUSINESS_DATE = date(2025, 6, 26)

# Lookback for window reloads, in days before the business date.
RELOAD_DAYS = 3
