"""Accounts receivable: open ledger items, aging and the fiscal calendar."""
