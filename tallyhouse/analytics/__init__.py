"""Analyses that support the KPIs: customers, product sales and ledger reconciliation."""
