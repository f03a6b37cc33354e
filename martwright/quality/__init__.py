"""Data quality: rules, check suites, table contracts, source freshness and reconciliation."""
