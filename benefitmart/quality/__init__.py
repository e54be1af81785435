"""Pre- and post-load data quality checks: delivery validation, table audits and reconciliation."""
