"""Pre-load and post-load data quality checks: profiling, rules, contracts and reconciliation."""
