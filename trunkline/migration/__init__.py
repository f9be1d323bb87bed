"""Data migration from legacy systems: profiling, cleansing, transfer, incremental sync and reconciliation."""
