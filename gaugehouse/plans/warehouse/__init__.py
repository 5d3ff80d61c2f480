"""Warehouse load jobs: full rebuilds, appends, merges and SQL dumps."""
