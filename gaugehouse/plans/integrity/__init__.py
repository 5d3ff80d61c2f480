"""Data quality checks for a load: constraint violations, acceptance metrics and diagnostics."""
