"""Gauge network health: delivery, data quality, traffic and cross-checks."""
