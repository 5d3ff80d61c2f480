"""Tests for gaugehouse, with shared row builders and brute-force reference implementations."""
