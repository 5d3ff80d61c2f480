"""The situation report, its certified summaries and its persisted tables."""
