"""The lab: a deterministic synthetic warehouse of any size, for teaching and load testing."""
