"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Readings can arrive days late. Jobs that must include late data cannot drop it with a watermark, so
they keep unbounded state in time-partitioned tables, and each micro-batch reads only the hours it
affects. Bounded state is kept in Spark's state store or in per-batch snapshots. Every micro-batch
is idempotent, which gives exactly-once semantics across restarts.
"""
