"""Structured Streaming versions of the loads and the live reports.

Every stream runs with a checkpoint folder, and each micro-batch writes
idempotently (it rewrites the partitions that belong to its own batch or to
the weeks and months it recomputes), so a restart that replays a batch
leaves the same tables.
"""
