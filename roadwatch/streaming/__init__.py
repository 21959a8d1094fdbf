"""Structured Streaming versions of the cleaning, counting and detection jobs.

Each stream keeps its progress (and, for aggregations, its state) in a
checkpoint folder, so a stopped or failed query resumes where it left off:
file sinks commit every micro-batch exactly once, and aggregate tables are
rewritten whole from the checkpointed state on every batch.
"""
