"""Structured Streaming jobs that incrementally update stored tables from live feeds.

Rows can arrive months late or be redelivered long after the original, and must be counted exactly
once. These jobs therefore set no event-time watermark and deduplicate by ID in the RocksDB state
store, which is disk-backed and checkpointed to the job's output folder. All writes are idempotent,
so a job produces the same result after a restart or executor loss.
"""
