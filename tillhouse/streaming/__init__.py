"""Structured Streaming jobs that update tables incrementally as files arrive.

Redelivered or late lines can arrive months after their invoice and must still be counted exactly
once, so no job uses a watermark. State is stored on disk in RocksDB and checkpointed to the
lakehouse.
"""
