"""Incremental loads that merge at-least-once feed deliveries into tables without a full rebuild."""
