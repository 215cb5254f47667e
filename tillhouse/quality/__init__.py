"""Data profiling, and audits that measure the impact of each cleaning rule."""
