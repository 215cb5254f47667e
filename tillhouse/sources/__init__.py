"""I/O for source files, lakehouse tables, CSV extracts and scratch space."""
