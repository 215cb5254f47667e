"""Source-to-Bronze ingestion: preflight checks, type inference, quarantine and loading."""
