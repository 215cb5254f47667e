"""Pipeline orchestration: table dependencies, build order and resuming interrupted runs."""
