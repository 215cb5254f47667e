"""Column expressions for row-level rules shared by all jobs, using only Spark built-ins."""
