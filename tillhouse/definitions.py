"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package keeps its definitions in its ``sql`` directory. They specify the expected results
without optimising for scale, and the tests validate the Spark jobs against them. A
``${package/name}`` placeholder inlines another definition as a subquery.
"""

import re
from importlib import resources

_REFERENCE_PATTERN = re.compile(r"\$\{([a-z_]+/[a-z_]+)\}")


def sql_definition(name: str) -> str:
    """Load the SQL definition ``package/name`` with all placeholders expanded."""
    package, stem = name.split("/")
    sql_file = resources.files(f"{__package__}.{package}") / "sql" / f"{stem}.sql"
    return expand_definitions(sql_file.read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace every ``${package/name}`` in ``sql`` with that definition, in parentheses."""
    return _REFERENCE_PATTERN.sub(
        lambda match: f"(\n{sql_definition(match.group(1))})", sql
    )
