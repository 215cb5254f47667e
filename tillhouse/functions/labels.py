"""Row labelling based on ordered conditions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default``. Null is treated as false."""
    labels = [F.when(condition, label) for label, condition in conditions]
    return F.coalesce(*labels, F.lit(default).cast("string"))
