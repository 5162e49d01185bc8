"""Column expressions for string formatting and labeling."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemetrics.functions.reuse import reused


@reused
def fill(template: str) -> Column:
    """Replace each ``{column}`` in ``template`` with the row's value, rendering nulls as "None"."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.coalesce(F.col(column).cast("string"), F.lit("None")))
    return F.concat(*parts)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true for the row."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.array_compact(F.array(*labels))
