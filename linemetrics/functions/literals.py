"""Literals that occupy a single query plan node regardless of their size."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, element_type: str) -> Column:
    """Build an array of numbers or structs (from dicts), sent to the JVM as one JSON string."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
