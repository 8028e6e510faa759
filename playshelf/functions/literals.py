"""Helpers for building literal columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call; `lit` would make one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
