"""Selection filters shared by the analytics operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def selected(column: str, values: Iterable | None) -> Column:
    """Filter for a widget selection: ``None`` keeps every row, ``[]`` none."""
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(column).isin(values)
