"""Cleaning expressions shared by staging and ingestion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters (tabs are kept)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def blank_to_null(col: Column | str) -> Column:
    """Empty text becomes NULL; any other value is unchanged."""
    return F.nullif(F.col(col) if isinstance(col, str) else col, F.lit(""))


def round_half_up_int(col: Column | str) -> Column:
    """Round a decimal half away from zero to an integer (2.5 -> 3, 0.4 -> 0)."""
    return F.round(F.col(col) if isinstance(col, str) else col, 0).cast("int")


def yes_no_to_bool(col: Column | str) -> Column:
    """'yes'/'true' -> true and 'no'/'false' -> false in any case, else NULL.

    The text is compared as given: surrounding spaces make the answer NULL.
    """
    lowered = F.lower(F.col(col) if isinstance(col, str) else col)
    return (F.when(lowered.isin("yes", "true"), F.lit(True))
            .when(lowered.isin("no", "false"), F.lit(False)))
