"""A file layout of the purchase fact in which filters on state and on date both skip files.

Lines in order of state and date are cut into slices of equal size, and the lines of each
slice, now in order of date, into files.  A state lies in few slices and a month in
few files of each slice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.joins import broadcast_if_small
from cartograph.functions.materialize import materialize

LEAST_SLICES = 12
LINES_PER_FILE = 5_000_000


def clustered_by_state_and_date(fact: DataFrame, lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """``fact`` in one partition per file, each with a narrow range of states and dates.

    There are as many slices as files in a slice, at least twelve of each.  How many lines
    each state has on each day, a table bounded by geography and time, decides where
    slices end.
    """
    cells = materialize(fact.groupBy("state_key", "date_key").agg(F.count("*").alias("lines")))
    total = cells.agg(F.sum("lines")).first()[0] or 0
    slices = max(LEAST_SLICES, math.ceil(math.sqrt(total / lines_per_file)))
    upto = Window.orderBy("state_key", "date_key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(upto), F.lit(0))
    places = cells.select("state_key", "date_key", F.floor(before * slices / max(total, 1)).alias("slice"))
    return (fact.join(broadcast_if_small(places), ["state_key", "date_key"])
            # The checksum spreads a day with more lines than a file takes.
            .repartitionByRange(slices * slices, "slice", "date_key", "state_key", F.xxhash64(*fact.columns))
            .sortWithinPartitions("date_key", "state_key").select(*fact.columns))


def file_ranges(stored: DataFrame) -> DataFrame:
    """Lines, revenue and the ranges of states and dates in each file of a stored fact."""
    return stored.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("line_count"), F.sum("order_value").cast("decimal(38,2)").alias("revenue"),
        F.min("state_key").alias("min_state"), F.max("state_key").alias("max_state"),
        F.min("date_key").alias("min_date"), F.max("date_key").alias("max_date"))
