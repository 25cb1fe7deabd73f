"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides with at most this many rows are broadcast to every task.  The
# lookups this applies to (states, census state-years, calendar days) are
# bounded by geography and time, not by purchase volume; the row count is
# still checked, and a larger side falls back to a shuffled join chosen by
# adaptive execution.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting costs one small job over the lookup side, which is paid once
    per build; beyond the bound the DataFrame is returned unchanged and the
    planner shuffles both sides instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
