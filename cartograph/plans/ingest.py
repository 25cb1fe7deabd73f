"""Loading landed CSV drops into raw tables, and merging them into staging.

Drop files arrive as lines in the landing table.  A load parses the files that
were not loaded before, quarantines records that cannot be parsed (with file,
first line and raw text) and appends the valid rows to a raw table.  The
store's list of loaded sources makes a rerun or a restart after a failure load
each file exactly once, and parse only what is new.

The incremental merge keeps the staged purchase table current without
re-staging history: the staged base is written once for the state of the
purchases table, and every load of new drop files adds its staged rows to a
delta table.  The order date is part of the purchase key, so only months with
deltas are deduplicated again.  The kept row of a key is the minimum (title,
category), which does not depend on merge order or repetition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.functions.materialize import materialize
from cartograph.operators import staging as S
from cartograph.schemas import RAW_PURCHASES, SURVEY_COLUMNS
from cartograph.sources.landing import (
    parsed_purchase_drops,
    parsed_survey_wave,
    rejected_records,
    valid_rows,
)
from cartograph.sources.store import TableStore

DROPPED_PURCHASES = T.StructType(
    RAW_PURCHASES.fields
    + [T.StructField("line_no", T.IntegerType()),
       T.StructField("loaded_at", T.TimestampNTZType()),
       T.StructField("file_name", T.StringType())])

DROPPED_SURVEY = T.StructType(
    [T.StructField(c, T.StringType()) for c in SURVEY_COLUMNS]
    + [T.StructField("line_no", T.IntegerType()),
       T.StructField("loaded_at", T.TimestampNTZType()),
       T.StructField("file_name", T.StringType())])

QUARANTINE = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("record", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

STAGED_DELTA = T.StructType([
    T.StructField("survey_responseid", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
])


def _loaded_now() -> F.Column:
    return F.current_timestamp().cast("timestamp_ntz")


def _load(lines: DataFrame, store: TableStore, prefix: str, table: str, quarantine: str,
          parse: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
    """Parse the new files of a kind, append rows and rejects, and return all valid rows."""
    new = store.not_loaded(lines.filter(F.col("file_name").startswith(prefix)), table, "file_name")
    sources = materialize(new.select("file_name").distinct())
    parsed = materialize(parse(new))
    store.append_load(rejected_records(parsed).select(*QUARANTINE.fieldNames()), sources, quarantine)
    rows = valid_rows(parsed).withColumn("loaded_at", _loaded_now()).select(*schema.fieldNames())
    store.append_load(rows, sources, table)
    fields = schema.fieldNames()
    return store.read_batches(table, schema).select(*fields[:fields.index("line_no")], "file_name", "line_no")


def load_purchase_drops(lines: DataFrame, store: TableStore) -> DataFrame:
    """Load new purchase drops; return the rows of all drops loaded so far."""
    return _load(lines, store, "purchases_", "raw_purchase_drops", "purchase_drops_quarantine",
                 parsed_purchase_drops, DROPPED_PURCHASES)


def load_survey_waves(lines: DataFrame, store: TableStore) -> DataFrame:
    """Load new survey waves; return the rows of all waves loaded so far."""
    return _load(lines, store, "survey_wave", "raw_survey_waves", "survey_wave_quarantine",
                 parsed_survey_wave, DROPPED_SURVEY)


def _window_tag(min_date: dt.date, as_of: dt.date) -> str:
    return f"{min_date:%Y%m%d}_{as_of:%Y%m%d}"


def staged_base(purchases: DataFrame, store: TableStore, min_date: dt.date,
                as_of: dt.date, version: str) -> DataFrame:
    """The staged purchase table before any drop is merged, written once per ``version``."""
    name = f"staged_purchases_base_{_window_tag(min_date, as_of)}_{version}"
    if store.exists(name):
        return store.read(name)
    base = S.stg_purchases(purchases, min_date, as_of).select(*S.NORMALIZED_PURCHASE_COLUMNS)
    return store.write(base, name)


def merge_purchase_drops(purchases: DataFrame, lines: DataFrame, store: TableStore,
                         min_date: dt.date = S.DEFAULT_MIN_DATE,
                         as_of: dt.date = S.DEFAULT_AS_OF, version: str = "") -> DataFrame:
    """Merge every not-yet-merged purchase drop file into the staged table.

    The valid rows of new files are staged (normalised, filtered to the valid
    window, collapsed on the purchase key) and appended to the delta table.
    ``version`` stands for the state of ``purchases``: another one means a new
    base.  Returns the current staged table with its calendar columns.
    """
    base = staged_base(purchases, store, min_date, as_of, version)
    delta_table = f"staged_purchase_deltas_{_window_tag(min_date, as_of)}"
    new = store.not_loaded(lines.filter(F.col("file_name").startswith("purchases_")), delta_table,
                           "file_name")
    sources = materialize(new.select("file_name").distinct())
    parsed = materialize(parsed_purchase_drops(new))
    store.append_load(rejected_records(parsed).select(*QUARANTINE.fieldNames()), sources,
                      "merge_quarantine")
    staged = S.normalize_purchases(valid_rows(parsed)).filter(S.valid_purchase(min_date, as_of))
    store.append_load(S.collapse_repeats(staged).select(*STAGED_DELTA.fieldNames()), sources,
                      delta_table)
    deltas = store.read_batches(delta_table, STAGED_DELTA)
    month = F.trunc("order_date", "month")
    # At most one row per month of the valid window.
    touched = F.broadcast(deltas.select(month.alias("_month")).distinct())
    same_month = month == F.col("_month")
    merged = S.collapse_repeats(base.join(touched, same_month, "left_semi").unionByName(deltas))
    current = base.join(touched, same_month, "left_anti").unionByName(merged.select(*base.columns))
    return S.add_order_calendar(current).select(*S.STAGED_PURCHASE_COLUMNS)
