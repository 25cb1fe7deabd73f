"""Loading raw inputs from files, and publishing results.

Purchase and survey CSV files are read as numbered lines and put together into
records by :mod:`cartograph.sources.landing`.  A large file is thus read by many
tasks although its quoted fields may contain line breaks.  Columns bind by
position, the header line is skipped, and an invalid record aborts the load, so a
bad file never half-loads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.functions.joins import broadcast_if_small
from cartograph.schemas import PURCHASE_COLUMNS, RAW_STATE_CODES, SURVEY_COLUMNS
from cartograph.sources.landing import parse_survey_fields, parsed_purchases, parsed_survey
from cartograph.sources.store import TableStore


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of text files; a large file is read in blocks.

    Lines are numbered within their block at first.  The lines of the blocks before
    it, one number per block, complete the number.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    return lines.join(broadcast_if_small(blocks), ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def _all_valid(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The chosen columns of parsed records; an invalid one raises an error."""
    message = F.concat(F.lit("invalid CSV record ("), "reason", F.lit(") in line "), "line_no",
                       F.lit(" of "), "file_name")
    return parsed.filter(F.when(F.col("reason").isNull(), True).otherwise(
        F.raise_error(message).cast("boolean"))).select(*columns)


def load_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Purchase CSV files: 8 columns by position, one header line."""
    return _all_valid(parsed_purchases(text_lines(spark, path)), PURCHASE_COLUMNS)


def load_survey(spark: SparkSession, path: str) -> DataFrame:
    """Survey CSV files: 23 text columns (the yes/no answer is typed in staging)."""
    return _all_valid(parsed_survey(text_lines(spark, path)), SURVEY_COLUMNS)


def load_state_codes(spark: SparkSession, path: str) -> DataFrame:
    """State lookup CSV: postal code, name, FIPS, all text (``06`` stays ``06``)."""
    return spark.read.csv(path, schema=RAW_STATE_CODES, header=True, escape='"', mode="FAILFAST",
                          ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)


def load_survey_fields(spark: SparkSession, path: str) -> DataFrame:
    """The survey field-metadata CSV (two header lines) as ``(field_name, field_label)``."""
    return parse_survey_fields(text_lines(spark, path), file_name=None)


def load_census_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved census API responses laid out as ``<path>/survey_year=<year>/<file>``.

    Each file is one response body; its modification time stands for the
    fetch time, so a re-fetch saved later replaces the earlier one in
    :func:`cartograph.sources.census.load_census`.
    """
    return (spark.read.option("wholetext", "true").text(path)
            .select(F.col("survey_year").cast("int").alias("survey_year"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                    .alias("fetched_at"),
                    F.col("value").alias("body")))


def write_table(df: DataFrame, store: TableStore, name: str, mode: str = "replace",
                batch: str | None = None) -> DataFrame:
    """Publish ``df`` as table ``name``: a new snapshot, or an appended batch.

    ``mode='replace'`` writes a new snapshot that replaces the table in
    full; ``mode='append'`` adds ``batch`` once (a rerun skips it).
    """
    if mode == "replace":
        return store.write(df, name)
    if mode == "append":
        if not batch:
            raise ValueError("appending needs a batch id")
        store.append(df, name, batch)
        return store.read_batches(name)
    raise ValueError("mode must be 'replace' or 'append'")


def register_views(frames: Mapping[str, DataFrame]) -> list[str]:
    """Publish DataFrames as temporary views for ad hoc SQL; returns the view names."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return sorted(frames)
