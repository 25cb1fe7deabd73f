"""Reading the raw tables of the warehouse from a folder of Parquet tables.

A folder holds one Parquet table per raw input, named ``<table>.parquet``:
``purchases``, ``survey``, ``state_codes``, ``census_responses`` and
``landing_lines``.  Reads are lazy; Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The raw tables that the star schema is built from.
STAR_INPUTS = ("purchases", "survey", "state_codes", "census_responses")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one warehouse build, as lazy DataFrames."""

    purchases: DataFrame
    survey: DataFrame
    state_codes: DataFrame
    census_responses: DataFrame


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Open the raw tables of ``folder`` that the star schema needs."""
    return RawTables(**{name: read_table(spark, folder, name) for name in STAR_INPUTS})
