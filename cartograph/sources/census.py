"""Saved census API responses to raw census payload rows.

Each response body is expected to be a JSON array of arrays whose first
element is a header; every later element is one state's
``[name, median household income, population, FIPS]``.  Only the latest
fetch of each survey year counts, so a re-fetch with revised figures
replaces the earlier one and a rerun never appends repeats.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_census_fetch(responses: DataFrame) -> DataFrame:
    """The row with the latest ``fetched_at`` of each survey year."""
    newest = Window.partitionBy("survey_year").orderBy(F.col("fetched_at").desc_nulls_last())
    return (responses
            .withColumn("_newest", F.row_number().over(newest))
            .filter(F.col("_newest") == 1)
            .drop("_newest"))


def _parsed_bodies(responses: DataFrame) -> DataFrame:
    """Latest fetch per year with its body parsed and checked.

    ``elements`` is the body as an array of JSON values (NULL when the body
    is not a JSON array) and ``well_formed`` says whether every element is
    itself an array.
    """
    elements = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    return (latest_census_fetch(responses)
            .select("survey_year", "fetched_at", elements.alias("elements"))
            .withColumn("well_formed", F.coalesce(
                F.forall("elements",
                         lambda e: F.startswith(F.schema_of_variant(e), F.lit("ARRAY"))),
                F.lit(False))))


def load_census(responses: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """One ``(survey_year, json_payload)`` row per state element of each year.

    The header element is dropped and each other element is written back as
    compact JSON text, e.g. ``["Ohio","61200","11800000","39"]``.  A year
    whose latest body is not an array of arrays yields no rows (see
    :func:`census_load_problems`).  ``years`` limits the load to those
    survey years (default: every year present).
    """
    if years is not None:
        responses = responses.filter(F.col("survey_year").isin(list(years)))
    return (_parsed_bodies(responses)
            .filter("well_formed")
            .select("survey_year", F.posexplode("elements").alias("pos", "element"))
            .filter(F.col("pos") > 0)
            .select(F.col("survey_year").cast("int").alias("survey_year"),
                    F.to_json("element").alias("json_payload")))


def census_load_problems(responses: DataFrame) -> DataFrame:
    """Years whose latest response body is not a JSON array of arrays."""
    return (_parsed_bodies(responses)
            .filter(~F.col("well_formed"))
            .select("survey_year", "fetched_at",
                    F.when(F.col("elements").isNull(), F.lit("body is not a JSON array"))
                    .otherwise(F.lit("an element is not an array")).alias("problem")))
