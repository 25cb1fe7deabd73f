"""Growth of purchases in states of different income."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.joins import broadcast_if_small
from cartograph.operators.star import UNKNOWN_STATE_KEY


def yearly_sales(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """``state_key``, ``year``, ``total_revenue`` and ``previous_revenue``.

    The year in which the data ends (``as_of``) is compared with the same part of
    the year before.
    """
    year = F.year("date_key")
    part = F.struct(F.month("date_key"), F.dayofmonth("date_key")) <= F.struct(F.lit(as_of.month), F.lit(as_of.day))
    sales = fact.filter(F.col("state_key") != UNKNOWN_STATE_KEY).groupBy("state_key", year.alias("year")).agg(
        F.sum("order_value").cast("decimal(38,2)").alias("total_revenue"),
        F.sum(F.when(part, F.col("order_value"))).cast("decimal(38,2)").alias("so_far"))
    before = sales.select("state_key", (F.col("year") + 1).alias("year"), F.when(
        F.col("year") + 1 == as_of.year, F.col("so_far")).otherwise(F.col("total_revenue")).alias("previous_revenue"))
    return sales.drop("so_far").join(before, ["state_key", "year"], "left")


def with_latest_census(sales: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add each state's census figures of the year, or of the latest year before it."""
    figures = F.struct("survey_year", "total_population", "median_household_income")
    census = broadcast_if_small(demographics.select(F.col("state_fips").alias("state_key"), figures.alias("census")))
    latest = (sales.select("state_key", "year").join(census, "state_key")
              .filter(F.col("census.survey_year") <= F.col("year"))
              .groupBy("state_key", "year").agg(F.max("census").alias("census")))
    return sales.join(latest, ["state_key", "year"], "left")


def state_income_growth(fact: DataFrame, demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue growth per state and year beside income, with states in thirds by income."""
    income = F.col("census.median_household_income")
    in_year = Window.partitionBy("year")
    # Nulls come last, so the rank less one counts the lower incomes.
    lower = F.rank().over(in_year.orderBy(income.asc_nulls_last())) - 1
    known = F.count(income).over(in_year)
    total, previous = F.col("total_revenue"), F.col("previous_revenue")
    return with_latest_census(yearly_sales(fact, as_of), demographics).select(
        "state_key", "year", "total_revenue", "previous_revenue",
        F.try_divide(100 * (total - previous).cast("double"), previous.cast("double")).alias("growth_pct"),
        income.alias("median_household_income"), F.col("census.total_population").alias("total_population"),
        F.col("census.survey_year").alias("census_year"),
        F.when(income.isNull(), None).when(3 * lower < known, "low").when(3 * lower < 2 * known, "middle")
        .otherwise("high").alias("income_group"))
