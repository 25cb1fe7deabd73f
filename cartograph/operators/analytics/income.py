"""Income view: revenue per resident against state income, national trend."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.operators.analytics.selection import selected

# Population bands, as (exclusive upper bound, label); larger populations
# and unknown populations fall in the last band.
POPULATION_BANDS = (
    (5_000_000, "< 5M"),
    (10_000_000, "5M–10M"),
    (20_000_000, "10M–20M"),
)
TOP_POPULATION_BAND = "20M+"


def default_year(revenue_vs_income: DataFrame) -> DataFrame:
    """One-row DataFrame holding the third-latest year (the earliest when fewer)."""
    latest_first = Window.orderBy(F.col("year").desc())
    years = (revenue_vs_income.select("year").distinct().filter(F.col("year").isNotNull())
             .withColumn("_pos", F.row_number().over(latest_first)))
    return years.agg(F.coalesce(F.max(F.when(F.col("_pos") == 3, F.col("year"))),
                                F.min("year")).alias("_chosen_year"))


def population_band(population: F.Column) -> F.Column:
    band = F.when(population < POPULATION_BANDS[0][0], F.lit(POPULATION_BANDS[0][1]))
    for bound, label in POPULATION_BANDS[1:]:
        band = band.when(population < bound, F.lit(label))
    return band.otherwise(F.lit(TOP_POPULATION_BAND))


def state_per_capita(revenue_vs_income: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue per resident and population band of each state in one year."""
    if year is None:
        # A global aggregate: exactly one row, so broadcasting it is bounded.
        chosen = default_year(revenue_vs_income)
        rows = revenue_vs_income.join(F.broadcast(chosen),
                                      F.col("year") == F.col("_chosen_year"), "inner")
    else:
        rows = revenue_vs_income.filter(F.col("year") == year)
    return rows.select(
        "state_name", "state_fips", "year", "total_revenue", "median_household_income",
        "total_population",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_population"))
        .alias("per_capita_revenue"),
        population_band(F.col("total_population")).alias("population_band"))


def income_revenue_fit(per_capita: DataFrame) -> DataFrame:
    """Pearson r and least-squares line of per-capita revenue on state income.

    Over complete pairs only.  The correlation is NULL for fewer than two
    pairs or a constant variable, and the line is NULL for fewer than two
    pairs or a constant income.
    """
    x = F.col("median_household_income").cast("double")
    y = F.col("per_capita_revenue")
    pairs = per_capita.filter(F.col("median_household_income").isNotNull() & y.isNotNull())
    return pairs.agg(
        F.count("*").alias("n"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("pearson_r"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.min("median_household_income").cast("bigint").alias("min_income"),
        F.max("median_household_income").cast("bigint").alias("max_income"))


def income_trendline(fit: DataFrame, points: int = 100) -> DataFrame:
    """The fitted line at ``points`` evenly spaced incomes, both ends included."""
    if points < 1:
        raise ValueError("points must be at least 1")
    lo = F.col("min_income").cast("double")
    hi = F.col("max_income").cast("double")
    step = (hi - lo) / F.lit(max(points - 1, 1))
    income = F.when(F.col("i") == points - 1, hi).otherwise(lo + F.col("i") * step)
    if points == 1:
        income = lo
    return (fit.filter(F.col("slope").isNotNull())
            .select("slope", "intercept", "min_income", "max_income",
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
            .select(F.col("i").cast("int").alias("i"), income.alias("income"),
                    (F.col("intercept") + F.col("slope") * income).alias("fitted_per_capita")))


def national_trend(revenue_vs_income: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Per year, revenue over all states and the plain mean of state median incomes."""
    return (revenue_vs_income.filter(selected("year", years))
            .groupBy("year")
            .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
                 F.avg(F.col("median_household_income").cast("double"))
                 .alias("avg_median_income")))


def national_index(trend: DataFrame) -> DataFrame:
    """Each series over its own maximum, in long form ``(year, metric, value)``.

    The maximum is a window over the whole (yearly, hence small) trend.
    """
    everything = Window.partitionBy()
    revenue = F.col("total_revenue").cast("double")
    indexed = trend.select(
        "year",
        F.try_divide(F.col("avg_median_income"),
                     F.max("avg_median_income").over(everything)).alias("income_index"),
        F.try_divide(revenue, F.max(revenue).over(everything)).alias("revenue_index"))
    return indexed.unpivot("year", ["income_index", "revenue_index"], "metric", "value")
