"""Splitting monthly series into trend and seasonal effect by medians.

Medians let one odd month move neither part much, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.operators.star import calendar_days

LEAST_MONTHS = 24
REACH = 6  # months on either side of the one in the middle of a year
_NOISE = 1e-6


def _median(values: Column) -> Column:
    return F.percentile(values, F.lit(0.5))


def monthly_totals(sales: DataFrame, key: str) -> DataFrame:
    """``key``, ``month`` and ``revenue`` from a key's first month to its last, 0 without sales."""
    found = sales.groupBy(key, "month").agg(F.sum("total_revenue").alias("revenue"))
    spans = found.groupBy(key).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = spans.select(key, F.explode(F.filter(
        calendar_days(F.col("first"), F.col("last")), lambda day: F.dayofmonth(day) == 1)).alias("month"))
    return months.join(found, [key, "month"], "left").select(
        key, "month", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def seasonal_trend(sales: DataFrame, key: str = "category") -> DataFrame:
    """Trend and seasonal effect of each key's monthly revenue.

    The level of a month is the median of the 13 months around it.  A calendar month's
    effect is its median distance from the level, less the mean of the twelve, and the
    trend is the median of the nearby months without their effects.  Series shorter
    than two years have neither.
    """
    series = Window.partitionBy(key)
    nearby = series.orderBy("month").rowsBetween(-REACH, REACH)
    value = F.col("revenue").cast("double")
    levels = (monthly_totals(sales, key)
              .withColumn("length", F.count("*").over(series))
              .withColumn("level", F.when(F.count("*").over(nearby) == 2 * REACH + 1, _median(value).over(nearby))))
    effects = (levels.filter(F.col("length") >= LEAST_MONTHS).groupBy(key, F.month("month").alias("season"))
               .agg(_median(value - F.col("level")).alias("effect"))
               .withColumn("effect", F.col("effect") - F.avg("effect").over(series)))
    parts = levels.withColumn("season", F.month("month")).join(effects, [key, "season"], "left")
    trend = F.when(F.col("effect").isNotNull(), _median(value - F.col("effect")).over(nearby))
    return parts.withColumn("trend", trend).select(
        key, "month", "revenue",
        *[F.when(F.abs(c) < _NOISE, 0.0).otherwise(F.col(c)).alias(name)
          for c, name in (("trend", "trend"), ("effect", "seasonal_effect"))])
