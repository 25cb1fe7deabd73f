"""Customer segment view: age group and income bracket figures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions.calendar import AGE_GROUP_ORDER
from cartograph.operators.analytics.selection import selected


def segment_slice(customer_segments: DataFrame, years: Iterable[int] | None = None,
                  brackets: Iterable[str] | None = None) -> DataFrame:
    """Segment mart rows of the selected years and income brackets."""
    return customer_segments.filter(selected("year", years)
                                    & selected("income_bracket", brackets))


def segment_kpis(slice_: DataFrame, weighted: bool = False) -> DataFrame:
    """Total lines, total revenue and the mean segment average line value.

    By default each segment-year's average counts once (an unweighted mean
    of means); ``weighted=True`` divides total revenue by total lines.
    """
    revenue = F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,2)")
    lines = F.coalesce(F.sum("orders_count"), F.lit(0)).cast("bigint")
    if weighted:
        average = F.try_divide(F.sum("total_revenue").cast("double"), F.sum("orders_count"))
    else:
        average = F.avg("avg_order_value")
    return slice_.agg(lines.alias("total_orders"), revenue.alias("total_revenue"),
                      average.alias("avg_order_value"))


def aov_by_age(slice_: DataFrame) -> DataFrame:
    """Each segment-year's average line value with the age group's display position."""
    position = F.array_position(F.array(*[F.lit(a) for a in AGE_GROUP_ORDER]), F.col("age_group"))
    return slice_.select("age_group", "year", "income_bracket", "avg_order_value",
                         F.nullif(position, F.lit(0)).cast("int").alias("age_order"))


def revenue_by_income(slice_: DataFrame) -> DataFrame:
    """Revenue per year and income bracket; NULL brackets are left out."""
    return (slice_.filter(F.col("income_bracket").isNotNull())
            .groupBy("year", "income_bracket")
            .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue")))


def orders_by_age(slice_: DataFrame) -> DataFrame:
    """Line count per year and age group; NULL age groups are left out."""
    return (slice_.filter(F.col("age_group").isNotNull())
            .groupBy("year", "age_group")
            .agg(F.sum("orders_count").cast("bigint").alias("orders_count")))
