"""Sales view: state-month revenue, headline figures, trend, seasonality, growth."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import month_abbr
from cartograph.operators.analytics.selection import selected


def choice_list(mart: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of ``column``, numbered from 1 as ``sort_order``."""
    values = mart.select(F.col(column).alias("value")).distinct().filter(
        F.col("value").isNotNull())
    return values.withColumn("sort_order",
                             F.row_number().over(Window.orderBy("value")).cast("int"))


def filter_options(sales_by_state: DataFrame, customer_segments: DataFrame) -> DataFrame:
    """Sorted choice lists for the dashboard filters, in long form.

    Kind ``year`` lists the years of the state mart as text (sorted
    numerically), ``state`` its state names and ``income_bracket`` the
    non-NULL brackets of the segment mart (both by code point).
    """
    years = (sales_by_state.select(F.col("year").cast("bigint").alias("_num")).distinct()
             .filter(F.col("_num").isNotNull())
             .select(F.lit("year").alias("kind"), F.col("_num").cast("string").alias("value"),
                     "_num"))
    states = (sales_by_state.select(F.col("state_name").alias("value")).distinct()
              .filter(F.col("value").isNotNull())
              .select(F.lit("state").alias("kind"), "value",
                      F.lit(None).cast("bigint").alias("_num")))
    brackets = (customer_segments.select(F.col("income_bracket").alias("value")).distinct()
                .filter(F.col("value").isNotNull())
                .select(F.lit("income_bracket").alias("kind"), "value",
                        F.lit(None).cast("bigint").alias("_num")))
    order = Window.partitionBy("kind").orderBy("_num", "value")
    return (years.unionByName(states).unionByName(brackets)
            .select("kind", "value", F.row_number().over(order).cast("int").alias("sort_order")))


def sales_slice(sales_by_state: DataFrame, years: Iterable[int] | None = None,
                states: Iterable[str] | None = None) -> DataFrame:
    """State-month revenue rows of the selection with a first-of-month date."""
    start = F.make_date("year", "month", F.lit(1))
    return (sales_by_state
            .filter(selected("year", years) & selected("state_name", states))
            .select("year", "month", "state_name", "total_revenue",
                    start.alias("month_start"), month_abbr(start).alias("month_abbr")))


def sales_kpis(slice_: DataFrame) -> DataFrame:
    """Total revenue, mean monthly revenue over months present, states with sales.

    The mean of monthly totals equals the total over the number of distinct
    months, so one aggregate pass suffices.
    """
    total = F.sum("total_revenue")
    return slice_.agg(
        F.coalesce(total, F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.try_divide(total.cast("double"), F.count_distinct("year", "month"))
        .alias("avg_monthly_revenue"),
        F.count_distinct("state_name").alias("states_count"))


def monthly_sales_trend(slice_: DataFrame) -> DataFrame:
    """Revenue per year and month across the selected states."""
    return (slice_.groupBy("year", "month")
            .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"))
            .select("year", "month", F.make_date("year", "month", F.lit(1)).alias("month_start"),
                    "total_revenue"))


def sales_seasonality(slice_: DataFrame) -> DataFrame:
    """Revenue per calendar month over the selected years: always twelve rows."""
    per_month = (slice_.groupBy("month")
                 .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue")))
    months = slice_.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return (months.join(per_month, "month", "left")
            .select("month", month_abbr(F.make_date(F.lit(2000), "month", F.lit(1)))
                    .alias("month_abbr"), "total_revenue"))


def top_states_by_year(slice_: DataFrame, n: int = 15) -> DataFrame:
    """Yearly revenue of the ``n`` states with the highest revenue in the selection."""
    per_state_year = (slice_.groupBy("state_name", "year")
                      .agg(F.sum("total_revenue").alias("total_revenue")))
    ranking = Window.orderBy(F.col("state_total").desc(), F.col("state_name").asc_nulls_last())
    top = (per_state_year.groupBy("state_name")
           .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("state_total"))
           .withColumn("state_rank", F.row_number().over(ranking).cast("int"))
           .filter(F.col("state_rank") <= n))
    return (per_state_year.join(top, "state_name", "inner")
            .select("state_rank", "state_name", "year",
                    F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
                    "state_total"))


def yoy_growth(slice_: DataFrame) -> DataFrame:
    """Percent revenue change against the previous year present in the selection.

    The earliest year gets 0; a previous year with zero revenue gives NULL.
    """
    yearly = (slice_.groupBy("year")
              .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue")))
    previous = F.lag("total_revenue").over(Window.orderBy("year"))
    change = F.try_divide(F.lit(100.0) * (F.col("total_revenue") - F.col("_prev")).cast("double"),
                          F.col("_prev").cast("double"))
    return (yearly.withColumn("_prev", previous)
            .select("year", "total_revenue",
                    F.when(F.col("_prev").isNull(), F.lit(0.0))
                    .when(F.col("_prev") == 0, F.lit(None).cast("double"))
                    .otherwise(change).alias("growth_pct")))
