"""Cohort view: retention slices, the best cohorts and their curves and matrix."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.operators.analytics.selection import selected

SLICE_COLUMNS = ("cohort_month", "cohort_label", "cohort_year", "months_after", "active_users",
                 "cohort_size", "retention_pct")


def cohort_bounds(cohort_retention: DataFrame) -> DataFrame:
    """First and last cohort year and the largest month offset (NULLs when empty)."""
    return cohort_retention.agg(F.min("cohort_year").alias("min_cohort_year"),
                                F.max("cohort_year").alias("max_cohort_year"),
                                F.max("months_after").alias("max_months_after"))


def cohort_slice(cohort_retention: DataFrame, years: Iterable[int] | None = None,
                 months: tuple[int, int] = (0, 12)) -> DataFrame:
    """Rows of the selected cohort years within an inclusive month-offset range."""
    lo, hi = months
    return (cohort_retention
            .filter(selected("cohort_year", years) & F.col("months_after").between(lo, hi))
            .withColumn("cohort_label", F.date_format("cohort_month", "yyyy-MM"))
            .select(*SLICE_COLUMNS))


def top_cohorts(slice_: DataFrame, n: int = 3, min_size: int = 20) -> DataFrame:
    """The ``n`` cohorts of at least ``min_size`` buyers with the best mean retention.

    The mean is over the slice rows present (absent months are skipped,
    month 0 counts when in range).  Ties go to the earlier cohort.
    """
    ranking = Window.orderBy(F.col("mean_retention").desc_nulls_last(), F.col("cohort_month"))
    return (slice_.groupBy("cohort_month", "cohort_label")
            .agg(F.max("cohort_size").alias("cohort_size"),
                 F.avg("retention_pct").alias("mean_retention"))
            .filter(F.col("cohort_size") >= min_size)
            .withColumn("rank", F.row_number().over(ranking).cast("int"))
            .filter(F.col("rank") <= n)
            .select("rank", "cohort_month", "cohort_label", "cohort_size", "mean_retention"))


def retention_curves(slice_: DataFrame, top: DataFrame) -> DataFrame:
    """Slice rows of the top cohorts."""
    return slice_.join(top.select("cohort_month"), "cohort_month", "left_semi")


def retention_latest_point(curves: DataFrame) -> DataFrame:
    """The curve point at the largest offset; ties go to the earliest cohort."""
    return curves.orderBy(F.col("months_after").desc(), F.col("cohort_month").asc()).limit(1)


def _cells_by_offset(curves: DataFrame, offsets: Iterable[int], cell) -> DataFrame:
    """One row per cohort with one column per offset, built by conditional aggregation."""
    return curves.groupBy("cohort_month").agg(*[
        F.max(F.when(F.col("months_after") == k, cell)).alias(f"month_{k}") for k in offsets])


def retention_summary(curves: DataFrame, top: DataFrame) -> DataFrame:
    """Retention of each top cohort one, two and three months after its start."""
    cells = _cells_by_offset(curves, (1, 2, 3), F.col("retention_pct"))
    return (top.select("cohort_month", "cohort_label")
            .join(cells, "cohort_month", "left")
            .select("cohort_label", "month_1", "month_2", "month_3"))


def retention_matrix(curves: DataFrame, top: DataFrame,
                     months: tuple[int, int] = (0, 12)) -> DataFrame:
    """Cohort-by-offset text cells such as ``12 users (34.5%)``; absent cells are zero."""
    offsets = range(months[0], months[1] + 1)
    text = F.format_string("%d users (%.1f%%)", F.col("active_users"), F.col("retention_pct"))
    cells = _cells_by_offset(curves, offsets, text)
    return (top.select("cohort_month", "cohort_label")
            .join(cells, "cohort_month", "left")
            .select("cohort_label", *[F.coalesce(F.col(f"month_{k}"), F.lit("0 users (0.0%)"))
                                      .alias(f"month_{k}") for k in offsets]))
