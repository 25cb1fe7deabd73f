"""Product and category view: top product-years and category rankings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.operators.analytics.selection import selected

UNKNOWN_CATEGORY = "UNKNOWN"
UNKNOWN_LABEL = "Unknown (Unclassified)"


def top_products_selected(top_products: DataFrame, years: Iterable[int] | None = None,
                          n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue rows of the top-products mart in the selected years.

    Rows are filtered after the mart's own cut and not re-aggregated.
    """
    ranking = Window.orderBy(F.col("total_revenue").desc_nulls_last(),
                             F.col("total_quantity").desc_nulls_last(),
                             F.col("product_key").asc_nulls_last(),
                             F.col("year").asc_nulls_last())
    return (top_products.filter(selected("year", years))
            .withColumn("rank", F.row_number().over(ranking).cast("int"))
            .filter(F.col("rank") <= n)
            .select("rank", "product_key", "title", "category", "year", "total_quantity",
                    "total_revenue"))


def category_slice(sales_by_category: DataFrame,
                   years: Iterable[int] | None = None) -> DataFrame:
    """Category mart rows of the selected years (``month`` stays a date)."""
    return (sales_by_category.filter(selected("year", years))
            .select("year", "month", "category", "total_revenue", "orders_count"))


def _category_totals(slice_: DataFrame) -> DataFrame:
    return (slice_.groupBy("category")
            .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue")))


def top_categories(slice_: DataFrame, n: int = 6, include_unknown: bool = False) -> DataFrame:
    """The ``n`` categories with the highest revenue (unknown excluded by default)."""
    totals = _category_totals(slice_)
    if not include_unknown:
        totals = totals.filter(F.col("category").isNull()
                               | (F.col("category") != UNKNOWN_CATEGORY))
    ranking = Window.orderBy(F.col("total_revenue").desc_nulls_last(),
                             F.col("category").asc_nulls_last())
    return (totals.withColumn("rank", F.row_number().over(ranking).cast("int"))
            .filter(F.col("rank") <= n)
            .select("rank", "category", "total_revenue"))


def category_ranking(slice_: DataFrame) -> DataFrame:
    """Every category by descending revenue, the unknown category last and labelled."""
    is_unknown = F.coalesce(F.col("category") == UNKNOWN_CATEGORY, F.lit(False))
    ranking = Window.orderBy(is_unknown.asc(), F.col("total_revenue").desc_nulls_last(),
                             F.col("category").asc_nulls_last())
    return (_category_totals(slice_)
            .select(F.row_number().over(ranking).cast("int").alias("rank"), "category",
                    F.when(is_unknown, F.lit(UNKNOWN_LABEL)).otherwise(F.col("category"))
                    .alias("category_label"),
                    "total_revenue"))


def _chosen(slice_: DataFrame, categories: Iterable[str] | None) -> DataFrame:
    if categories is None:
        return slice_.join(top_categories(slice_).select("category"), "category", "left_semi")
    return slice_.filter(selected("category", categories))


def category_yearly_sales(slice_: DataFrame,
                          categories: Iterable[str] | None = None) -> DataFrame:
    """Revenue per year of each chosen category (default: the top six)."""
    return (_chosen(slice_, categories).groupBy("year", "category")
            .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue")))


def category_aov(slice_: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """Line-weighted average value per chosen category: revenue over lines."""
    return (_chosen(slice_, categories).groupBy("category")
            .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
                 F.sum("orders_count").cast("bigint").alias("orders_count"))
            .withColumn("avg_order_value",
                        F.try_divide(F.col("total_revenue").cast("double"),
                                     F.col("orders_count"))))


def bottom_categories(slice_: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest-revenue categories, the unknown category included."""
    ranking = Window.orderBy(F.col("total_revenue").asc_nulls_last(),
                             F.col("category").asc_nulls_last())
    return (_category_totals(slice_)
            .withColumn("rank", F.row_number().over(ranking).cast("int"))
            .filter(F.col("rank") <= n)
            .select("rank", "category", "total_revenue"))
