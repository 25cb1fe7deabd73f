"""Buyer counts and value quantiles cheap enough for every dashboard refresh.

The map side reduces each task's lines to one small sketch per group, or to
one count per product and value, before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import month_start
from cartograph.functions.joins import broadcast_if_small

# HyperLogLog register count exponent: 2**14 registers give a relative
# standard error of about 0.8%.
HLL_LG_K = 14

# Percentiles of the line value: median, 90th and 99th.
PERCENTS = (50, 90, 99)


def approx_distinct_buyers(fact: DataFrame, dates: DataFrame, states: DataFrame) -> DataFrame:
    """Estimated distinct buyers and exact lines per month and state name.

    A HyperLogLog sketch of buyers is built per (month, state key), the
    state lookup is joined to those few rows, and sketches of one state name
    are merged.  A FIPS listed twice in the lookup counts its lines twice,
    as in the state sales mart, but never its buyers.
    """
    days = broadcast_if_small(dates.select("date_key"))
    per_key = (fact.join(days, "date_key", "inner")
               .groupBy(month_start("date_key").alias("month_label"), "state_key")
               .agg(F.hll_sketch_agg("user_key", HLL_LG_K).alias("_sketch"),
                    F.count("*").alias("_lines")))
    lookup = broadcast_if_small(states.select("state_fips", "state_name"))
    return (per_key.join(lookup, per_key["state_key"] == lookup["state_fips"], "inner")
            .groupBy("month_label", "state_name")
            .agg(F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_lines").alias("exact_lines"))
            .select("month_label", "state_name",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("approx_buyers"),
                    "exact_lines"))


def approx_order_value_quantiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile line value per category.

    Prices repeat, so the lines of a product shrink to one count per value
    before they are joined and ranked.  A percentile is the smallest value
    with at least that share of the category's lines at or below it.  Lines
    without a value count as lines only.
    """
    counts = (fact.groupBy("product_key", F.col("order_value").cast("double").alias("value"))
              .agg(F.count("*").alias("n"))
              .join(products.select("product_key", "category"), "product_key")
              .groupBy("category", "value").agg(F.sum("n").alias("n")))
    category = Window.partitionBy("category")
    valued = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    upto = category.orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select("category", "value", "n", F.sum(valued).over(upto).alias("_rank"),
                           F.sum(valued).over(category).alias("_valued"))
    return ranked.groupBy("category").agg(
        F.sum("n").alias("lines"),
        *[F.min(F.when(F.col("_rank") * 100 >= F.col("_valued") * p, F.col("value"))).alias(f"p{p}_value")
          for p in PERCENTS])
