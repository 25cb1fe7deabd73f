"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartograph.operators.approx import approx_distinct_buyers, approx_order_value_quantiles
from cartograph.plans.build import star_for


def test_distinct_buyers_within_five_percent(spark, data_dir):
    star = star_for(spark, str(data_dir / "sf0.01"))
    approx = approx_distinct_buyers(star.fct_orders, star.dim_date, star.dim_state)
    exact = (star.fct_orders.join(star.dim_state, F.col("state_key") == F.col("state_fips"))
             .groupBy(F.trunc("date_key", "month").alias("month_label"), "state_name")
             .agg(F.count_distinct("user_key").alias("exact"), F.count("*").alias("lines")))
    joined = approx.join(exact, ["month_label", "state_name"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.exact_lines == r.lines
        assert abs(r.approx_buyers - r.exact) <= 0.05 * r.exact


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    star = star_for(spark, str(data_dir / "sf0.01"))
    result = approx_order_value_quantiles(star.fct_orders, star.dim_product).collect()
    values = (star.fct_orders.join(star.dim_product, "product_key")
              .groupBy("category")
              .agg(F.sort_array(F.collect_list(F.col("order_value").cast("double"))).alias("v"))
              .collect())
    by_category = {r.category: r.v for r in values}
    for r in result:
        ordered = by_category[r.category]
        n = len(ordered)
        assert r.lines == n
        for q, value in ((0.5, r.p50_value), (0.9, r.p90_value), (0.99, r.p99_value)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (r.category, q, value)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_quantiles_count_repeated_values_and_skip_missing_ones(spark):
    # Made-up lines: 98 of 1.00, one of 5.00 and one of 7.00 over two products, and one without a value.
    lines = [("A", 1)] * 60 + [("B", 1)] * 38 + [("A", 5), ("B", 7), ("B", None), ("C", None)]
    fact = spark.createDataFrame(lines, "product_key string, order_value int")
    products = spark.createDataFrame([("A", "toy"), ("B", "toy"), ("C", None)], "product_key string, category string")
    found = {tuple(r) for r in approx_order_value_quantiles(fact, products).collect()}
    assert found == {("toy", 101, 1.0, 1.0, 5.0), (None, 1, None, None, None)}
