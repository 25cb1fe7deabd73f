"""Physical plans: no Python in the hot path, no cartesian products, pushed filters."""

from __future__ import annotations

import pytest

from cartograph.operators import staging
from cartograph.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "stg_purchases", "mart_sales_by_state", "mart_sales_by_category", "mart_customer_segments",
    "mart_cohort_retention", "mart_top_products", "mart_revenue_by_income_state",
    "mart_revenue_vs_income", "customer_lifetime_value", "basket_pairs",
    "frequent_product_sets", "approx_distinct_buyers", "ingest_purchase_drops",
    "late_data_restatement", "income_trendline", "sales_kpis", "category_mix_drift"])
def test_no_python_or_cartesian_operators(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_staging_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(jobs.stg_purchases(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date)" in plan
    assert "GreaterThanOrEqual(order_date,2018-01-01)" in plan
    assert "IsNotNull(survey_responseid)" in plan


def test_dedup_limits_groups_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.dedup_purchases(spark, str(data_dir / "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", [
    "filter_options", "retention_matrix", "income_trendline", "category_aov", "basket_pairs",
    "frequent_product_sets", "sales_forecast", "category_mix_drift", "buyer_rfm_segments",
    "category_cross_sell", "late_data_restatement"])
def test_large_inputs_are_read_once(spark, data_dir, name):
    import re
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    for table in ("fct_orders", "orders_enriched", r"purchases\.parquet"):
        assert len(re.findall(rf"FileScan parquet [^\n]*{table}", plan)) <= 1, (table, plan)


def test_staged_lines_are_sorted_by_date_without_another_sort(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "purchases.parquet"))
    staged = staging.stg_purchases(raw)
    sorts = [frame._jdf.queryExecution().executedPlan().toString().count("Sort [")
             for frame in (staged, staged.sortWithinPartitions("order_date"))]
    assert sorts[0] == sorts[1]


def test_staged_lines_are_not_sorted_before_their_shuffle(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "purchases.parquet"))
    plan = staging.stg_purchases(raw)._jdf.queryExecution().executedPlan().toString()
    after, *before = plan.split("Exchange hashpartitioning")
    assert len(before) == 1 and "Sort [" in after
    assert "Sort [" not in before[0]
