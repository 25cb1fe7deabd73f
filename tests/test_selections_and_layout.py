"""Buyer overlap against exact counts, file skipping of the clustered fact, seasonal parts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartograph.operators.seasonality import seasonal_trend
from cartograph.plans import jobs


def test_overlap_estimates_are_close_to_exact_counts(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    star = jobs.star_for(spark, tables)
    lines = star.orders_enriched.join(star.dim_product.select("product_key", F.col("category").alias("cat")), "product_key")
    buyers: dict[tuple, set] = {}
    for r in lines.select("survey_responseid", F.col("order_year").cast("string"), F.coalesce("final_fips", F.lit("00")),
                          "cat", "income_bracket").distinct().collect():
        for name, value in zip(("year", "state_key", "category", "income_bracket"), r[1:], strict=True):
            if value is not None:
                buyers.setdefault((name, value), set()).add(r[0])
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.buyer_overlap(spark, tables).collect()}
    assert len(found) == len(buyers) * (len(buyers) - 1) // 2
    for a, b in combinations(sorted(buyers), 2):
        x, y = buyers[a], buyers[b]
        exact = (len(x), len(y), len(x & y), len(x | y))
        assert all(abs(e - g) <= 0.05 * exact[3] for e, g in zip(exact, found[(*a, *b)], strict=True)), (a, b)


def test_filters_on_state_and_on_month_skip_most_files(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    files = jobs.cluster_fact_table(spark, tables).collect()
    stored = jobs.star_for(spark, tables).store.read("fct_orders_clustered")
    fact = jobs.fct_orders(spark, tables)
    assert stored.exceptAll(fact).isEmpty() and stored.count() == fact.count()
    total = sum(f.line_count for f in files)
    assert len(files) >= 64 and max(f.line_count for f in files) <= 0.05 * total == 0.05 * fact.count()
    for r in fact.groupBy("state_key").count().collect():
        read = sum(f.min_state <= r.state_key <= f.max_state for f in files)
        assert read <= (r["count"] / total + 0.3) * len(files)
    for r in fact.groupBy(F.trunc("date_key", "month").alias("first"), F.last_day("date_key").alias("last")).count().collect():
        read = sum(f.min_date <= r["last"] and f.max_date >= r["first"] for f in files)
        assert read <= (r["count"] / total + 0.3) * len(files)


def test_staged_files_are_sorted_by_date(spark, data_dir):
    staged = jobs.star_for(spark, str(data_dir / "sf0.01")).staged_purchases
    for file in staged.inputFiles():
        dates = [r.order_date for r in spark.read.parquet(file).select("order_date").collect()]
        assert dates == sorted(dates)


def _series(spark, values: list[float], category: str = "toy"):
    rows = [(category, dt.date(2018 + k // 12, k % 12 + 1, 1), float(v)) for k, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "category string, month date, total_revenue double")


def test_one_odd_month_moves_neither_part(spark):
    season = [12, -8, 0, 4, -4, 6, -10, 2, 8, -6, -2, -2]
    plain = [1000 + season[k % 12] for k in range(48)]
    odd = [*plain[:20], 9e6, *plain[21:]]
    for values in (plain, odd):
        found = sorted(seasonal_trend(_series(spark, values)).collect(), key=lambda r: r.month)
        assert [r.seasonal_effect for r in found] == pytest.approx([season[k % 12] for k in range(48)], abs=2)
        assert all(r.trend == pytest.approx(1000, abs=2) for r in found)


def test_short_series_have_no_parts_and_gaps_count_as_zero(spark):
    found = sorted(seasonal_trend(_series(spark, [5, None, None, 7])).collect(), key=lambda r: r.month)
    assert [(float(r.revenue), r.trend, r.seasonal_effect) for r in found] == [
        (5, None, None), (0, None, None), (0, None, None), (7, None, None)]
