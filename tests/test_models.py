"""Models without a closed-form answer: held-out accuracy, brute force, round trips."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from cartograph.operators import forecasting, monitoring
from cartograph.operators.customers import churn_risk
from cartograph.plans import jobs
from cartograph.plans.build import star_for

D = dt.date


# Series, mixes and prices built below are made up for the tests.


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_scores_beat_chance_on_held_out_half_year(spark, data_dir):
    star = star_for(spark, str(data_dir / "sf0.01"))
    scores = churn_risk(star.fct_orders, D(2023, 12, 31))
    back = (star.fct_orders.filter(F.col("date_key").between("2024-01-01", "2024-06-30"))
            .select("user_key").distinct().withColumn("_back", F.lit(True)))
    rows = scores.join(back, "user_key", "left").collect()
    population = (star.fct_orders.filter(F.col("date_key").between("2023-07-05", "2023-12-31"))
                  .select("user_key").distinct().count())
    assert len(rows) == population
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert _auc([r.churn_probability for r in rows], [r._back is None for r in rows]) >= 0.6


def test_churn_model_sees_no_line_after_the_cutoff(spark, data_dir):
    star = star_for(spark, str(data_dir / "sf0.01"))
    cut = star.fct_orders.filter(F.col("date_key") <= "2023-12-31")
    full = sorted(tuple(r) for r in churn_risk(star.fct_orders, D(2023, 12, 31)).collect())
    assert full == sorted(tuple(r) for r in churn_risk(cut, D(2023, 12, 31)).collect())


def test_forecast_recovers_a_linear_series(spark):
    rows = [("s", D(2021 + (m - 1) // 12, (m - 1) % 12 + 1, 1), 100.0 + 2 * m)
            for m in range(1, 37)]
    series = spark.createDataFrame(rows, "series string, month date, value double")
    got = forecasting.sales_forecast(series, D(2023, 12, 31), horizon=3).orderBy("month").collect()
    assert [r.month for r in got] == [D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)]
    for r, m in zip(got, (37, 38, 39)):
        assert math.isclose(r.forecast, 100.0 + 2 * m, rel_tol=1e-9)


def test_forecast_held_out_half_year(spark, data_dir):
    star = star_for(spark, str(data_dir / "sf0.01"))
    series = forecasting.monthly_series(star.mart("mart_sales_by_state"), "state_name")
    forecast = forecasting.sales_forecast(series, D(2023, 12, 31))
    actual = series.filter(F.col("month").between("2024-01-01", "2024-06-30"))
    joined = forecast.join(actual, ["series", "month"], "inner")
    totals = joined.agg(F.sum("forecast").alias("f"), F.sum("value").alias("a")).first()
    naive = series.filter(F.col("month").between("2023-07-01", "2023-12-31")).agg(
        F.sum("value")).first()[0]
    assert abs(totals.f - totals.a) <= 0.10 * totals.a
    assert abs(totals.f - totals.a) < abs(naive - totals.a)


SALES = "month_label date, state_name string, total_revenue decimal(38,2), orders_count bigint"


def test_anomalies_match_pandas_rolling(spark):
    values = [100, 102, 98, 101, 99, 100, 103, 97, 500, 100]
    rows = [(D(2020, m + 1, 1), "A", Decimal(v), 1) for m, v in enumerate(values)]
    got = {r.month_label: r for r in monitoring.revenue_anomalies(
        spark.createDataFrame(rows, SALES)).collect()}
    frame = pd.Series([float(v) for v in values])
    mean = frame.shift(1).rolling(12, min_periods=1).mean()
    std = frame.shift(1).rolling(12, min_periods=2).std()
    for i, (month, _, _, _) in enumerate(rows):
        r = got[month]
        if i == 0:
            assert r.baseline_mean is None
            continue
        assert math.isclose(r.baseline_mean, mean[i])
        if not math.isnan(std[i]):
            assert math.isclose(r.baseline_std, std[i])
    flagged = [m for m, r in got.items() if r.is_anomaly]
    assert flagged == [D(2020, 9, 1)]


def test_mix_drift_matches_brute_force_psi(spark):
    fact_rows, months = [], [D(2020, m, 1) for m in range(1, 6)]
    mix = {1: {"x": 5, "y": 5}, 2: {"x": 6, "y": 4}, 3: {"x": 5, "y": 5},
           4: {"x": 1, "y": 9}, 5: {"x": 5, "y": 4, "z": 1}}
    for m, counts in mix.items():
        for cat, n in counts.items():
            fact_rows += [(D(2020, m, 1), f"P{cat}")] * n
    fact = spark.createDataFrame(fact_rows, "date_key date, product_key string")
    dims = spark.createDataFrame([(f"P{c}", c) for c in "xyz"], "product_key string, category string")
    got = {r.month_label: r for r in
           monitoring.mix_drift(fact, dims, "product_key", "product_key", "category").collect()}
    assert sorted(got) == months[1:]
    for i, month in enumerate(months[1:], start=2):
        base = {}
        for k in range(max(1, i - 3), i):
            for cat, n in mix[k].items():
                base[cat] = base.get(cat, 0) + n
        cur = mix[i]
        cats = set(base) | set(cur)
        p = {c: max(cur.get(c, 0) / sum(cur.values()), 1e-4) for c in cats}
        q = {c: max(base.get(c, 0) / sum(base.values()), 1e-4) for c in cats}
        psi = sum((p[c] - q[c]) * math.log(p[c] / q[c]) for c in cats)
        assert math.isclose(got[month].psi, psi, rel_tol=1e-9)
        assert got[month].alert == (psi > 0.2)


def test_price_sensitivity_recovers_known_elasticity(spark):
    rows = []
    for product in range(4):
        for price in (5, 10, 20, 40):
            qty = max(1, round(400 * price ** -1.0))
            rows += [(f"P{product}", Decimal(f"{price + product}.00"), qty)] * 3
    fact = spark.createDataFrame(rows, "product_key string, unit_price decimal(10,2), quantity int")
    dims = spark.createDataFrame([(f"P{p}", "C") for p in range(4)],
                                 "product_key string, category string")
    got = forecasting.price_sensitivity(fact, dims).first()
    assert got.products == 4 and got.price_points == 16
    assert -1.2 < got.elasticity < -0.8


def test_published_marts_round_trip(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    summary = {r.mart: r for r in jobs.publish_marts(spark, folder).collect()}
    star = star_for(spark, folder)
    for name, row in summary.items():
        published = spark.read.parquet(row.path).select(*star.mart(name).columns)
        assert published.exceptAll(star.mart(name)).count() == 0
        assert star.mart(name).exceptAll(published).count() == 0
        assert row.rows == published.count()
        assert spark.table(name).count() == row.rows
