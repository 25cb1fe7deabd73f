"""Dashboard analytics on small hand-made marts: gaps, ties, bounds, empty selections."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartograph.operators.analytics import cohorts, income, sales

D = dt.date
# All mart rows below are made up for the tests.
SALES = ("month_label date, year int, month int, state_name string, orders_count bigint, "
         "total_revenue decimal(38,2), avg_order_value double")


def _sales(spark, rows):
    return spark.createDataFrame(
        [(D(y, m, 1), y, m, s, n, Decimal(v), float(v) / n) for y, m, s, n, v in rows], SALES)


def test_yoy_growth_skips_missing_years_and_zero(spark):
    mart = _sales(spark, [(2018, 1, "A", 1, "100.00"), (2020, 3, "A", 1, "0.00"),
                          (2021, 5, "B", 2, "50.00")])
    got = {r.year: r.growth_pct for r in sales.yoy_growth(sales.sales_slice(mart)).collect()}
    assert got == {2018: 0.0, 2020: -100.0, 2021: None}


def test_kpis_and_seasonality_on_empty_selection(spark):
    mart = _sales(spark, [(2018, 1, "A", 1, "10.00"), (2018, 1, "B", 1, "30.00"),
                          (2019, 2, "A", 1, "20.00")])
    everything = sales.sales_kpis(sales.sales_slice(mart)).first()
    assert everything.total_revenue == Decimal("60.00")
    assert everything.avg_monthly_revenue == 30.0 and everything.states_count == 2
    nothing = sales.sales_kpis(sales.sales_slice(mart, years=[])).first()
    assert (nothing.total_revenue, nothing.avg_monthly_revenue, nothing.states_count) == (
        Decimal("0.00"), None, 0)
    seasons = sales.sales_seasonality(sales.sales_slice(mart)).orderBy("month").collect()
    assert [r.month for r in seasons] == list(range(1, 13))
    assert seasons[0].month_abbr == "Jan" and seasons[0].total_revenue == Decimal("40.00")
    assert seasons[2].total_revenue is None


def test_top_states_rank_ties_by_name(spark):
    mart = _sales(spark, [(2018, 1, "B", 1, "10.00"), (2018, 1, "A", 1, "10.00"),
                          (2019, 1, "C", 1, "5.00")])
    got = sorted((r.state_rank, r.state_name) for r in
                 sales.top_states_by_year(sales.sales_slice(mart), n=2).collect())
    assert got == [(1, "A"), (2, "B")]


COHORT = ("cohort_month date, cohort_year int, months_after int, active_users bigint, "
          "cohort_size bigint, retention_pct double")


def test_top_cohorts_need_min_size_and_matrix_fills_gaps(spark):
    rows = [(D(2020, 1, 1), 2020, 0, 19, 19, 100.0), (D(2020, 1, 1), 2020, 1, 19, 19, 100.0),
            (D(2020, 2, 1), 2020, 0, 20, 20, 100.0), (D(2020, 2, 1), 2020, 2, 5, 20, 25.0)]
    mart = spark.createDataFrame(rows, COHORT)
    sliced = cohorts.cohort_slice(mart)
    top = cohorts.top_cohorts(sliced)
    assert [(r.cohort_label, r.mean_retention) for r in top.collect()] == [("2020-02", 62.5)]
    curves = cohorts.retention_curves(sliced, top)
    summary = cohorts.retention_summary(curves, top).first()
    assert (summary.month_1, summary.month_2, summary.month_3) == (None, 25.0, None)
    matrix = cohorts.retention_matrix(curves, top).first()
    assert matrix.month_0 == "20 users (100.0%)" and matrix.month_1 == "0 users (0.0%)"
    assert matrix.month_2 == "5 users (25.0%)" and len(matrix) == 14
    latest = cohorts.retention_latest_point(curves).first()
    assert latest.months_after == 2
    empty = cohorts.top_cohorts(cohorts.cohort_slice(mart, years=[]))
    assert empty.count() == 0


RVI = ("state_name string, state_fips string, year int, total_revenue decimal(38,2), "
       "total_orders bigint, median_household_income bigint, total_population bigint")


def test_population_bands_and_default_year(spark):
    rows = [(f"S{i}", f"{i:02d}", 2022, Decimal("100.00"), 1, 50000 + i, pop)
            for i, pop in enumerate([4_999_999, 5_000_000, 10_000_000, 20_000_000, None, 0])]
    rows += [("S9", "09", 2023, Decimal("1.00"), 1, 1, 1), ("S9", "09", 2024, Decimal("1.00"), 1, 1, 1)]
    mart = spark.createDataFrame(rows, RVI)
    per_capita = income.state_per_capita(mart)
    got = {r.state_name: (r.population_band, r.per_capita_revenue) for r in per_capita.collect()}
    assert got == {"S0": ("< 5M", 100 / 4_999_999), "S1": ("5M–10M", 100 / 5_000_000),
                   "S2": ("10M–20M", 100 / 10_000_000), "S3": ("20M+", 100 / 20_000_000),
                   "S4": ("20M+", None), "S5": ("< 5M", None)}
    two_years = mart.filter("year >= 2023")
    assert {r.year for r in income.state_per_capita(two_years).collect()} == {2023}


def test_fit_is_null_for_constant_income(spark):
    rows = [(f"S{i}", f"{i:02d}", 2022, Decimal(f"{10 * (i + 1)}.00"), 1, 50000, 1000)
            for i in range(4)]
    per_capita = income.state_per_capita(spark.createDataFrame(rows, RVI), year=2022)
    fit = income.income_revenue_fit(per_capita).first()
    assert fit.n == 4 and fit.pearson_r is None and fit.slope is None
    assert income.income_trendline(income.income_revenue_fit(per_capita)).count() == 0


def test_fit_and_trendline_on_a_line(spark):
    rows = [(f"S{i}", f"{i:02d}", 2022, Decimal(f"{2 * i + 1}.00"), 1, 1000 * i, 1)
            for i in range(5)]
    per_capita = income.state_per_capita(spark.createDataFrame(rows, RVI), year=2022)
    fit = income.income_revenue_fit(per_capita).first()
    assert abs(fit.pearson_r - 1) < 1e-12 and abs(fit.slope - 0.002) < 1e-12
    assert abs(fit.intercept - 1) < 1e-9
    line = income.income_trendline(income.income_revenue_fit(per_capita), points=5)
    got = sorted((r.i, r.income, r.fitted_per_capita) for r in line.collect())
    assert [g[1] for g in got] == [0.0, 1000.0, 2000.0, 3000.0, 4000.0]
    assert abs(got[-1][2] - 9.0) < 1e-9


def test_national_index_keeps_null_rows(spark):
    rows = [("A", "01", 2020, Decimal("10.00"), 1, None, 5), ("A", "01", 2021, Decimal("20.00"), 1, 100, 5)]
    trend = income.national_trend(spark.createDataFrame(rows, RVI))
    got = sorted((r.year, r.metric, r.value) for r in income.national_index(trend).collect())
    assert got == [(2020, "income_index", None), (2020, "revenue_index", 0.5),
                   (2021, "income_index", 1.0), (2021, "revenue_index", 1.0)]
