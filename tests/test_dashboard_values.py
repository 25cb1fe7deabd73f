"""Dashboard operators against values worked out by hand from small marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartograph.operators.analytics import categories, cohorts, sales, segments

# All mart rows below are made up for the tests.
CATEGORY_SALES = [
    (2019, dt.date(2019, 1, 5), "BOOK", "10.00", 1),
    (2019, dt.date(2019, 1, 6), "BOOK", "30.00", 3),
    (2020, dt.date(2020, 2, 1), "BOOK", "20.00", 1),
    (2019, dt.date(2019, 3, 1), "TOY", "60.00", 2),
    (2020, dt.date(2020, 3, 1), "LAMP", "5.00", 4),
    (2020, dt.date(2020, 3, 1), "UNKNOWN", "500.00", 9),
    (2020, dt.date(2020, 3, 2), None, "1.00", 1),
]
SEGMENTS = [
    ("25 - 34 years", "low", 2019, 2, "20.00", 10.0),
    ("18 - 24 years", "low", 2019, 1, "40.00", 40.0),
    ("18 - 24 years", "high", 2020, 5, "50.00", 10.0),
    (None, "high", 2020, 2, "6.00", 3.0),
    ("not an age", None, 2020, 1, "7.00", 7.0),
]


@pytest.fixture
def category_sales(spark):
    return categories.category_slice(spark.createDataFrame(
        [(y, m, c, Decimal(v), n) for y, m, c, v, n in CATEGORY_SALES],
        "year int, month date, category string, total_revenue decimal(38,2), orders_count bigint"))


@pytest.fixture
def segment_mart(spark):
    return spark.createDataFrame(
        [(a, b, y, n, n, Decimal(v), m) for a, b, y, n, v, m in SEGMENTS],
        "age_group string, income_bracket string, year int, orders_count bigint, total_units bigint, "
        "total_revenue decimal(38,2), avg_order_value double")


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_filter_options_sort_years_by_number(spark, segment_mart):
    states = spark.createDataFrame([(2020, "Ohio"), (999, "Iowa"), (2020, "Iowa"), (None, None)],
                                   "year int, state_name string")
    assert _rows(sales.filter_options(states, segment_mart)) == {
        ("year", "999", 1), ("year", "2020", 2), ("state", "Iowa", 1), ("state", "Ohio", 2),
        ("income_bracket", "high", 1), ("income_bracket", "low", 2)}


def test_monthly_trend_adds_up_states(spark):
    mart = spark.createDataFrame(
        [(2020, 2, "Ohio", Decimal("1.50")), (2020, 2, "Iowa", Decimal("2.25")), (2021, 2, "Iowa", Decimal("4.00"))],
        "year int, month int, state_name string, total_revenue decimal(38,2)")
    assert _rows(sales.monthly_sales_trend(sales.sales_slice(mart))) == {
        (2020, 2, dt.date(2020, 2, 1), Decimal("3.75")), (2021, 2, dt.date(2021, 2, 1), Decimal("4.00"))}
    assert _rows(sales.monthly_sales_trend(sales.sales_slice(mart, states=["Ohio"]))) == {
        (2020, 2, dt.date(2020, 2, 1), Decimal("1.50"))}


def test_top_products_break_ties_by_quantity_then_key(spark):
    mart = spark.createDataFrame(
        [("A", "a", "TOY", 2020, 1, Decimal(9)), ("B", "b", "TOY", 2020, 5, Decimal(9)),
         ("C", "c", None, 2020, 5, Decimal(9)), ("D", "d", "TOY", 2019, 1, Decimal(50))],
        "product_key string, title string, category string, year int, total_quantity bigint, "
        "total_revenue decimal(38,2)")

    def ranked(**choice):
        return [r.product_key for r in categories.top_products_selected(mart, **choice).orderBy("rank").collect()]

    assert ranked() == ["D", "B", "C", "A"]
    assert ranked(years=[2020], n=2) == ["B", "C"]
    assert ranked(years=[]) == []


def test_category_slice_selects_years(category_sales):
    assert categories.category_slice(category_sales, years=[2019]).count() == 3
    assert categories.category_slice(category_sales, years=[]).count() == 0


def test_categories_are_ranked_by_revenue(category_sales):
    money = Decimal
    # BOOK and TOY both sold for 60.
    assert _rows(categories.top_categories(category_sales, n=3)) == {
        (1, "BOOK", money(60)), (2, "TOY", money(60)), (3, "LAMP", money(5))}
    assert _rows(categories.top_categories(category_sales, n=1, include_unknown=True)) == {
        (1, "UNKNOWN", money(500))}
    assert _rows(categories.bottom_categories(category_sales, n=2)) == {(1, None, money(1)), (2, "LAMP", money(5))}
    assert _rows(categories.category_ranking(category_sales)) == {
        (1, "BOOK", "BOOK", money(60)), (2, "TOY", "TOY", money(60)), (3, "LAMP", "LAMP", money(5)),
        (4, None, None, money(1)), (5, "UNKNOWN", "Unknown (Unclassified)", money(500))}


def test_chosen_categories_by_year_and_per_line(category_sales):
    chosen = ["BOOK", "LAMP"]
    assert _rows(categories.category_yearly_sales(category_sales, chosen)) == {
        (2019, "BOOK", Decimal(40)), (2020, "BOOK", Decimal(20)), (2020, "LAMP", Decimal(5))}
    assert _rows(categories.category_aov(category_sales, chosen)) == {
        ("BOOK", Decimal(60), 5, 12.0), ("LAMP", Decimal(5), 4, 1.25)}


def test_segment_figures(segment_mart):
    everyone = segments.segment_slice(segment_mart)
    # The plain mean counts each segment once: (10 + 40 + 10 + 3 + 7) / 5.
    assert tuple(segments.segment_kpis(everyone).first()) == (11, Decimal(123), 14.0)
    assert segments.segment_kpis(everyone, weighted=True).first().avg_order_value == pytest.approx(123 / 11)
    low = segments.segment_slice(segment_mart, years=[2019], brackets=["low"])
    assert tuple(segments.segment_kpis(low).first()) == (3, Decimal(60), 25.0)
    assert tuple(segments.segment_kpis(segments.segment_slice(segment_mart, years=[])).first()) == (0, Decimal(0), None)


def test_segments_by_age_and_income(segment_mart):
    assert _rows(segments.aov_by_age(segment_mart)) == {
        ("25 - 34 years", 2019, "low", 10.0, 2), ("18 - 24 years", 2019, "low", 40.0, 1),
        ("18 - 24 years", 2020, "high", 10.0, 1), (None, 2020, "high", 3.0, None),
        ("not an age", 2020, None, 7.0, None)}
    assert _rows(segments.revenue_by_income(segment_mart)) == {(2019, "low", Decimal(60)), (2020, "high", Decimal(56))}
    assert _rows(segments.orders_by_age(segment_mart)) == {
        (2019, "25 - 34 years", 2), (2019, "18 - 24 years", 1), (2020, "18 - 24 years", 5), (2020, "not an age", 1)}


def test_cohort_bounds(spark):
    mart = spark.createDataFrame([(2019, 3), (2021, 0), (2020, 14)], "cohort_year int, months_after int")
    assert tuple(cohorts.cohort_bounds(mart).first()) == (2019, 2021, 14)
    assert tuple(cohorts.cohort_bounds(mart.limit(0)).first()) == (None, None, None)
