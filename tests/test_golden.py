"""The golden micro-fixture: every layer against hand-checked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartograph.operators import marts as M
from cartograph.operators import quality
from cartograph.plans.build import build_star_schema
from cartograph.sources.store import TableStore
from fixtures import golden_tables

D = dt.date


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("golden")))
    return build_star_schema(golden_tables(spark), store)


def natural(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=natural)


def test_staging_counts(star):
    staged = star.stg_purchases()
    assert staged.count() == 6
    total = staged.selectExpr("sum(unit_price * quantity) v", "sum(quantity) q").first()
    assert total.v == Decimal("77.00") and total.q == 9
    assert star.stg_survey.count() == 3
    assert star.stg_state_demographics.count() == 3


def test_fact_and_enriched(star):
    assert star.orders_enriched.count() == 6
    assert star.fct_orders.count() == 6
    assert star.fct_orders.selectExpr("sum(order_value)").first()[0] == Decimal("77.00")
    unknown = star.fct_orders.filter("state_key = '00'").count()
    assert unknown == 1  # the digital gift card of R1: CALIFORNIA is not California
    row6 = star.orders_enriched.filter("shipping_postal = 'ZZ'").first()
    assert (row6.final_postal, row6.final_fips, row6.product_key) == ("ZZ", "48", "UNKNOWN")


def test_dimensions(star):
    assert rows(star.dim_user, "user_key") == [("R1",), ("R2",), ("R9",)]
    r9 = star.dim_user.filter("user_key = 'R9'").first()
    assert all(r9[c] is None for c in r9.asDict() if c != "user_key")
    dates = star.dim_date
    assert dates.count() == 356
    assert dates.selectExpr("min(date_key)", "max(date_key)").first() == (D(2018, 1, 15),
                                                                          D(2019, 1, 5))
    assert rows(star.dim_product, "product_key", "title", "category", "is_gift_card") == sorted([
        ("P1", "Book A", "BOOKS", False), ("P2", "eGift Card", "UNKNOWN", True),
        ("UNKNOWN", "Pen", "OFFICE", False)], key=natural)
    assert rows(star.dim_state_demographics, "state_fips", "state_name", "survey_year",
                "median_household_income", "total_population") == sorted([
        ("06", "California", 2018, 70000, 39000000), ("48", "TEXAS", 2018, 60000, 28000000)],
        key=natural)


def test_calendar_parts(spark):
    from cartograph.operators.star import dim_date
    enriched = spark.createDataFrame([(D(2021, 1, 1),), (D(2021, 1, 4),)], "order_date date")
    sunday = dim_date(enriched).filter("date_key = date'2021-01-03'").first()
    assert (sunday.day_of_week, sunday.is_weekend, sunday.week_of_year) == (0, True, 53)
    empty = spark.createDataFrame([], "order_date date")
    assert dim_date(empty).count() == 0
    assert dim_date(enriched, max_days=2).count() == 2


def test_sales_by_state(star):
    mart = star.mart("mart_sales_by_state")
    assert rows(mart, "month_label", "state_name", "total_revenue") == sorted([
        (D(2018, 1, 1), "California", Decimal("20.00")),
        (D(2018, 2, 1), "California", Decimal("7.00")),
        (D(2018, 2, 1), "TEXAS", Decimal("12.00")),
        (D(2018, 4, 1), "New York", Decimal("8.00")),
        (D(2019, 1, 1), "TEXAS", Decimal("5.00"))], key=natural)


def test_sales_by_category_grains(star):
    assert star.mart("mart_sales_by_category").count() == 6
    monthly = star.mart("mart_sales_by_category_monthly")
    assert monthly.count() == 5
    feb = monthly.filter("month = date'2018-02-01' and category = 'BOOKS'").first()
    assert (feb.orders_count, feb.total_revenue) == (2, Decimal("19.00"))


def test_customer_segments(star):
    mart = star.mart("mart_customer_segments")
    assert rows(mart, "age_group", "income_bracket", "year", "orders_count", "total_units",
                "total_revenue") == sorted([
        ("25 - 34 years", "Mid", 2018, 2, 3, Decimal("45.00")),
        ("35 - 44 years", "High", 2018, 2, 4, Decimal("20.00")),
        ("35 - 44 years", "High", 2019, 1, 1, Decimal("5.00")),
        (None, None, 2018, 1, 1, Decimal("7.00"))], key=natural)


def test_cohort_retention(star):
    mart = star.mart("mart_cohort_retention")
    assert rows(mart, "cohort_month", "months_after", "cohort_size", "retention_pct") == [
        (D(2018, 2, 1), 0, 2, 100.0), (D(2018, 2, 1), 2, 2, 50.0), (D(2018, 2, 1), 11, 2, 50.0)]
    kept = M.mart_cohort_retention(star.fct_orders, star.dim_date, keep_first_cohort=True)
    assert kept.filter("cohort_month = date'2018-01-01'").count() > 0


def test_top_products(star):
    assert rows(star.mart("mart_top_products"), "product_key", "year", "total_quantity",
                "total_revenue") == sorted([
        ("P1", 2018, 7, Decimal("47.00")), ("P2", 2018, 1, Decimal("25.00")),
        ("UNKNOWN", 2019, 1, Decimal("5.00"))], key=natural)


def test_revenue_by_income_state(star):
    assert rows(star.mart("mart_revenue_by_income_state"), "income_bracket", "state_key",
                "orders_count", "total_revenue") == sorted([
        ("Mid", "06", 1, Decimal("20.00")), ("High", "48", 2, Decimal("17.00")),
        ("High", "36", 1, Decimal("8.00")), (None, "06", 1, Decimal("7.00"))], key=natural)


def test_revenue_vs_income(star):
    assert rows(star.mart("mart_revenue_vs_income"), "state_fips", "year", "total_revenue",
                "total_orders", "median_household_income") == sorted([
        ("06", 2018, Decimal("27.00"), 2, 70000), ("36", 2018, Decimal("8.00"), 1, None),
        ("48", 2018, Decimal("12.00"), 1, 60000), ("48", 2019, Decimal("5.00"), 1, None)],
        key=natural)


def test_quality_suite_flags_the_unknown_buyer(star):
    frames = {
        "stg_purchases": star.stg_purchases(),
        "stg_survey": star.stg_survey,
        "stg_state_demographics": star.stg_state_demographics,
        "stg_state_codes": star.state_codes,
        "orders_enriched": star.orders_enriched,
        "fct_orders": star.fct_orders,
        "dim_date": star.dim_date,
        "dim_user": star.dim_user,
        "dim_product": star.dim_product,
        "dim_state": star.dim_state,
    }
    frames.update({n: star.mart(n) for n in (
        "mart_sales_by_state", "mart_sales_by_category", "mart_customer_segments",
        "mart_cohort_retention", "mart_top_products", "mart_revenue_by_income_state")})
    report = quality.quality_report(frames).collect()
    assert len(report) == 49
    failed = sorted((r.model, r.columns) for r in report if not r.passed)
    assert failed == [("mart_customer_segments", "age_group"),
                      ("mart_customer_segments", "income_bracket"),
                      ("mart_revenue_by_income_state", "income_bracket"),
                      ("orders_enriched", "age_group")]


def test_fold_state_case_matches_mixed_case_names(spark):
    from cartograph.operators import staging as S
    from cartograph.operators.star import orders_enriched
    from cartograph.sources.census import load_census
    raw = golden_tables(spark)
    args = (S.stg_purchases(raw.purchases), S.stg_survey(raw.survey),
            S.stg_state_codes(raw.state_codes),
            S.stg_state_demographics(load_census(raw.census_responses)))
    gift = "title = 'eGift Card'"
    exact = orders_enriched(*args).filter(gift).first()
    folded = orders_enriched(*args, fold_state_case=True).filter(gift).first()
    assert (exact.final_fips, exact.final_state_name) == (None, "CALIFORNIA")
    assert (folded.final_fips, folded.final_state_name) == ("06", "California")


def test_choice_list_sorts_distinct_values(spark):
    from cartograph.operators.analytics.sales import choice_list
    mart = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "state_name string")
    assert [tuple(r) for r in choice_list(mart, "state_name").orderBy("sort_order").collect()] == [
        ("a", 1), ("b", 2)]


def test_cohort_revenue_retention(star):
    got = rows(M.cohort_revenue_retention(star.fct_orders, star.dim_date), "cohort_month",
               "months_after", "revenue", "revenue_retention_pct")
    assert got == [(D(2018, 2, 1), 0, Decimal("19.00"), 100.0),
                   (D(2018, 2, 1), 2, Decimal("8.00"), 42.1),
                   (D(2018, 2, 1), 11, Decimal("5.00"), 26.3)]
