"""Price index, sales cube, reconciliation and mart audit on hand-worked rows."""

from __future__ import annotations

import math
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartograph.operators import reports
from cartograph.plans import jobs

STAGED = "product_code string, order_year int, unit_price decimal(10,2), quantity int"
PRODUCTS = "product_key string, category string"


def test_equal_price_rises_give_that_factor(spark):
    rows = [(code, year, Decimal(price) * factor, units)
            for code, price in (("A", 10), ("B", 40))
            for year, factor, units in ((2018, 1, 3), (2019, Decimal("1.5"), 7), (2021, 2, 1), (2022, 3, 5))]
    rows += [(None, 2019, Decimal(5), 1), ("", 2019, Decimal(5), 1)]
    products = spark.createDataFrame([("A", "toy"), ("B", "toy")], PRODUCTS)
    found = reports.category_price_index(spark.createDataFrame(rows, STAGED), products).orderBy("year").collect()
    assert [(r.year, r.matched_products) for r in found] == [(2018, 0), (2019, 2), (2021, 0), (2022, 2)]
    assert [r.price_change and round(r.price_change, 9) for r in found] == [None, 1.5, None, 1.5]
    assert [round(r.price_index, 9) for r in found] == [100, 150, 100, 150]
    assert found[1].total_revenue == Decimal("525.00")


def test_the_index_weighs_old_and_new_units(spark):
    rows = [("A", 2018, Decimal(10), 1), ("B", 2018, Decimal(10), 3), ("A", 2019, Decimal(20), 2),
            ("B", 2019, Decimal(10), 2)]
    products = spark.createDataFrame([("A", "toy"), ("B", "toy")], PRODUCTS)
    found = reports.category_price_index(spark.createDataFrame(rows, STAGED), products).filter("year = 2019").first()
    assert math.isclose(found.price_change, math.sqrt(50 / 40 * 60 / 40))


def test_every_breakdown_adds_up_and_counts_buyers(spark, data_dir):
    cube = jobs.sales_cube(spark, str(data_dir / "sf0.001"))
    totals = {r.breakdown: r for r in cube.groupBy("breakdown").agg(
        F.sum("orders_count").alias("lines"), F.sum("total_revenue").alias("revenue")).collect()}
    names = ["year", "state_key", "category", "income_bracket"]
    assert set(totals) == {",".join(c) for k in range(5) for c in combinations(names, k)}
    assert len({(r.lines, r.revenue) for r in totals.values()}) == 1
    buyers = jobs.fct_orders(spark, str(data_dir / "sf0.001")).groupBy(F.year("date_key").alias("year")).agg(
        F.count_distinct("user_key").alias("n"))
    assert {(r.year, r.buyers) for r in cube.filter("breakdown = 'year'").collect()} == {
        (r.year, r.n) for r in buyers.collect()}


def test_lines_and_revenue_follow_to_the_marts(spark, data_dir):
    rows = {r.stage: r for r in jobs.revenue_reconciliation(spark, str(data_dir / "sf0.001")).collect()}
    assert len(rows) == 9 and rows["purchases"].lines_change is None
    assert (rows["mart_sales_by_category"].lines_change, rows["mart_sales_by_category"].revenue_change) == (0, 0)
    assert rows["fct_orders"].lines == jobs.fct_orders(spark, str(data_dir / "sf0.001")).count()
    assert rows["dedup_purchases"].lines_change < 0


def test_violations_are_counted_per_assertion(spark):
    mart = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)], "k int, v string")
    assert reports.mart_violations(mart, ("k", "v"), ("k", "v")) == {
        "rows": 5, "not_null(k)": 2, "not_null(v)": 1, "unique(k, v)": 2}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_only_passing_marts_are_published(spark, data_dir, folder):
    found = jobs.audit_and_publish_marts(spark, str(data_dir / folder)).collect()
    assert [r.mart for r in found] == list(reports.MART_ASSERTIONS)
    failures = {r.model for r in jobs.mart_audit(spark, str(data_dir / folder)).filter("failures > 0").collect()}
    assert {r.mart for r in found if not r.published} == failures
    # A later publication of all marts, failing ones included, leaves the audited versions alone.
    jobs.publish_marts(spark, str(data_dir / folder))
    for r in found:
        assert spark.catalog.tableExists(f"audited_{r.mart}") == r.published
        assert spark.catalog.tableExists(r.mart)


def test_respondents_speak_for_their_state(spark):
    survey = spark.createDataFrame([("R1", "Ohio"), ("R1", "ohio"), ("R2", "OHIO"), ("R3", "Ohio"), ("R3", "Iowa"),
                                    ("R4", "Abroad"), ("R5", "Iowa"), (None, "Iowa")],
                                   "survey_responseid string, state string")
    census = spark.createDataFrame([("Ohio", 2020, 1000), ("Ohio", 2020, 900), ("Iowa", 2021, 300)],
                                   "state_name string, survey_year int, total_population int")
    staged = spark.createDataFrame(
        [("R1", 2020, "A", Decimal(10), 2), ("R2", 2020, None, Decimal(5), 1), ("R3", 2020, "A", Decimal(9), 1),
         ("R5", 2020, "A", Decimal(9), 1), ("R5", 2021, "A", Decimal(7), 1)],
        "survey_responseid string, order_year int, product_code string, unit_price decimal(10,2), quantity int")
    products = spark.createDataFrame([("A", "toy"), ("UNKNOWN", "UNKNOWN")], PRODUCTS)
    found = reports.population_weighted_sales(staged, survey, census, products).collect()
    assert {(r.year, r.category): (r.panel_revenue, r.estimated_revenue) for r in found} == {
        (2020, "toy"): (20, 10_000.0), (2020, "UNKNOWN"): (5, 2_500.0), (2021, "toy"): (7, 2_100.0)}


def test_cube_counts_buyers_once_without_shuffling_every_grouping(spark):
    # Made-up lines: one buyer answered twice, so their lines have a bracket and none.
    lines = spark.createDataFrame(
        [(2020, "06", "A", "low", "u1", Decimal(1)), (2020, "06", "A", None, "u1", Decimal(1)),
         (2021, None, "B", "low", "u1", Decimal(2)), (2021, "06", "B", "low", "u2", Decimal(3))],
        "order_year int, final_fips string, product_key string, income_bracket string, "
        "survey_responseid string, order_value decimal(38,2)")
    cube = reports.sales_cube(lines, spark.createDataFrame([("A", "toy"), ("B", "toy")], PRODUCTS))
    found = {(r.breakdown, r.year, r.state_key, r.income_bracket): (r.orders_count, r.total_revenue, r.buyers)
             for r in cube.filter("category is null").collect()}
    assert found["", None, None, None] == (4, 7, 2)
    assert found["year", 2020, None, None] == (2, 2, 1)
    assert found["income_bracket", None, None, None] == (1, 1, 1)
    assert found["income_bracket", None, None, "low"] == (3, 6, 2)
    assert found["state_key,income_bracket", None, "00", "low"] == (1, 2, 1)
    # Rows are shuffled by buyer before, not after, they are repeated for the groupings.
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and plan.index("Generate") < plan.index("RepartitionByExpression")
