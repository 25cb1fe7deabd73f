"""Suggested categories and predicted customer value: quality and no peeking."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartograph.operators.customer_value import months_before, predict_customer_value
from cartograph.operators.product_mapping import map_product_categories, suggest_categories
from cartograph.plans import jobs

PRODUCTS = "product_key string, title string, category string, is_gift_card boolean"


def test_suggested_categories_mostly_agree(spark, data_dir):
    mapped = jobs.map_product_categories(spark, str(data_dir / "sf0.01"))
    known = mapped.filter("suggested_category is not null and category != 'UNKNOWN'")
    count, agreed = known.agg(F.count("*"), F.count_if(F.expr("category = suggested_category"))).first()
    assert count >= 1_000 and agreed >= 0.65 * count
    assert mapped.filter("product_key in ('', 'UNKNOWN') or suggested_category = 'UNKNOWN'").isEmpty()


def test_own_category_takes_no_part_in_a_suggestion(spark):
    rows = [(f"P{k}", f"Brand{k % 3} {noun} {k}", noun.upper(), False) for k in range(20) for noun in ("tea", "sock")]
    rows = [(f"{key}{category}", title, category, gift) for key, title, category, gift in rows]
    before = {r[0]: r[1] for r in suggest_categories(spark.createDataFrame(rows, PRODUCTS)).collect()}
    key, title, _, gift = rows[0]
    changed = spark.createDataFrame([(key, title, "SOCK", gift), *rows[1:]], PRODUCTS)
    after = {r[0]: r[1] for r in suggest_categories(changed).collect()}
    assert before[key] == after[key] == "TEA" and len(before) == 40


def test_product_types_and_mapping(spark):
    products = spark.createDataFrame(
        [("A", "green tea", "TEA", False), ("B", "black tea", "UNKNOWN", False), ("C", "eGift Card", "UNKNOWN", True),
         ("D", None, "UNKNOWN", False), ("E", "white tea", "TEA", False), ("", "tea", "TEA", False)], PRODUCTS)
    lines = spark.createDataFrame([("A", True), ("A", False), ("B", True), ("B", True), ("B", False), ("D", False)],
                                  "product_key string, is_digital boolean")
    found = {r.product_key: tuple(r)[2:] for r in map_product_categories(products, lines).collect()}
    assert found["B"] == ("digital", "TEA", "TEA") and found["C"] == ("gift_card", None, "GIFT_CARD")
    assert found["D"] == ("physical", None, "UNKNOWN") and found["A"][0] == "physical"
    assert set(found) == {"A", "B", "C", "D", "E"}


def test_predicted_value_ranks_buyers_and_beats_the_mean(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    fact = jobs.fct_orders(spark, tables)
    actual = fact.filter("date_key > '2023-12-31'").groupBy("user_key").agg(
        F.sum("order_value").cast("double").alias("actual"))
    both = jobs.predict_customer_value(spark, tables).join(actual, "user_key", "left").fillna(0.0).toPandas()
    predicted, truth = both["predicted_revenue"], both["actual"]
    assert len(both) >= 200 and predicted.min() >= 0
    assert predicted.rank().corr(truth.rank()) >= 0.6
    assert (predicted - truth).abs().mean() <= 0.6 * (truth - truth.mean()).abs().mean()


def test_later_lines_do_not_inform_the_prediction(spark):
    cutoff = dt.date(2023, 12, 31)
    rows = [(f"U{k}", cutoff - dt.timedelta(days=30 * j + k), float(10 + k)) for k in range(12) for j in range(k + 1)]
    fact = spark.createDataFrame(rows, "user_key string, date_key date, order_value double")
    later = spark.createDataFrame([("U1", dt.date(2024, 2, 1), 9e6), ("new", dt.date(2024, 2, 1), 1.0)], fact.schema)
    before = {r[0]: r[1] for r in predict_customer_value(fact, cutoff).collect()}
    after = {r[0]: r[1] for r in predict_customer_value(fact.union(later), cutoff).collect()}
    assert after == pytest.approx(before) and len(before) == 12
    first = fact.filter("date_key > '2023-12-01'")
    assert {r[1] for r in predict_customer_value(first, cutoff).collect()} == {0.0}


def test_half_years_end_with_months():
    assert months_before(dt.date(2023, 12, 31), 6) == dt.date(2023, 6, 30)
    assert months_before(dt.date(2024, 2, 29), 12) == dt.date(2023, 2, 28)
