"""Each check catches a planted violation and passes clean data."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartograph.operators import quality

# Rows made up for the tests, with planted violations.
SCHEMA = "id string, k1 string, k2 int, amount int, fips string"
ROWS = [("a", "x", 1, 5, "06"), ("b", "x", 1, 0, "6"), ("a", None, None, None, None),
        ("c", None, None, -1, "03"), ("d", "y", 2, 3, "72")]


def test_not_null(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert quality.check_not_null(df, "k1").count() == 2
    assert quality.check_not_null(df, "id").count() == 0


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [tuple(r) for r in quality.check_unique(df, "id").collect()]
    assert got == [("a", 2)]
    assert quality.check_unique(df, "k1").count() == 1


def test_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((tuple(r) for r in quality.check_unique_combination(df, ["k1", "k2"]).collect()),
                 key=repr)
    assert got == sorted([("x", 1, 2), (None, None, 2)], key=repr)


def test_expression_lets_null_pass(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert quality.check_expression(df, "amount > 0").select("id").collect() == [("b",), ("c",)]
    assert quality.check_expression(df, F.col("amount") >= -1).count() == 0


def test_accepted_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in
                 quality.check_accepted_values(df, "fips", quality.ACCEPTED_STATE_FIPS).collect())
    assert got == [("03", 1), ("6", 1)]
    assert len(quality.ACCEPTED_STATE_FIPS) == 52


def test_report_counts_failures(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    suite = [quality.Assertion("t", "not_null", ("k1",)),
             quality.Assertion("t", "unique", ("id",)),
             quality.Assertion("t", "expression", ("amount",), "amount > 0"),
             quality.Assertion("t", "accepted_values", ("fips",),
                               values=quality.ACCEPTED_STATE_FIPS),
             quality.Assertion("other", "not_null", ("k1",))]
    report = {(r.check, r.columns): r.failures for r in
              quality.quality_report({"t": df}, suite).collect()}
    assert report == {("not_null", "k1"): 2, ("unique", "id"): 1,
                      ("expression", "amount > 0"): 2, ("accepted_values", "fips"): 2}
