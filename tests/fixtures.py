"""Small raw inputs built in memory for unit tests.

All names, ids and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import SparkSession

from cartograph.schemas import (
    CENSUS_RESPONSES,
    RAW_PURCHASES_LOADED,
    RAW_STATE_CODES,
    RAW_SURVEY,
    SURVEY_COLUMNS,
)
from cartograph.sources.tables import RawTables

CENSUS_HEADER = ["NAME", "B19013_001E", "B01003_001E", "state"]
LOADED = dt.datetime(2024, 7, 1, 8, 0, 0)


def purchase(order_date, price, qty, state, title, code, category, user,
             loaded_at: dt.datetime = LOADED):
    """One raw purchase row; dates as text, money as text, like the CSV."""
    return (dt.date.fromisoformat(order_date) if order_date else None,
            Decimal(price) if price is not None else None,
            Decimal(qty) if qty is not None else None,
            state, title, code, category, user, loaded_at)


def survey_row(user, age=None, hispanic=None, income=None, state=None, **answers):
    row = dict.fromkeys(SURVEY_COLUMNS)
    row.update(survey_responseid=user, q_demos_age=age, q_demos_hispanic=hispanic,
               q_demos_income=income, q_demos_state=state, **answers)
    return tuple(row[c] for c in SURVEY_COLUMNS)


def census_body(rows) -> str:
    return json.dumps([CENSUS_HEADER] + [list(r) for r in rows])


def raw_tables(spark: SparkSession, purchases, survey, codes, census) -> RawTables:
    return RawTables(
        purchases=spark.createDataFrame(purchases, RAW_PURCHASES_LOADED),
        survey=spark.createDataFrame(survey, RAW_SURVEY),
        state_codes=spark.createDataFrame(codes, RAW_STATE_CODES),
        census_responses=spark.createDataFrame(census, CENSUS_RESPONSES),
    )


# The golden micro-fixture: 12 purchase lines that pin the cleaning rules,
# the state fallbacks, the calendar and every mart.
GOLDEN_CODES = [("CA", "California", "06"), ("NY", "New York", "36"), ("TX", "TEXAS", "48")]

GOLDEN_SURVEY = [
    survey_row("R1", " 25 - 34 years", "Yes", "Mid", "California"),
    survey_row("R2", "35 - 44 years", "No", "High", "Texas"),
    survey_row("R3", "18 - 24 years", None, "Low", "New York"),
    survey_row(None, "18 - 24 years", "No", "Low", "Texas"),
]

GOLDEN_CENSUS = [
    (2018, dt.datetime(2024, 7, 2, 9, 0), census_body([
        ("California", "70000", "39000000", "06"),
        ("Texas", "60000", "28000000", "48"),
        ("New York", "-666666666", "19000000", "36")])),
    (2019, dt.datetime(2024, 7, 2, 9, 1), census_body([
        ("California", "75000", "39500000", "06"),
        ("Nowhere", "1", "1", "")])),
]

GOLDEN_PURCHASES = [
    purchase("2018-01-15", "10.00", "2.0", "CA", "Book A", "P1", "books", "R1"),
    purchase("2018-01-15", "10.00", "2.0", " CA ", "Book A", "P1", "books", "R1"),
    purchase("2018-02-03", "25.00", "1.0", None, "eGift Card", "P2", None, "R1"),
    purchase("2018-02-10", "4.00", "2.5", None, "Book A", "P1", "books", "R2"),
    purchase("2018-04-01", "8.00", "1.0", "NY", "Book A 2nd ed", "P1", "books", "R2"),
    purchase("2019-01-05", "5.00", "1.0", "ZZ", "Pen", None, "office", "R2"),
    purchase("2018-02-20", "7.00", "1.0", "CA", "Book A", "P1", "books", "R9"),
    purchase("2017-12-31", "9.00", "1.0", "CA", "Book A", "P1", "books", "R1"),
    purchase("2999-01-01", "9.00", "1.0", "CA", "Book A", "P1", "books", "R1"),
    purchase("2018-03-01", "0.00", "1.0", "CA", "Book A", "P1", "books", "R1"),
    purchase("2018-03-02", "9.00", "0.4", "CA", "Book A", "P1", "books", "R1"),
    purchase("2018-03-03", "9.00", "1.0", "CA", "Book A", "P1", "books", None),
]


def golden_tables(spark: SparkSession) -> RawTables:
    return raw_tables(spark, GOLDEN_PURCHASES, GOLDEN_SURVEY, GOLDEN_CODES, GOLDEN_CENSUS)
