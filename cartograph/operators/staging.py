"""Staging: clean and type each raw source.

Purchases are normalised, repeated loads are collapsed on the six-column
purchase key, and lines outside the valid window are set aside.  Survey
answers are trimmed and typed, census payloads parsed, and the state lookup
passed through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import weekday_abbr
from cartograph.functions.cleaning import (
    blank_to_null,
    round_half_up_int,
    trim_spaces,
    yes_no_to_bool,
)

DEFAULT_MIN_DATE = dt.date(2018, 1, 1)
DEFAULT_AS_OF = dt.date(2024, 6, 30)
UNKNOWN_CATEGORY = "UNKNOWN"

# A purchase line is identified by these six normalised columns; title and
# category are labels that may differ between repeated loads of one line.
PURCHASE_KEY = ("survey_responseid", "order_date", "state", "unit_price", "quantity",
                "product_code")

NORMALIZED_PURCHASE_COLUMNS = PURCHASE_KEY + ("title", "category")

STAGED_PURCHASE_COLUMNS = NORMALIZED_PURCHASE_COLUMNS + (
    "order_year", "order_month", "order_quarter", "order_dow")


def normalize_purchases(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and clean raw purchase lines (no rows are removed).

    State and title are trimmed with blank becoming NULL, the product code
    is only trimmed, the category is upper-cased (not trimmed) with NULL or
    empty becoming ``UNKNOWN``, the price becomes decimal(10,2) and the
    quantity is rounded half up to an integer; a value too large for these
    types becomes NULL.  Columns named in ``keep``
    are carried along unchanged after the eight normalised ones.
    """
    return raw.select(
        F.col("survey_responseid").cast("string").alias("survey_responseid"),
        F.col("order_date").cast("date").alias("order_date"),
        blank_to_null(trim_spaces("shipping_address_state")).alias("state"),
        F.col("purchase_price_per_unit").try_cast("decimal(10,2)").alias("unit_price"),
        round_half_up_int(F.col("quantity").cast("decimal(38,1)")).alias("quantity"),
        trim_spaces("asin_isbn_prod_code").alias("product_code"),
        blank_to_null(trim_spaces("title")).alias("title"),
        F.coalesce(blank_to_null(F.upper("category")), F.lit(UNKNOWN_CATEGORY)).alias("category"),
        *keep,
    )


def collapse_repeats(normalized: DataFrame) -> DataFrame:
    """Keep one line per purchase key (NULLs equal).

    The kept line has the smallest title in code-point order (NULL last),
    then the smallest category, so the result does not depend on load
    order.  Spark plans the ``row_number() == 1`` filter as a group limit
    that already drops repeats before the shuffle.

    Lines come out sorted by date, as the date leads the key that the window
    sorts by, so storing them in date order needs no second sort.
    """
    by_date = sorted(PURCHASE_KEY, key=lambda column: column != "order_date")
    order = Window.partitionBy(*by_date).orderBy(
        F.col("title").asc_nulls_last(), F.col("category").asc_nulls_last())
    return (normalized
            .withColumn("_pick", F.row_number().over(order))
            .filter(F.col("_pick") == 1)
            .drop("_pick"))


def dedup_purchases(raw: DataFrame) -> DataFrame:
    """Normalise raw purchase lines and collapse repeats, without validity filters."""
    return collapse_repeats(normalize_purchases(raw))


def valid_purchase(min_date: dt.date = DEFAULT_MIN_DATE,
                   as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """True for normalised lines that staging keeps (NULL counts as not kept).

    A plain conjunction of column comparisons, so the user and date
    conditions reach the Parquet reader as pushed filters.
    """
    return (F.col("survey_responseid").isNotNull()
            & (F.col("order_date") >= F.lit(min_date))
            & (F.col("order_date") <= F.lit(as_of))
            & (F.col("unit_price") > 0)
            & (F.col("quantity") > 0))


def add_order_calendar(df: DataFrame) -> DataFrame:
    """Append order_year, order_month, order_quarter and order_dow."""
    return df.withColumns({
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_quarter": F.quarter("order_date"),
        "order_dow": weekday_abbr("order_date"),
    })


def stg_purchases(raw: DataFrame, min_date: dt.date = DEFAULT_MIN_DATE,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staged purchase lines: normalised, valid, deduplicated, with date parts.

    The validity filter only reads key columns, so applying it before the
    deduplication gives the same rows while shuffling fewer; the date and
    user conditions reach the Parquet scan as pushed filters.

    Lines are dealt by key first.  Otherwise Spark also sorts them before the
    shuffle to drop repeats there, and with millions of lines in a well packed
    file that sort spills for the few repeats it finds.
    """
    normalized = normalize_purchases(raw).filter(valid_purchase(min_date, as_of)).repartition(*PURCHASE_KEY)
    return add_order_calendar(collapse_repeats(normalized)).select(*STAGED_PURCHASE_COLUMNS)


def rejection_reason(min_date: dt.date = DEFAULT_MIN_DATE,
                     as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """The first staging rule a normalised line breaks, or NULL when it passes."""
    return (F.when(F.col("survey_responseid").isNull(), F.lit("missing_user"))
            .when(F.col("order_date").isNull()
                  | (F.col("order_date") < F.lit(min_date))
                  | (F.col("order_date") > F.lit(as_of)), F.lit("date_out_of_range"))
            .when(F.coalesce(F.col("unit_price") <= 0, F.lit(True)), F.lit("bad_price"))
            .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit("bad_quantity")))


def quarantine_invalid_purchases(raw: DataFrame, min_date: dt.date = DEFAULT_MIN_DATE,
                                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Deduplicated lines that staging rejects, each with its first failing rule.

    Together with the staged lines (without date parts) they are exactly the
    deduplicated lines, with no line in both.
    """
    return (normalize_purchases(raw)
            .filter(~F.coalesce(valid_purchase(min_date, as_of), F.lit(False)))
            .transform(collapse_repeats)
            .withColumn("reason", rejection_reason(min_date, as_of)))


# Survey answers copied with trimming only, blank becoming NULL, as
# (source column, staged column) in survey column order.
_PLAIN_SURVEY_ANSWERS = (
    ("q_amazon_use_howmany", "accounts_shared_cat"),
    ("q_amazon_use_hh_size", "household_size_cat"),
    ("q_amazon_use_how_oft", "purchase_frequency"),
    ("q_substance_use_cigarettes", "substance_use_cigarettes"),
    ("q_substance_use_marijuana", "substance_use_marijuana"),
    ("q_substance_use_alcohol", "substance_use_alcohol"),
    ("q_personal_diabetes", "personal_diabetes"),
    ("q_personal_wheelchair", "personal_wheelchair"),
    ("q_life_changes", "life_changes"),
    ("q_sell_your_data", "sell_your_data"),
    ("q_sell_consumer_data", "sell_consumer_data"),
    ("q_small_biz_use", "small_biz_use"),
    ("q_census_use", "census_use"),
    ("q_research_society", "research_society"),
)


def _upper_trim(col: str) -> Column:
    return F.upper(trim_spaces(col))


def stg_survey(raw: DataFrame) -> DataFrame:
    """One typed row per survey submission with an id; repeats are kept.

    Age group and income bracket are trimmed; race, education, gender,
    orientation and state are trimmed and upper-cased; the Hispanic answer
    becomes a boolean; the other answers are trimmed with blank as NULL.
    """
    return raw.filter(F.col("survey_responseid").isNotNull()).select(
        F.col("survey_responseid"),
        trim_spaces("q_demos_age").alias("age_group"),
        yes_no_to_bool(F.col("q_demos_hispanic").cast("string")).alias("is_hispanic"),
        _upper_trim("q_demos_race").alias("race"),
        _upper_trim("q_demos_education").alias("education"),
        trim_spaces("q_demos_income").alias("income_bracket"),
        _upper_trim("q_demos_gender").alias("gender"),
        _upper_trim("q_sexual_orientation").alias("sexual_orientation"),
        _upper_trim("q_demos_state").alias("state"),
        *[blank_to_null(trim_spaces(src)).alias(dst) for src, dst in _PLAIN_SURVEY_ANSWERS],
    )


def parse_census_payloads(raw_census: DataFrame) -> DataFrame:
    """Split each census payload ``[name, income, population, fips]`` into columns.

    Income and population become integers (text that is not an integer
    gives NULL), an empty FIPS becomes NULL, and a JSON null gives NULL.
    """
    parts = F.from_json(F.col("json_payload"), "array<string>")
    return raw_census.select(
        F.col("survey_year").cast("int").alias("survey_year"),
        F.get(parts, 0).alias("state_name"),
        F.get(parts, 1).try_cast("bigint").alias("median_household_income"),
        F.get(parts, 2).try_cast("bigint").alias("total_population"),
        blank_to_null(F.get(parts, 3)).alias("state_fips"),
    )


def stg_state_demographics(raw_census: DataFrame) -> DataFrame:
    """Valid census figures: a FIPS code, income >= 0 and population > 0."""
    return (parse_census_payloads(raw_census)
            .filter(F.col("state_fips").isNotNull()
                    & (F.col("median_household_income") >= 0)
                    & (F.col("total_population") > 0)))


def stg_state_codes(raw_codes: DataFrame) -> DataFrame:
    """The state lookup, passed through unchanged."""
    return raw_codes.select("postal_code", "state_name", "state_fips")
