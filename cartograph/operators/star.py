"""Star schema: the enriched wide table, the purchase fact and five dimensions.

Keys are natural keys.  Only lookups bounded by geography and time (the
state table, census state-years, the calendar) are broadcast, behind a row
count check; buyers and products grow with the data and are joined by
shuffle, with adaptive execution free to broadcast them when small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import day_of_week_sunday0
from cartograph.functions.joins import broadcast_if_small

# Survey attributes carried onto each purchase, as (stg_survey column, wide column).
_BUYER_ATTRIBUTES = (
    ("age_group", "age_group"),
    ("is_hispanic", "is_hispanic"),
    ("race", "race"),
    ("education", "education"),
    ("income_bracket", "income_bracket"),
    ("gender", "gender"),
    ("sexual_orientation", "sexual_orientation"),
    ("state", "user_state_name"),
    ("accounts_shared_cat", "accounts_shared_cat"),
    ("household_size_cat", "household_size_cat"),
    ("purchase_frequency", "purchase_frequency"),
)

ENRICHED_COLUMNS = (
    "survey_responseid", "order_date", "shipping_postal", "unit_price", "quantity",
    "product_key", "title", "category", "order_year", "order_month", "order_quarter",
    "order_dow", "is_digital", "age_group", "is_hispanic", "race", "education",
    "income_bracket", "gender", "sexual_orientation", "user_state_name",
    "accounts_shared_cat", "household_size_cat", "purchase_frequency",
    "shipping_state_name", "shipping_fips", "home_postal", "home_fips", "home_state_name",
    "median_household_income", "total_population", "order_value", "final_postal",
    "final_state_name", "final_fips",
)

UNKNOWN_STATE_KEY = "00"
UNKNOWN_PRODUCT_KEY = "UNKNOWN"


def has_product_code() -> Column:
    """True for fact lines of a known product."""
    return ~F.col("product_key").isin("", UNKNOWN_PRODUCT_KEY)


def orders_enriched(purchases: DataFrame, survey: DataFrame, state_codes: DataFrame,
                    demographics: DataFrame, fold_state_case: bool = False) -> DataFrame:
    """Each staged purchase beside its buyer, shipping and home state and census figures.

    Four left joins: the buyer's survey rows on the response id, the state
    lookup on the shipping postal code, the lookup again on the buyer's
    (upper-cased) survey state name, exact and case-sensitive, and the census
    row of the resolved FIPS and order year.  Every match multiplies the
    purchase line.  The resolved state takes each part from the shipping
    state when it matched and falls back to the home state separately:
    postal code, name and FIPS can therefore disagree.

    By default the home-state match is exact, as the survey answer is
    upper-cased and lookup names are not, so mixed-case names never match.
    ``fold_state_case=True`` matches names case-insensitively and takes the
    fallback state name from the lookup, so each state keeps one spelling.
    """
    buyers = survey.select(F.col("survey_responseid").alias("_buyer"),
                           *[F.col(src).alias(dst) for src, dst in _BUYER_ATTRIBUTES])
    codes = broadcast_if_small(state_codes.select("postal_code", "state_name", "state_fips"))
    ship = codes.select(F.col("postal_code").alias("_ship_code"),
                        F.col("state_name").alias("shipping_state_name"),
                        F.col("state_fips").alias("shipping_fips"))
    home_name = F.upper(F.col("state_name")) if fold_state_case else F.col("state_name")
    home = codes.select(home_name.alias("_home_name"),
                        F.col("postal_code").alias("home_postal"),
                        F.col("state_fips").alias("home_fips"),
                        F.col("state_name").alias("home_state_name"))
    census = broadcast_if_small(demographics.select(
        F.col("state_fips").alias("_census_fips"),
        F.col("survey_year").alias("_census_year"),
        F.col("median_household_income").cast("bigint").alias("median_household_income"),
        F.col("total_population").cast("bigint").alias("total_population")))

    wide = (purchases
            .join(buyers, F.col("survey_responseid") == F.col("_buyer"), "left")
            .join(ship, F.col("state") == F.col("_ship_code"), "left")
            .join(home, F.col("user_state_name") == F.col("_home_name"), "left")
            .join(census,
                  (F.coalesce(F.col("shipping_fips"), F.col("home_fips")) == F.col("_census_fips"))
                  & (F.col("order_year") == F.col("_census_year")),
                  "left"))
    return wide.select(
        "survey_responseid", "order_date",
        F.col("state").alias("shipping_postal"),
        "unit_price", "quantity",
        F.coalesce(F.col("product_code"), F.lit(UNKNOWN_PRODUCT_KEY)).alias("product_key"),
        "title", "category", "order_year", "order_month", "order_quarter", "order_dow",
        F.col("state").isNull().alias("is_digital"),
        *[dst for _, dst in _BUYER_ATTRIBUTES[:7]],
        "user_state_name",
        *[dst for _, dst in _BUYER_ATTRIBUTES[8:]],
        "shipping_state_name", "shipping_fips", "home_postal", "home_fips", "home_state_name",
        "median_household_income", "total_population",
        (F.col("unit_price") * F.col("quantity")).cast("decimal(38,2)").alias("order_value"),
        F.coalesce("state", "home_postal").alias("final_postal"),
        F.coalesce("shipping_state_name",
                   "home_state_name" if fold_state_case else "user_state_name")
        .alias("final_state_name"),
        F.coalesce("shipping_fips", "home_fips").alias("final_fips"),
    )


def fct_orders(enriched: DataFrame) -> DataFrame:
    """Purchase-line fact: four keys and three measures; unresolved state is '00'."""
    return enriched.select(
        F.col("survey_responseid").alias("user_key"),
        F.col("order_date").alias("date_key"),
        F.coalesce(F.col("final_fips"), F.lit(UNKNOWN_STATE_KEY)).alias("state_key"),
        "product_key", "quantity", "unit_price", "order_value",
    )


def calendar_days(first: F.Column, last: F.Column) -> F.Column:
    """Array of every date from ``first`` to ``last`` inclusive (NULL when either is NULL)."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def dim_date(enriched: DataFrame, max_days: int | None = None) -> DataFrame:
    """One row per day from the first to the last order date, both included.

    ``max_days`` caps the span (the calendar then stops early and later
    orders fall out of inner joins); by default there is no cap.
    """
    bounds = enriched.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    if max_days is not None:
        bounds = bounds.withColumn("hi", F.least("hi", F.date_add("lo", max_days - 1)))
    days = bounds.select(F.explode(calendar_days(F.col("lo"), F.col("hi"))).alias("date_key"))
    dow = day_of_week_sunday0("date_key")
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("quarter"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day_of_month"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        F.weekofyear("date_key").alias("week_of_year"),
    )


def dim_user(enriched: DataFrame) -> DataFrame:
    """Distinct buyers with their survey attributes (one row per distinct answer set)."""
    return enriched.select(
        F.col("survey_responseid").alias("user_key"),
        "age_group", "is_hispanic", "race", "education", "income_bracket", "gender",
        "sexual_orientation", F.col("user_state_name").alias("home_state_name"),
        "accounts_shared_cat", "household_size_cat", "purchase_frequency",
    ).distinct()


def dim_product(enriched: DataFrame) -> DataFrame:
    """Each product's most frequent (title, category) pair, with a gift-card flag.

    Lines are counted per (product, title, category) with map-side partial
    counts, so a hot product reaches the shuffle as a handful of rows.  Ties
    go to the smallest title (NULL last), then the smallest category.
    """
    return most_frequent_titles(
        enriched.groupBy("product_key", "title", "category").agg(F.count("*").alias("lines")))


def most_frequent_titles(pairs: DataFrame) -> DataFrame:
    """The product dimension from the ``lines`` of each product, title and category."""
    best = Window.partitionBy("product_key").orderBy(
        F.col("lines").desc(), F.col("title").asc_nulls_last(), F.col("category").asc_nulls_last())
    return (pairs
            .withColumn("_pick", F.row_number().over(best))
            .filter(F.col("_pick") == 1)
            .select("product_key", "title", "category",
                    F.coalesce(F.lower("title").contains("gift card"), F.lit(False))
                    .alias("is_gift_card")))


def dim_state(state_codes: DataFrame) -> DataFrame:
    """The state lookup with ``postal_code`` renamed; no unknown member is added."""
    return state_codes.select(F.col("postal_code").alias("state_postal"), "state_name",
                              "state_fips")


def dim_state_demographics(enriched: DataFrame) -> DataFrame:
    """Census figures of the state-years that have purchases."""
    return (enriched
            .filter(F.col("final_fips").isNotNull()
                    & F.col("median_household_income").isNotNull()
                    & F.col("total_population").isNotNull())
            .select(F.col("final_fips").alias("state_fips"),
                    F.col("final_state_name").alias("state_name"),
                    F.col("order_year").alias("survey_year"),
                    "median_household_income", "total_population")
            .distinct())
