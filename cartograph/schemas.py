"""Explicit schemas of the raw tables.

Raw CSV files bind by position, so every loader states its schema instead of
inferring one (inference would also turn the FIPS code ``06`` into 6).
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASE_COLUMNS = (
    "order_date", "purchase_price_per_unit", "quantity", "shipping_address_state",
    "title", "asin_isbn_prod_code", "category", "survey_responseid",
)

RAW_PURCHASES = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("purchase_price_per_unit", T.DecimalType(38, 2)),
    T.StructField("quantity", T.DecimalType(38, 1)),
    T.StructField("shipping_address_state", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("asin_isbn_prod_code", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("survey_responseid", T.StringType()),
])

RAW_PURCHASES_LOADED = T.StructType(
    RAW_PURCHASES.fields + [T.StructField("loaded_at", T.TimestampNTZType())])

# The 23 survey columns in file order.
SURVEY_COLUMNS = (
    "survey_responseid", "q_demos_age", "q_demos_hispanic", "q_demos_race",
    "q_demos_education", "q_demos_income", "q_demos_gender", "q_sexual_orientation",
    "q_demos_state", "q_amazon_use_howmany", "q_amazon_use_hh_size",
    "q_amazon_use_how_oft", "q_substance_use_cigarettes", "q_substance_use_marijuana",
    "q_substance_use_alcohol", "q_personal_diabetes", "q_personal_wheelchair",
    "q_life_changes", "q_sell_your_data", "q_sell_consumer_data", "q_small_biz_use",
    "q_census_use", "q_research_society",
)

RAW_SURVEY = T.StructType([T.StructField(c, T.StringType()) for c in SURVEY_COLUMNS])

RAW_SURVEY_FIELDS = T.StructType([
    T.StructField("field_name", T.StringType()),
    T.StructField("field_label", T.StringType()),
])

RAW_STATE_CODES = T.StructType([
    T.StructField("postal_code", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("state_fips", T.StringType()),
])

CENSUS_RESPONSES = T.StructType([
    T.StructField("survey_year", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RAW_CENSUS = T.StructType([
    T.StructField("survey_year", T.IntegerType()),
    T.StructField("json_payload", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
