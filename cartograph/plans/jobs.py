"""Jobs over a folder of raw tables: each takes ``(spark, tables_dir)``.

These are the entry points a scheduler or notebook calls.  Each returns a
lazy DataFrame with the job's result; jobs that persist tables write them
through the warehouse store of :mod:`cartograph.plans.build` under the
session's shared folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions.calendar import local_timestamp
from cartograph.functions.joins import broadcast_if_small
from cartograph.functions.materialize import materialize
from cartograph.operators import (
    approx,
    audiences,
    baskets,
    clustering,
    customer_value,
    customers,
    forecasting,
    growth,
    monitoring,
    product_mapping,
    quality,
    reports,
    seasonality,
)
from cartograph.operators import marts as M
from cartograph.operators import star as R
from cartograph.operators import staging as S
from cartograph.operators.analytics import categories, cohorts, income, sales, segments
from cartograph.operators.analytics.selection import selected
from cartograph.plans import annual, ingest, refresh
from cartograph.plans.build import MART_NAMES, input_fingerprint, star_for, store_for
from cartograph.session import apply_runtime_conf
from cartograph.sources import vetting
from cartograph.sources.census import census_load_problems
from cartograph.sources.census import load_census as _load_census
from cartograph.sources.landing import parse_survey_fields
from cartograph.sources.store import TableStore
from cartograph.sources.tables import read_raw_tables, read_table


# -- staging ---------------------------------------------------------------

def stg_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, deduplicated, valid purchase lines with calendar parts."""
    return S.stg_purchases(read_table(spark, tables_dir, "purchases"))


def dedup_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised purchase lines with repeats collapsed, no validity filter."""
    return S.dedup_purchases(read_table(spark, tables_dir, "purchases"))


def quarantine_invalid_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected purchase lines with their first failing rule, written as a table."""
    rejects = S.quarantine_invalid_purchases(read_table(spark, tables_dir, "purchases"))
    return store_for(spark, tables_dir).write(rejects, "purchases_quarantine")


def stg_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed survey answers, one row per submission with an id."""
    return S.stg_survey(read_table(spark, tables_dir, "survey"))


def load_census(spark: SparkSession, tables_dir: str,
                years: Iterable[int] | None = None) -> DataFrame:
    """Load each year's latest census response into the raw census table.

    The table is kept by year: a load replaces the years it covers (all, or
    the chosen ``years``) and leaves the others.  Years whose response cannot
    be used are written to ``census_load_problems`` and have no rows.
    """
    responses = read_table(spark, tables_dir, "census_responses")
    store = store_for(spark, tables_dir)
    store.write(census_load_problems(responses), "census_load_problems")
    rows = materialize(_load_census(responses, years))
    present = responses.select("survey_year").distinct()
    for (year,) in present.filter(selected("survey_year", years)).collect():  # a few survey years
        store.write(rows.filter(F.col("survey_year") == year), f"raw_census/{year}")
    loaded = [store.read(f"raw_census/{year}") for year in store.members("raw_census")]
    return reduce(DataFrame.unionByName, loaded, rows.limit(0))


def stg_state_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid census figures per state and year."""
    return S.stg_state_demographics(_load_census(read_table(spark, tables_dir,
                                                            "census_responses")))


# -- star schema -----------------------------------------------------------

def orders_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide table."""
    return star_for(spark, tables_dir).orders_enriched


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored purchase-line fact table."""
    return star_for(spark, tables_dir).fct_orders


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch build, check it, and return the fact table it wrote.

    The build always runs, replacing every table with a new snapshot.
    After the staging inputs, wide table, fact and dimensions are written,
    the staging and star assertions of the quality suite run and their
    report is written as the ``build_quality_report`` table.
    """
    star = star_for(spark, tables_dir, rebuild=True)
    frames = warehouse_frames(spark, tables_dir, include_marts=False)
    star.store.write(quality.quality_report(frames), "build_quality_report")
    return star.fct_orders


def build_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report that the last batch build wrote."""
    return star_for(spark, tables_dir).store.read("build_quality_report")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored calendar dimension."""
    return star_for(spark, tables_dir).dim_date


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored buyer dimension."""
    return star_for(spark, tables_dir).dim_user


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored product dimension."""
    return star_for(spark, tables_dir).dim_product


def dim_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state dimension, straight from the state lookup."""
    return R.dim_state(S.stg_state_codes(read_table(spark, tables_dir, "state_codes")))


def dim_state_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored census dimension of state-years with purchases."""
    return star_for(spark, tables_dir).dim_state_demographics


# -- marts -----------------------------------------------------------------

def mart_sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines, revenue and average value per state name."""
    return star_for(spark, tables_dir).mart("mart_sales_by_state")


def mart_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lines, revenue and average value per product category."""
    return star_for(spark, tables_dir).mart("mart_sales_by_category")


def mart_sales_by_category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines, revenue and average value per product category."""
    return star_for(spark, tables_dir).mart("mart_sales_by_category_monthly")


def mart_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly lines, units, revenue and average value per age group and income bracket."""
    return star_for(spark, tables_dir).mart("mart_customer_segments")


def mart_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention."""
    return star_for(spark, tables_dir).mart("mart_cohort_retention")


def mart_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 highest-revenue product-year rows."""
    return star_for(spark, tables_dir).mart("mart_top_products")


def mart_revenue_by_income_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time lines and revenue per income bracket and state FIPS."""
    return star_for(spark, tables_dir).mart("mart_revenue_by_income_state")


def mart_revenue_vs_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per state and year beside census income and population."""
    return star_for(spark, tables_dir).mart("mart_revenue_vs_income")


# -- dashboard analytics ---------------------------------------------------
# Selections are None for everything; an empty list selects nothing.

Years = Iterable[int] | None
Names = Iterable[str] | None

def _sales_slice(spark: SparkSession, tables_dir: str,
                 years: Years = None, states: Names = None) -> DataFrame:
    return sales.sales_slice(star_for(spark, tables_dir).mart("mart_sales_by_state"),
                             years, states)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted filter choices: years and states of the state mart, income brackets."""
    star = star_for(spark, tables_dir)
    return sales.filter_options(star.mart("mart_sales_by_state"),
                                star.mart("mart_customer_segments"))


def sales_slice(spark: SparkSession, tables_dir: str,
                years: Years = None, states: Names = None) -> DataFrame:
    """State-month revenue rows of all years and states."""
    return _sales_slice(spark, tables_dir, years, states)


def sales_kpis(spark: SparkSession, tables_dir: str,
               years: Years = None, states: Names = None) -> DataFrame:
    """Total revenue, mean monthly revenue and states with sales."""
    return sales.sales_kpis(_sales_slice(spark, tables_dir, years, states))


def monthly_sales_trend(spark: SparkSession, tables_dir: str,
                        years: Years = None, states: Names = None) -> DataFrame:
    """Revenue per year and month."""
    return sales.monthly_sales_trend(_sales_slice(spark, tables_dir, years, states))


def sales_seasonality(spark: SparkSession, tables_dir: str,
                      years: Years = None, states: Names = None) -> DataFrame:
    """Revenue per calendar month, twelve rows."""
    return sales.sales_seasonality(_sales_slice(spark, tables_dir, years, states))


def top_states_by_year(spark: SparkSession, tables_dir: str,
                       years: Years = None, states: Names = None) -> DataFrame:
    """Yearly revenue of the fifteen states with the highest revenue."""
    return sales.top_states_by_year(_sales_slice(spark, tables_dir, years, states))


def yoy_growth(spark: SparkSession, tables_dir: str,
               years: Years = None, states: Names = None) -> DataFrame:
    """Year-over-year revenue growth in percent."""
    return sales.yoy_growth(_sales_slice(spark, tables_dir, years, states))


def top_products_selected(spark: SparkSession, tables_dir: str,
                          years: Years = None) -> DataFrame:
    """The ten highest-revenue rows of the top-products mart."""
    return categories.top_products_selected(
        star_for(spark, tables_dir).mart("mart_top_products"), years)


def _category_slice(spark: SparkSession, tables_dir: str,
                    years: Years = None) -> DataFrame:
    return categories.category_slice(star_for(spark, tables_dir).mart("mart_sales_by_category"),
                                     years)


def category_slice(spark: SparkSession, tables_dir: str,
                   years: Years = None) -> DataFrame:
    """Category mart rows of all years."""
    return _category_slice(spark, tables_dir, years)


def top_categories(spark: SparkSession, tables_dir: str,
                   years: Years = None) -> DataFrame:
    """The six highest-revenue known categories."""
    return categories.top_categories(_category_slice(spark, tables_dir, years))


def category_ranking(spark: SparkSession, tables_dir: str,
                     years: Years = None) -> DataFrame:
    """Every category ranked by revenue, unknown last."""
    return categories.category_ranking(_category_slice(spark, tables_dir, years))


def category_yearly_sales(spark: SparkSession, tables_dir: str,
                          years: Years = None) -> DataFrame:
    """Revenue per year of the top six categories."""
    return categories.category_yearly_sales(_category_slice(spark, tables_dir, years))


def category_aov(spark: SparkSession, tables_dir: str,
                 years: Years = None) -> DataFrame:
    """Line-weighted average value of the top six categories."""
    return categories.category_aov(_category_slice(spark, tables_dir, years))


def bottom_categories(spark: SparkSession, tables_dir: str,
                      years: Years = None) -> DataFrame:
    """The five lowest-revenue categories."""
    return categories.bottom_categories(_category_slice(spark, tables_dir, years))


def _segment_slice(spark: SparkSession, tables_dir: str,
                   years: Years = None, brackets: Names = None) -> DataFrame:
    return segments.segment_slice(star_for(spark, tables_dir).mart("mart_customer_segments"),
                                  years, brackets)


def segment_slice(spark: SparkSession, tables_dir: str,
                  years: Years = None, brackets: Names = None) -> DataFrame:
    """Segment mart rows of all years and brackets."""
    return _segment_slice(spark, tables_dir, years, brackets)


def segment_kpis(spark: SparkSession, tables_dir: str,
                 years: Years = None, brackets: Names = None) -> DataFrame:
    """Total lines, total revenue and the unweighted mean segment average."""
    return segments.segment_kpis(_segment_slice(spark, tables_dir, years, brackets))


def aov_by_age(spark: SparkSession, tables_dir: str,
               years: Years = None, brackets: Names = None) -> DataFrame:
    """Segment averages with the age-group display order."""
    return segments.aov_by_age(_segment_slice(spark, tables_dir, years, brackets))


def revenue_by_income(spark: SparkSession, tables_dir: str,
                      years: Years = None, brackets: Names = None) -> DataFrame:
    """Revenue per year and income bracket."""
    return segments.revenue_by_income(_segment_slice(spark, tables_dir, years, brackets))


def orders_by_age(spark: SparkSession, tables_dir: str,
                  years: Years = None, brackets: Names = None) -> DataFrame:
    """Line count per year and age group."""
    return segments.orders_by_age(_segment_slice(spark, tables_dir, years, brackets))


def _cohort_slice(spark: SparkSession, tables_dir: str,
                  years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    return cohorts.cohort_slice(star_for(spark, tables_dir).mart("mart_cohort_retention"),
                                years, months)


def _top_cohorts(spark: SparkSession, tables_dir: str,
                 years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    return cohorts.top_cohorts(_cohort_slice(spark, tables_dir, years, months))


def _retention_curves(spark: SparkSession, tables_dir: str,
                      years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    return cohorts.retention_curves(_cohort_slice(spark, tables_dir, years, months),
                                    _top_cohorts(spark, tables_dir, years, months))


def cohort_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last cohort year and the largest month offset."""
    return cohorts.cohort_bounds(star_for(spark, tables_dir).mart("mart_cohort_retention"))


def cohort_slice(spark: SparkSession, tables_dir: str,
                 years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    """Cohort rows of all years, months 0 to 12."""
    return _cohort_slice(spark, tables_dir, years, months)


def top_cohorts(spark: SparkSession, tables_dir: str,
                years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    """The three best-retaining cohorts of at least twenty buyers."""
    return _top_cohorts(spark, tables_dir, years, months)


def retention_curves(spark: SparkSession, tables_dir: str,
                     years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    """Curve points of the top cohorts."""
    return _retention_curves(spark, tables_dir, years, months)


def retention_latest_point(spark: SparkSession, tables_dir: str,
                           years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    """The curve point at the largest offset."""
    return cohorts.retention_latest_point(_retention_curves(spark, tables_dir, years, months))


def retention_summary(spark: SparkSession, tables_dir: str,
                      years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    """Retention of the top cohorts after one, two and three months."""
    return cohorts.retention_summary(_retention_curves(spark, tables_dir, years, months),
                                     _top_cohorts(spark, tables_dir, years, months))


def retention_matrix(spark: SparkSession, tables_dir: str,
                     years: Years = None, months: tuple[int, int] = (0, 12)) -> DataFrame:
    """Text matrix of the top cohorts, months 0 to 12."""
    return cohorts.retention_matrix(_retention_curves(spark, tables_dir, years, months),
                                    _top_cohorts(spark, tables_dir, years, months))


def _state_per_capita(spark: SparkSession, tables_dir: str,
                      year: int | None = None) -> DataFrame:
    return income.state_per_capita(star_for(spark, tables_dir).mart("mart_revenue_vs_income"), year)


def state_per_capita(spark: SparkSession, tables_dir: str,
                     year: int | None = None) -> DataFrame:
    """Revenue per resident and population band per state, default year."""
    return _state_per_capita(spark, tables_dir, year)


def income_revenue_fit(spark: SparkSession, tables_dir: str,
                       year: int | None = None) -> DataFrame:
    """Correlation and least-squares line of per-capita revenue on income."""
    return income.income_revenue_fit(_state_per_capita(spark, tables_dir, year))


def income_trendline(spark: SparkSession, tables_dir: str,
                     year: int | None = None) -> DataFrame:
    """The fitted line at 100 evenly spaced incomes."""
    return income.income_trendline(income.income_revenue_fit(_state_per_capita(spark, tables_dir, year)))


def national_trend(spark: SparkSession, tables_dir: str,
                   years: Years = None) -> DataFrame:
    """Per year, revenue and the mean state median income."""
    return income.national_trend(star_for(spark, tables_dir).mart("mart_revenue_vs_income"), years)


def national_index(spark: SparkSession, tables_dir: str,
                   years: Years = None) -> DataFrame:
    """Revenue and income series over their maxima, long form."""
    return income.national_index(national_trend(spark, tables_dir, years))


# -- data quality ----------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-table lines whose buyer age group is NULL."""
    enriched = star_for(spark, tables_dir).orders_enriched
    return quality.check_not_null(enriched, "age_group").select(
        "survey_responseid", "order_date", "product_key", "order_value")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey response ids submitted more than once."""
    return quality.check_unique(S.stg_survey(read_table(spark, tables_dir, "survey")),
                                "survey_responseid")


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase keys found on more than one normalised line (before deduplication)."""
    normalized = S.normalize_purchases(read_table(spark, tables_dir, "purchases"))
    return quality.check_unique_combination(normalized, S.PURCHASE_KEY)


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census payloads with a negative income or a non-positive population."""
    payloads = S.parse_census_payloads(
        _load_census(read_table(spark, tables_dir, "census_responses")))
    return (quality.check_expression(
                payloads, "median_household_income >= 0 AND total_population > 0")
            .select("survey_year", "state_name", "state_fips", "median_household_income",
                    "total_population"))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State FIPS codes of the state dimension outside the accepted list."""
    return quality.check_accepted_values(dim_state(spark, tables_dir), "state_fips",
                                         quality.ACCEPTED_STATE_FIPS)


def warehouse_frames(spark: SparkSession, tables_dir: str,
                     include_marts: bool = True) -> dict[str, DataFrame]:
    """Every model the quality suite covers, by name."""
    star = star_for(spark, tables_dir)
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
        "dim_state_demographics": star.dim_state_demographics,
    }
    if include_marts:
        frames.update(star.marts(MART_NAMES))
    return frames


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared assertion with its failure count, written as a table."""
    star = star_for(spark, tables_dir)
    return star.store.write(quality.quality_report(warehouse_frames(spark, tables_dir)),
                            "quality_report")


# -- landed CSV drops ------------------------------------------------------

def ingest_purchase_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed purchase drops; append new files to the raw drop table."""
    lines = read_table(spark, tables_dir, "landing_lines")
    return ingest.load_purchase_drops(lines, store_for(spark, tables_dir))


def ingest_survey_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse late survey-wave files; append new files to the raw survey-wave table."""
    lines = read_table(spark, tables_dir, "landing_lines")
    return ingest.load_survey_waves(lines, store_for(spark, tables_dir))


def load_survey_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey field-metadata lookup, written as a table."""
    lines = read_table(spark, tables_dir, "landing_lines")
    return store_for(spark, tables_dir).write(parse_survey_fields(lines), "survey_fields")


def incremental_purchase_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged purchase table after merging every landed purchase drop."""
    return ingest.merge_purchase_drops(read_table(spark, tables_dir, "purchases"),
                                       read_table(spark, tables_dir, "landing_lines"),
                                       store_for(spark, tables_dir),
                                       version=input_fingerprint(spark, tables_dir, ("purchases",)))


# -- models on the star ----------------------------------------------------

RESTATEMENT_CUTOFF = dt.datetime(2024, 1, 1)
CHURN_CUTOFF = dt.date(2023, 12, 31)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer lifetime summary."""
    return customers.customer_lifetime_value(star_for(spark, tables_dir).fct_orders)


def late_data_restatement(spark: SparkSession, tables_dir: str,
                          cutoff: dt.datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    """State-month cells changed by purchase rows loaded on or after ``cutoff``.

    Only months that received late rows can change: every other month has
    the same purchase rows in both builds.  The earlier build is therefore
    recomputed for those months only, from the rows loaded before the
    cutoff, and compared with the current mart.
    """
    star = star_for(spark, tables_dir)
    purchases = star.raw.purchases
    order_month = F.trunc(F.col("order_date").cast("date"), "month")
    touched = broadcast_if_small(materialize(
        purchases.filter(F.col("loaded_at") >= local_timestamp(cutoff))
        .select(order_month.alias("month_label")).filter(F.col("month_label").isNotNull())
        .distinct()))
    earlier = (purchases.filter(F.col("loaded_at") < local_timestamp(cutoff))
               .withColumn("month_label", order_month)
               .join(touched, "month_label", "left_semi").drop("month_label"))
    enriched = materialize(
        R.orders_enriched(S.stg_purchases(earlier, star.min_date, star.as_of),
                          star.stg_survey, star.state_codes, star.stg_state_demographics))
    old = M.mart_sales_by_state(R.fct_orders(enriched), R.dim_date(enriched), star.dim_state)
    new = star.mart("mart_sales_by_state").join(touched, "month_label", "left_semi")
    return monitoring.restatement(old, new)


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers and exact lines per month and state."""
    star = star_for(spark, tables_dir)
    return approx.approx_distinct_buyers(star.fct_orders, star.dim_date, star.dim_state)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate line-value quantiles per category."""
    star = star_for(spark, tables_dir)
    return approx.approx_order_value_quantiles(star.fct_orders, star.dim_product)


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs in at least 50 same-day baskets."""
    return baskets.basket_pairs(star_for(spark, tables_dir).fct_orders)


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sets of one to three items in at least 100 same-day baskets."""
    return baskets.frequent_product_sets(star_for(spark, tables_dir).fct_orders)


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of buyers active in the half year before the cutoff."""
    return customers.churn_risk(star_for(spark, tables_dir).fct_orders, CHURN_CUTOFF)


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per state and per category in the six months after the data ends."""
    star = star_for(spark, tables_dir)
    by_state = forecasting.monthly_series(star.mart("mart_sales_by_state"), "state_name")
    by_category = forecasting.monthly_series(star.mart("mart_sales_by_category"), "category",
                                             period_col="month")
    last_month = forecasting.last_complete_month(star.dim_date)
    return (forecasting.sales_forecast(by_state, last_month)
            .withColumn("series_type", F.lit("state"))
            .unionByName(forecasting.sales_forecast(by_category, last_month)
                         .withColumn("series_type", F.lit("category")))
            .select("series_type", "series", "month", "months_ahead", "forecast", "lower",
                    "upper"))


def revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-months flagged against their trailing revenue history."""
    return monitoring.revenue_anomalies(star_for(spark, tables_dir).mart("mart_sales_by_state"))


def price_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price elasticity of quantity per line, per category."""
    star = star_for(spark, tables_dir)
    return forecasting.price_sensitivity(star.fct_orders, star.dim_product)


def category_mix_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly drift of the category mix and of the state mix."""
    star = star_for(spark, tables_dir)
    by_category = monitoring.mix_drift(star.fct_orders, star.dim_product, "product_key",
                                       "product_key", "category")
    by_state = monitoring.mix_drift(star.fct_orders, star.dim_state, "state_key",
                                    "state_fips", "state_name")
    return by_category.unionByName(by_state)


def _publish(store: TableStore, mart: DataFrame, table: str, view: str) -> DataFrame:
    """Write a mart as the new snapshot of ``table`` and show it as ``view``."""
    # Dashboards select years, so year-partitioned marts let reads prune.
    year = next((c for c in ("year", "cohort_year") if c in mart.columns), None)
    published = store.write(mart, table, partition_by=(year,) if year else ())
    published.createOrReplaceTempView(view)
    return published


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every delivery mart as a table and register it as a view of its name.

    Marts are published as they are, and never replace the versions that
    ``audit_and_publish_marts`` has passed.  Marts with a year column are
    partitioned by it.  Returns one row per mart: its name, the folder of its
    snapshot and its row count.
    """
    star, store = star_for(spark, tables_dir), store_for(spark, tables_dir)
    summaries = []
    for name, mart in star.marts(MART_NAMES).items():
        table = f"published_{name}"
        summaries.append(_publish(store, mart, table, name).agg(F.count("*").alias("rows"))
                         .select(F.lit(name).alias("mart"), F.lit(store.latest_path(table)).alias("path"), "rows"))
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result


RFM_AS_OF = dt.date(2024, 6, 30)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of buyer-product pairs bought again within 90 days, per category and year."""
    star = star_for(spark, tables_dir)
    return customers.repeat_purchase_rate(star.fct_orders, star.dim_product)


def buyer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of buyers active in the last year."""
    return customers.buyer_rfm_segments(star_for(spark, tables_dir).fct_orders, RFM_AS_OF)


def category_cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lift of category pairs in same-day baskets."""
    star = star_for(spark, tables_dir)
    return baskets.category_cross_sell(star.fct_orders, star.dim_product)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines and revenue per order month and arrival-lag bucket."""
    return monitoring.late_arrival_profile(read_table(spark, tables_dir, "purchases"),
                                           S.DEFAULT_MIN_DATE, S.DEFAULT_AS_OF)


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue retention of each first-purchase-month cohort by month offset."""
    star = star_for(spark, tables_dir)
    return M.cohort_revenue_retention(star.fct_orders, star.dim_date)


# -- reports ---------------------------------------------------------------

def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price index per category from products sold in consecutive years."""
    star = star_for(spark, tables_dir)
    return reports.category_price_index(star.staged_purchases, star.dim_product)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and exact buyers for every combination of filters, written as a table."""
    star = star_for(spark, tables_dir)
    return star.store.write(reports.sales_cube(star.orders_enriched, star.dim_product), "sales_cube")


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue from the raw purchases to the marts, with the change at each step."""
    star = star_for(spark, tables_dir)
    value = F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0)).alias("value")
    raw = star.raw.purchases
    lines = {"purchases": S.normalize_purchases(raw).select(value),
             "dedup_purchases": S.dedup_purchases(raw).select(value),
             "stg_purchases": star.staged_purchases.select(value),
             "fct_orders": star.fct_orders.select(F.col("order_value").alias("value"))}
    marts = ("mart_sales_by_state", "mart_sales_by_category", "mart_customer_segments",
             "mart_revenue_by_income_state", "mart_revenue_vs_income")
    return reports.revenue_reconciliation(lines, {name: star.mart(name) for name in marts})


def population_weighted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated spending of the whole population per category and year."""
    star = star_for(spark, tables_dir)
    return reports.population_weighted_sales(star.staged_purchases, star.stg_survey,
                                             star.stg_state_demographics, star.dim_product)


def audit_and_publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the marts that pass their assertions; the others keep the version that last passed.

    The version of ``mart_x`` that last passed is the view ``audited_mart_x``.
    Returns one row per mart.  The violations of each assertion are written to
    the table ``mart_audit``.
    """
    star, store = star_for(spark, tables_dir), store_for(spark, tables_dir)
    audited, found = [], []
    for name, (filled, unique) in reports.MART_ASSERTIONS.items():
        mart = star.mart(name)
        violations = reports.mart_violations(mart, filled, unique)
        rows = violations.pop("rows")
        failed = sum(n > 0 for n in violations.values())
        if not failed:
            _publish(store, mart, f"audited_{name}", f"audited_{name}")
        audited.append((name, rows, failed, sum(violations.values()), not failed))
        found += [(name, check, n) for check, n in violations.items()]
    store.write(spark.createDataFrame(found, "model string, check string, failures long"), "mart_audit")
    return spark.createDataFrame(audited, "mart string, row_count long, failed_assertions int, "
                                          "violations long, published boolean")


def mart_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The violations of each mart assertion that the last audit found."""
    return store_for(spark, tables_dir).read("mart_audit")


# -- reports and models beyond the dashboard -------------------------------

def annual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly figures from snapshots taken at year's close, stored once per year."""
    apply_runtime_conf(spark)
    return annual.annual_report(read_raw_tables(spark, tables_dir), store_for(spark, tables_dir))


def vet_purchase_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed purchase files with changed columns, sudden NULLs or lines sent before.

    The alerts are written to the table ``purchase_drop_alerts``.
    """
    store = store_for(spark, tables_dir)
    vetted = materialize(vetting.vet_purchase_drops(read_table(spark, tables_dir, "landing_lines")))
    store.write(vetting.drop_alerts(vetted), "purchase_drop_alerts")
    return vetted


def map_product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, type and suggested category of each product, written as a table."""
    star = star_for(spark, tables_dir)
    mapping = product_mapping.map_product_categories(star.dim_product, star.orders_enriched)
    return star.store.write(mapping, "product_categories")


VALUE_CUTOFF = dt.date(2023, 12, 31)


def predict_customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted revenue of each buyer in the half year after the cutoff."""
    return customer_value.predict_customer_value(star_for(spark, tables_dir).fct_orders, VALUE_CUTOFF)


def cluster_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact clustered by state and date; the ranges of each of its files."""
    star = star_for(spark, tables_dir)
    stored = star.store.write(clustering.clustered_by_state_and_date(star.fct_orders), "fct_orders_clustered")
    return clustering.file_ranges(stored)


def seasonal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category split into trend and seasonal effect."""
    return seasonality.seasonal_trend(star_for(spark, tables_dir).mart("mart_sales_by_category_monthly"))


def buyer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated buyers that each pair of filter choices shares.

    The sketch of each choice is stored in the table ``buyer_sketches``.
    """
    star = star_for(spark, tables_dir)
    sketches = audiences.choice_sketches(star.orders_enriched, star.dim_product)
    return audiences.buyer_overlap(star.store.write(sketches, "buyer_sketches"))


def state_income_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue growth per state and year beside the latest census income."""
    star = star_for(spark, tables_dir)
    return growth.state_income_growth(star.fct_orders, star.stg_state_demographics, star.as_of)


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the marts up to date with all landed files; per mart how many rows changed."""
    return refresh.refresh_marts(star_for(spark, tables_dir), read_table(spark, tables_dir, "landing_lines"))
