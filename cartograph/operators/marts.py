"""Delivery marts: aggregates of the purchase fact for dashboards.

Every mart aggregates the fact to the grain of the dimension key it needs
*before* joining the dimension.  The fact is by far the largest input, so
each join then sees one row per (period, key) instead of one per purchase
line, the map-side partial aggregate absorbs hot keys (the '00' and
'UNKNOWN' sentinels, a shared household account), and a dimension whose
key repeats multiplies aggregated rows exactly as it would multiply lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import month_start
from cartograph.functions.joins import broadcast_if_small


def _avg_value(revenue: str = "total_revenue", count: str = "orders_count") -> Column:
    """Average line value as a double (NULL for a zero count)."""
    return F.try_divide(F.col(revenue).cast("double"), F.col(count))


def _fact_on_calendar(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact lines whose date is a calendar day, with the calendar year beside them."""
    days = broadcast_if_small(dates.select("date_key", "year"))
    return fact.join(days, "date_key", "inner")


def mart_sales_by_state(fact: DataFrame, dates: DataFrame, states: DataFrame) -> DataFrame:
    """Line count, revenue and average line value per month and state name.

    Lines with state '00' or a FIPS missing from the lookup drop out of the
    inner join; a FIPS listed twice in the lookup counts twice.
    """
    monthly = (_fact_on_calendar(fact, dates)
               .groupBy(month_start("date_key").alias("month_label"), "state_key")
               .agg(F.count("*").alias("lines"), F.sum("order_value").alias("revenue")))
    return state_sales(monthly, states)


def state_sales(monthly: DataFrame, states: DataFrame) -> DataFrame:
    """The state mart from the ``lines`` and ``revenue`` of each month and state key."""
    lookup = broadcast_if_small(states.select("state_fips", "state_name"))
    return (monthly
            .join(lookup, monthly["state_key"] == lookup["state_fips"], "inner")
            .groupBy("month_label", "state_name")
            .agg(F.sum("lines").alias("orders_count"),
                 F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
            .select("month_label",
                    F.year("month_label").alias("year"),
                    F.month("month_label").alias("month"),
                    "state_name", "orders_count", "total_revenue",
                    _avg_value().alias("avg_order_value")))


def mart_sales_by_category(fact: DataFrame, dates: DataFrame, products: DataFrame,
                           grain: str = "day") -> DataFrame:
    """Line count, revenue and average line value per period and product category.

    The category comes from the product dimension.  With the default
    ``grain='day'`` the column named ``month`` holds the order date itself;
    ``grain='month'`` groups by the first day of the order month.
    """
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    period = F.col("date_key") if grain == "day" else month_start("date_key")
    per_product = (_fact_on_calendar(fact, dates)
                   .groupBy(period.alias("month"), "product_key")
                   .agg(F.count("*").alias("lines"), F.sum("order_value").alias("revenue")))
    return category_sales(per_product, products)


def category_sales(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """The category mart from the ``lines`` and ``revenue`` of each period and product."""
    return (per_product
            .join(products.select("product_key", "category"), "product_key", "inner")
            .groupBy("month", "category")
            .agg(F.sum("lines").alias("orders_count"),
                 F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
            .select("month", F.year("month").alias("year"), "category", "orders_count",
                    "total_revenue", _avg_value().alias("avg_order_value")))


def mart_customer_segments(fact: DataFrame, dates: DataFrame, users: DataFrame) -> DataFrame:
    """Yearly lines, units, revenue and average line value per age group and income bracket.

    A buyer with several dimension rows (differing repeated survey answers)
    counts once per row; NULL segment values form their own groups.
    """
    per_buyer = (_fact_on_calendar(fact, dates)
                 .groupBy("user_key", "year")
                 .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"),
                      F.sum("order_value").alias("revenue")))
    return customer_segments(per_buyer, users)


def customer_segments(per_buyer: DataFrame, users: DataFrame) -> DataFrame:
    """The segment mart from the ``lines``, ``units`` and ``revenue`` of each buyer and year."""
    return (per_buyer
            .join(users.select("user_key", "age_group", "income_bracket"), "user_key", "inner")
            .groupBy("age_group", "income_bracket", "year")
            .agg(F.sum("lines").alias("orders_count"),
                 F.sum("units").cast("bigint").alias("total_units"),
                 F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
            .withColumn("avg_order_value", _avg_value()))


def retention_pct(active: str, size: str) -> Column:
    """100 * active / size rounded half up to one decimal, as a double.

    Computed in exact integer arithmetic: tenths = floor((2000a + s) / 2s),
    so no intermediate rounding can tip a half.
    """
    tenths = F.expr(f"(2000 * {active} + {size}) div (2 * {size})")
    return F.when(F.col(size) > 0, tenths / F.lit(10.0))


def mart_cohort_retention(fact: DataFrame, dates: DataFrame,
                          keep_first_cohort: bool = False) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month.

    The fact is first reduced to distinct (buyer, month) pairs, which also
    collapses a hot buyer; the cohort is the earliest of those months per
    buyer.  Rows exist only for months with an active buyer (not
    cumulative).  By default a cohort is kept only when its first day is a
    calendar day, so the first cohort is lost unless the calendar starts on
    a 1st; ``keep_first_cohort=True`` keeps it.
    """
    buyer_months = (fact
                    .select("user_key", month_start("date_key").alias("activity_month"))
                    .distinct())
    return cohort_retention(buyer_months, dates, keep_first_cohort)


def cohort_retention(buyer_months: DataFrame, dates: DataFrame, keep_first_cohort: bool = False) -> DataFrame:
    """The cohort mart from the months (``activity_month``) in which each buyer bought."""
    by_buyer = Window.partitionBy("user_key")
    offsets = (buyer_months
               .withColumn("cohort_month", F.min("activity_month").over(by_buyer))
               .withColumn("months_after",
                           F.months_between("activity_month", "cohort_month").cast("int")))
    active = (offsets.groupBy("cohort_month", "months_after")
              .agg(F.count("*").alias("active_users")))
    # Every buyer is active in their cohort month, so the cohort size is the
    # month-0 count; a window over the aggregated (cohort, offset) rows
    # reads it without a second pass over the fact.
    by_cohort = Window.partitionBy("cohort_month")
    result = active.withColumn(
        "cohort_size",
        F.max(F.when(F.col("months_after") == 0, F.col("active_users"))).over(by_cohort))
    if not keep_first_cohort:
        days = broadcast_if_small(dates.select(F.col("date_key").alias("cohort_month")))
        result = result.join(days, "cohort_month", "left_semi")
    return result.select(
        "cohort_month",
        F.year("cohort_month").alias("cohort_year"),
        "months_after", "active_users", "cohort_size",
        retention_pct("active_users", "cohort_size").alias("retention_pct"))


def mart_top_products(fact: DataFrame, products: DataFrame, dates: DataFrame,
                      n: int | None = 50) -> DataFrame:
    """Units and revenue per product and year, the ``n`` highest-revenue rows.

    Ranked by revenue, then units (both descending), then product and year;
    ``n=None`` keeps every row.  Sort and limit run together as a per-task
    top-n followed by a merge of ``n`` rows per task.
    """
    days = broadcast_if_small(dates.select("date_key", "year"))
    per_year = (fact.join(days, "date_key", "left")
                .groupBy("product_key", "year")
                .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                     F.sum("order_value").cast("decimal(38,2)").alias("total_revenue")))
    return top_products(per_year, products, n)


def top_products(per_year: DataFrame, products: DataFrame, n: int | None = 50) -> DataFrame:
    """The product mart from ``total_quantity`` and ``total_revenue`` of each product and year."""
    ranked = (per_year
              .join(products.select("product_key", "title", "category"), "product_key", "left")
              .select("product_key", "title", "category", "year", "total_quantity",
                      "total_revenue")
              .orderBy(F.col("total_revenue").desc_nulls_last(),
                       F.col("total_quantity").desc_nulls_last(),
                       F.col("product_key").asc_nulls_last(), F.col("year").asc_nulls_last()))
    return ranked if n is None else ranked.limit(n)


def mart_revenue_by_income_state(fact: DataFrame, users: DataFrame,
                                 states: DataFrame) -> DataFrame:
    """All-time line count and revenue per income bracket and state FIPS."""
    per_buyer_state = (fact.groupBy("user_key", "state_key")
                       .agg(F.count("*").alias("lines"), F.sum("order_value").alias("revenue")))
    return revenue_by_income_state(per_buyer_state, users, states)


def revenue_by_income_state(per_buyer_state: DataFrame, users: DataFrame, states: DataFrame) -> DataFrame:
    """The income mart from the ``lines`` and ``revenue`` of each buyer and state key."""
    lookup = broadcast_if_small(states.select("state_fips"))
    return (per_buyer_state
            .join(lookup, per_buyer_state["state_key"] == lookup["state_fips"], "inner")
            .join(users.select("user_key", "income_bracket"), "user_key", "inner")
            .groupBy("income_bracket", F.col("state_fips").alias("state_key"))
            .agg(F.sum("lines").alias("orders_count"),
                 F.sum("revenue").cast("decimal(38,2)").alias("total_revenue")))


def mart_revenue_vs_income(fact: DataFrame, states: DataFrame, dates: DataFrame,
                           demographics: DataFrame) -> DataFrame:
    """Revenue and lines per state and year beside the census income and population.

    Aggregated to (state, year) first, then left-joined to the census
    dimension; a state-year without a census row gets NULLs.
    """
    per_state_year = (_fact_on_calendar(fact, dates)
                      .groupBy("state_key", "year")
                      .agg(F.count("*").alias("lines"), F.sum("order_value").alias("revenue")))
    return revenue_vs_income(per_state_year, states, demographics)


def revenue_vs_income(per_state_year: DataFrame, states: DataFrame, demographics: DataFrame) -> DataFrame:
    """The census mart from the ``lines`` and ``revenue`` of each state key and year."""
    lookup = broadcast_if_small(states.select("state_fips", "state_name"))
    grouped = (per_state_year
               .join(lookup, per_state_year["state_key"] == lookup["state_fips"], "inner")
               .groupBy("state_name", "state_fips", "year")
               .agg(F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
                    F.sum("lines").alias("total_orders")))
    census = broadcast_if_small(demographics.select(
        F.col("state_fips").alias("_fips"), F.col("survey_year").alias("_year"),
        "median_household_income", "total_population"))
    return (grouped
            .join(census, (F.col("state_fips") == F.col("_fips"))
                  & (F.col("year") == F.col("_year")), "left")
            .select("state_name", "state_fips", "year", "total_revenue", "total_orders",
                    "median_household_income", "total_population"))


def cohort_revenue_retention(fact: DataFrame, dates: DataFrame,
                             keep_first_cohort: bool = False) -> DataFrame:
    """Revenue of each first-purchase-month cohort in each later month.

    ``revenue_retention_pct`` = 100 x the cohort's revenue in the month over
    its revenue in the cohort month, rounded half up to one decimal (exact
    integer arithmetic on cents).  Buyers and cohorts as in
    :func:`mart_cohort_retention`; months without revenue have no row.
    """
    buyer_months = (fact.groupBy("user_key", month_start("date_key").alias("activity_month"))
                    .agg(F.sum("order_value").alias("revenue")))
    offsets = (buyer_months
               .withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("user_key")))
               .withColumn("months_after",
                           F.months_between("activity_month", "cohort_month").cast("int")))
    per_offset = (offsets.groupBy("cohort_month", "months_after")
                  .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                       F.count("*").alias("active_users")))
    by_cohort = Window.partitionBy("cohort_month")
    result = per_offset.withColumn(
        "cohort_revenue",
        F.max(F.when(F.col("months_after") == 0, F.col("revenue"))).over(by_cohort))
    if not keep_first_cohort:
        days = broadcast_if_small(dates.select(F.col("date_key").alias("cohort_month")))
        result = result.join(days, "cohort_month", "left_semi")
    tenths = F.expr("(2000 * _cents + _base) div (2 * _base)")
    return (result
            .withColumn("_cents", (F.col("revenue") * 100).cast("bigint"))
            .withColumn("_base", (F.col("cohort_revenue") * 100).cast("bigint"))
            .select("cohort_month", F.year("cohort_month").alias("cohort_year"), "months_after",
                    "active_users", "revenue", "cohort_revenue",
                    F.when(F.col("_base") > 0, tenths / F.lit(10.0))
                    .alias("revenue_retention_pct")))
