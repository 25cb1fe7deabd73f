"""Reports over the star schema: price index, sales cube, reconciliation, audit and estimates."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.joins import broadcast_if_small
from cartograph.operators.star import UNKNOWN_PRODUCT_KEY, UNKNOWN_STATE_KEY

MONEY = "decimal(38,2)"

# Per mart the columns that must be filled and those that must be unique together.
MART_ASSERTIONS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "mart_sales_by_state": (("month", "year", "state_name"),) * 2,
    "mart_sales_by_category": (("month", "year", "category"),) * 2,
    "mart_customer_segments": (("age_group", "income_bracket"), ()),
    "mart_cohort_retention": (("cohort_month", "active_users", "cohort_size"), ()),
    "mart_top_products": (("product_key",), ()),
    "mart_revenue_by_income_state": (("income_bracket", "state_key"), ()),
    "mart_revenue_vs_income": ((), ()),
}


def category_price_index(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly price index per category, from products sold in consecutive years.

    A product's price in a year is its revenue over its units.  The change
    from the year before is Fisher's index, the mean of weighing old and new
    prices by the old and by the new units.  The index starts at 100 and again
    after a year without a product to compare.
    """
    sold = (staged.filter((F.col("product_code").isNotNull()) & (F.col("product_code") != ""))
            .groupBy(F.col("product_code").alias("product_key"), F.col("order_year").alias("year"))
            .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
                 F.sum("quantity").cast("double").alias("q1"))
            .withColumn("p1", F.col("revenue").cast("double") / F.col("q1"))
            .join(products.select("product_key", "category"), "product_key"))
    years = Window.partitionBy("product_key").orderBy("year")  # a row per year sold
    follows = F.lag("year").over(years) == F.col("year") - 1
    matched = (sold.withColumn("p0", F.when(follows, F.lag("p1").over(years)))
               .withColumn("q0", F.when(follows, F.lag("q1").over(years))))

    def total(price: str, units: str) -> F.Column:
        return F.sum(F.when(F.col("p0").isNotNull(), F.col(price) * F.col(units)))

    change = F.sqrt(F.try_divide(total("p1", "q0"), total("p0", "q0"))
                    * F.try_divide(total("p1", "q1"), total("p0", "q1")))
    by_year = matched.groupBy("category", "year").agg(
        F.count("p0").alias("matched_products"), change.alias("price_change"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"))
    in_order = Window.partitionBy("category").orderBy("year")
    chained = by_year.withColumn("_chain", F.count_if(F.col("price_change").isNull()).over(in_order))
    in_chain = Window.partitionBy("category", "_chain").orderBy("year")
    index = 100 * F.exp(F.sum(F.coalesce(F.ln("price_change"), F.lit(0.0))).over(in_chain))
    return chained.select("category", "year", "matched_products", "price_change",
                          index.alias("price_index"), "total_revenue")


def sales_cube(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, revenue and buyers for every combination of four filters.

    ``breakdown`` names the dimensions of a row, so that a NULL income bracket
    differs from a total over all brackets.  Lines are first summed up per
    buyer and finest cell.  All cells of a buyer then meet in one task, so the
    sixteen groupings count each buyer once without being shuffled by buyer.
    """
    dimensions = ["year", "state_key", "category", "income_bracket"]
    cells = (enriched.select(
        F.col("order_year").alias("year"), F.coalesce("final_fips", F.lit(UNKNOWN_STATE_KEY)).alias("state_key"),
        "product_key", "income_bracket", "survey_responseid", "order_value")
        .groupBy("year", "state_key", "product_key", "income_bracket", "survey_responseid")
        .agg(F.count("*").alias("lines"), F.sum("order_value").alias("revenue"))
        .join(products.select("product_key", "category"), "product_key", "left")
        .groupBy(*dimensions, "survey_responseid")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    breakdowns = [",".join(chosen) for n in range(len(dimensions) + 1) for chosen in combinations(dimensions, n)]
    # A given number of partitions is kept, where small ones would be merged before they grow sixteenfold.
    partitions = int(enriched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_buyer = (cells.repartition(partitions, "survey_responseid")
                 .withColumn("breakdown", F.explode(F.array(*map(F.lit, breakdowns))))
                 .withColumns({d: F.when(F.col("breakdown").contains(d), F.col(d)) for d in dimensions})
                 .groupBy("breakdown", *dimensions, "survey_responseid")
                 .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    return per_buyer.groupBy("breakdown", *dimensions).agg(
        F.sum("lines").alias("orders_count"), F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.count("survey_responseid").alias("buyers"))


def revenue_reconciliation(lines: dict[str, DataFrame], marts: dict[str, DataFrame]) -> DataFrame:
    """Lines and revenue of each stage, and what changed from the stage before.

    ``lines`` holds the line tables in order, each with ``value``; every mart
    is compared with the last of them.
    """
    parts, upstream = [], None
    for name, frame in lines.items():
        parts.append(frame.agg(F.count("*").alias("lines"), F.sum("value").alias("revenue"))
                     .select(F.lit(name).alias("stage"), F.lit(upstream).cast("string").alias("upstream"),
                             "lines", "revenue"))
        upstream = name
    for name, mart in marts.items():
        count = "total_orders" if "total_orders" in mart.columns else "orders_count"
        parts.append(mart.agg(F.sum(count).alias("lines"), F.sum("total_revenue").alias("revenue"))
                     .select(F.lit(name).alias("stage"), F.lit(upstream).alias("upstream"), "lines", "revenue"))
    stages = reduce(DataFrame.union, parts).select(
        "stage", "upstream", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
    before = stages.select(F.col("stage").alias("upstream"), F.col("lines").alias("_lines"),
                           F.col("revenue").alias("_revenue"))
    return stages.join(before, "upstream", "left").select(
        "stage", "upstream", "lines", "revenue", (F.col("lines") - F.col("_lines")).alias("lines_change"),
        (F.col("revenue") - F.col("_revenue")).cast(MONEY).alias("revenue_change"))


def mart_violations(mart: DataFrame, filled: tuple[str, ...], unique: tuple[str, ...]) -> dict[str, int]:
    """Rows of a mart and the violations of each of its assertions, by name."""
    counts = mart.agg(F.count("*").alias("rows"), *[
        F.count_if(F.col(c).isNull()).alias(f"not_null({c})") for c in filled]).first().asDict()
    if unique:
        repeated = mart.groupBy(*unique).count().filter("count > 1").count()
        counts[f"unique({', '.join(unique)})"] = repeated
    return counts


def population_weighted_sales(staged: DataFrame, survey: DataFrame, demographics: DataFrame,
                              products: DataFrame) -> DataFrame:
    """What the whole population spends per category and year, estimated from the respondents.

    A respondent speaks for the residents of their home state divided by the
    number of respondents living there.  Respondents who name no state of the
    census, or several, are left out.
    """
    states = demographics.select(F.upper("state_name").alias("home")).distinct()
    homes = (survey.select("survey_responseid", F.upper("state").alias("home"))
             .join(broadcast_if_small(states), "home")
             .groupBy("survey_responseid")
             .agg(F.min("home").alias("home"), F.max("home").alias("_other"))
             .filter((F.col("home") == F.col("_other")) & F.col("survey_responseid").isNotNull())
             .drop("_other"))
    living = homes.groupBy("home").agg(F.count("*").alias("respondents"))
    weights = (demographics.groupBy(F.upper("state_name").alias("home"), F.col("survey_year").alias("year"))
               .agg(F.max("total_population").alias("population")).join(living, "home")
               .select("home", "year", (F.col("population") / F.col("respondents")).cast("double").alias("weight")))
    spent = (staged.groupBy("survey_responseid", F.col("order_year").alias("year"),
                            F.coalesce("product_code", F.lit(UNKNOWN_PRODUCT_KEY)).alias("product_key"))
             .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue")))
    return (spent.join(homes, "survey_responseid").join(broadcast_if_small(weights), ["home", "year"])
            .join(products.select("product_key", "category"), "product_key")
            .groupBy("year", "category")
            .agg(F.sum("revenue").cast(MONEY).alias("panel_revenue"),
                 F.sum(F.col("revenue").cast("double") * F.col("weight")).alias("estimated_revenue")))
