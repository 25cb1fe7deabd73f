"""Comparing the buyers of dashboard selections by sketches.

Each choice of a filter, such as one state or one year, keeps a theta sketch of its
buyers.  Sketches of a few kilobytes tell how many buyers two choices share, so
a new comparison reads two small rows and no purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.operators.star import UNKNOWN_STATE_KEY

# 2^13 kept hashes put the standard error of an estimate near 1 % of the buyers of
# either choice.
SKETCH_SIZE = 13


def choice_sketches(enriched: DataFrame, products: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``filter``, ``value`` and ``buyers`` (a sketch) of every choice that has buyers.

    Choices are the years, state keys, product categories and income brackets.
    """
    values = {"year": F.col("order_year").cast("string"),
              "state_key": F.coalesce("final_fips", F.lit(UNKNOWN_STATE_KEY)),
              "income_bracket": F.col("income_bracket")}
    plain = enriched.select("survey_responseid", F.explode(F.array(*[
        F.struct(F.lit(name).alias("filter"), value.alias("value")) for name, value in values.items()])).alias("choice"))
    # A buyer's repeated purchases of a product add nothing, so they go before the join.
    bought = enriched.select("survey_responseid", "product_key").distinct().join(
        products.select("product_key", "category"), "product_key").select(
        "survey_responseid", F.struct(F.lit("category").alias("filter"), F.col("category").alias("value")).alias("choice"))
    return (plain.union(bought).filter("choice.value is not null").groupBy("choice.filter", "choice.value")
            .agg(F.theta_sketch_agg("survey_responseid", size).alias("buyers")))


def buyer_overlap(sketches: DataFrame) -> DataFrame:
    """Estimated buyers of each pair of choices: of the one, the other, both and either.

    There is a row for each pair of filter choices; their number doesn't grow with
    the purchases.
    """
    a = sketches.select(*[F.col(c).alias(f"{c}_a") for c in sketches.columns])
    b = sketches.select(*[F.col(c).alias(f"{c}_b") for c in sketches.columns])
    pairs = a.join(b, F.struct("filter_a", "value_a") < F.struct("filter_b", "value_b"))

    def estimate(sketch) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return pairs.select(
        "filter_a", "value_a", "filter_b", "value_b",
        estimate("buyers_a").alias("buyers_a"), estimate("buyers_b").alias("buyers_b"),
        estimate(F.theta_intersection("buyers_a", "buyers_b")).alias("buyers_both"),
        estimate(F.theta_union("buyers_a", "buyers_b", F.lit(SKETCH_SIZE))).alias("buyers_either"))
