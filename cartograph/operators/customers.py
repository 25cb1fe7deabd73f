"""Buyer-level models over the purchase fact: lifetime value and churn risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import month_start
from cartograph.functions.materialize import materialize
from cartograph.operators.star import has_product_code


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per buyer: first and last purchase, active months, lines, units, revenue.

    Repeated fact lines from multiplied joins count as they stand.  The
    grouped aggregate runs map-side first, so a shared household account
    reaches the shuffle as one partial row per task; the distinct month
    count is planned as a (buyer, month) aggregate beneath it.
    """
    return (fact.groupBy("user_key")
            .agg(F.min("date_key").alias("first_order_date"),
                 F.max("date_key").alias("last_order_date"),
                 F.count_distinct(month_start("date_key")).alias("active_months"),
                 F.count("*").alias("orders_count"),
                 F.sum("quantity").cast("bigint").alias("total_units"),
                 F.sum("order_value").cast("decimal(38,2)").alias("total_revenue"))
            .withColumn("avg_order_value",
                        F.try_divide(F.col("total_revenue").cast("double"),
                                     F.col("orders_count")))
            .withColumn("tenure_days",
                        F.datediff("last_order_date", "first_order_date").cast("int")))


# Buyer features of the churn model, all computed from lines up to a
# reference date: days since the last line, lines and revenue in trailing
# windows, active months in the last year, tenure and product breadth.
CHURN_FEATURES = (
    "recency_days", "lines_90d", "lines_180d", "lines_365d", "active_months_365d",
    "revenue_180d", "tenure_days", "distinct_products", "lines_total",
)


def buyer_features(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """One feature row per buyer with at least one line on or before ``as_of``."""
    ref = F.lit(as_of)
    age = F.datediff(ref, F.col("date_key"))
    upto = fact.filter(F.col("date_key") <= ref)
    return (upto.groupBy("user_key")
            .agg(F.min(age).alias("recency_days"),
                 F.count_if(age < 90).alias("lines_90d"),
                 F.count_if(age < 180).alias("lines_180d"),
                 F.count_if(age < 365).alias("lines_365d"),
                 F.count_distinct(F.when(age < 365, month_start("date_key")))
                 .alias("active_months_365d"),
                 F.sum(F.when(age < 180, F.col("order_value")).otherwise(0))
                 .cast("double").alias("revenue_180d"),
                 F.max(age).alias("tenure_days"),
                 F.count_distinct("product_key").alias("distinct_products"),
                 F.count("*").alias("lines_total"))
            .select("user_key", *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES]))


def _active_between(fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return (fact.filter(F.col("date_key").between(F.lit(first), F.lit(last)))
            .select("user_key").distinct())


def churn_training_set(fact: DataFrame, as_of: dt.date, horizon_days: int = 182,
                       lookback_days: int = 180) -> DataFrame:
    """Features at ``as_of`` for buyers active in the preceding window, with a label.

    ``churned`` is 1 when the buyer has no line in the ``horizon_days``
    after ``as_of``.  Every input line is dated on or before
    ``as_of + horizon_days``.
    """
    population = _active_between(fact, as_of - dt.timedelta(days=lookback_days - 1), as_of)
    returned = _active_between(fact, as_of + dt.timedelta(days=1),
                               as_of + dt.timedelta(days=horizon_days))
    return (buyer_features(fact, as_of)
            .join(population, "user_key", "left_semi")
            .join(returned.withColumn("_back", F.lit(1)), "user_key", "left")
            .withColumn("churned", F.when(F.col("_back").isNull(), 1.0).otherwise(0.0))
            .drop("_back"))


def churn_risk(fact: DataFrame, cutoff: dt.date = dt.date(2023, 12, 31),
               population_days: int = 180, horizon_days: int = 182) -> DataFrame:
    """Probability that a recently active buyer makes no purchase in the next six months.

    A logistic regression is trained on the same features one horizon
    earlier (features at ``cutoff - horizon``, labels from the following
    horizon, which ends on the cutoff), then applied to buyers active in
    the ``population_days`` up to the cutoff.  Only lines dated up to the
    cutoff reach the model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    known = fact.filter(F.col("date_key") <= F.lit(cutoff))
    train_at = cutoff - dt.timedelta(days=horizon_days)
    # Scaling and regression both read the rows, so they are computed once.
    training = materialize(churn_training_set(known, train_at, horizon_days, population_days))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="churned", regParam=0.01,
                           maxIter=100),
    ]).fit(training)
    population = _active_between(known, cutoff - dt.timedelta(days=population_days - 1), cutoff)
    scored = model.transform(buyer_features(known, cutoff).join(population, "user_key",
                                                                "left_semi"))
    return scored.select("user_key",
                         F.get(vector_to_array("probability"), 1).alias("churn_probability"))


def repeat_purchase_rate(fact: DataFrame, products: DataFrame, window_days: int = 90) -> DataFrame:
    """Share of buyer-product pairs bought again within ``window_days``, per category and year.

    For every buyer and product the distinct purchase days are ordered; a
    day that follows the previous purchase day of the same product by at
    most ``window_days`` days is a repeat.  Per (category, year of the
    purchase day): ``pairs`` = buyer-product pairs with a purchase that
    year, ``repeat_pairs`` = those with at least one repeat that year, and
    ``repeat_rate`` = repeat_pairs / pairs.  The window is partitioned by
    (buyer, product), whose rows are that pair's distinct days, so even a
    shared account's busiest product stays a small group.  Lines without a
    product code take no part.
    """
    days = (fact.filter(has_product_code())
            .select("user_key", "product_key", "date_key").distinct())
    by_pair = Window.partitionBy("user_key", "product_key").orderBy("date_key")
    gaps = days.withColumn("_gap", F.datediff("date_key", F.lag("date_key").over(by_pair)))
    per_pair_year = (gaps.groupBy("user_key", "product_key", F.year("date_key").alias("year"))
                     .agg(F.max(F.coalesce(F.col("_gap") <= window_days, F.lit(False)))
                          .alias("_repeat")))
    return (per_pair_year.join(products.select("product_key", "category"), "product_key", "inner")
            .groupBy("category", "year")
            .agg(F.count("*").alias("pairs"), F.count_if("_repeat").alias("repeat_pairs"))
            .withColumn("repeat_rate", F.col("repeat_pairs") / F.col("pairs")))


RFM_SCORES = 5


def buyer_rfm_segments(fact: DataFrame, as_of: dt.date, lookback_days: int = 365,
                       accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) per buyer at ``as_of``.

    Buyers with a line in the ``lookback_days`` up to ``as_of`` are scored.
    Cut points are the 20/40/60/80% quantiles of each measure over all
    scored buyers, estimated with a mergeable quantile digest (no global
    sort); a buyer's score counts the cut points its value passes, so 5 is
    best (most recent, most frequent, highest spend).
    """
    ref = F.lit(as_of)
    recent = fact.filter(F.col("date_key").between(F.date_sub(ref, lookback_days - 1), ref))
    measures = materialize(
        recent.groupBy("user_key")
        .agg(F.datediff(ref, F.max("date_key")).alias("recency_days"),
             F.count("*").alias("frequency"),
             F.sum("order_value").cast("double").alias("monetary")))
    levels = [i / RFM_SCORES for i in range(1, RFM_SCORES)]
    cuts = measures.agg(
        F.percentile_approx(-F.col("recency_days"), levels, accuracy).alias("r"),
        F.percentile_approx("frequency", levels, accuracy).alias("f"),
        F.percentile_approx("monetary", levels, accuracy).alias("m"))

    def score(value: F.Column, column: str) -> F.Column:
        passed = F.filter(F.col(f"_{column}_cuts"), lambda c: value > c)
        return (F.size(passed) + 1).cast("int")

    # The cut points are one small array per measure: scalar subqueries,
    # evaluated once and attached to every buyer row.
    with_cuts = measures.withColumns({f"_{c}_cuts": cuts.select(c).scalar() for c in "rfm"})
    return (with_cuts
            .withColumn("r_score", score(-F.col("recency_days"), "r"))
            .withColumn("f_score", score(F.col("frequency"), "f"))
            .withColumn("m_score", score(F.col("monetary"), "m"))
            .withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))
            .drop("_r_cuts", "_f_cuts", "_m_cuts"))
