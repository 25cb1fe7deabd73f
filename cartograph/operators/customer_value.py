"""What each buyer will spend in the coming half year.

The prediction has two stages: the chance that a buyer buys at all, and the amount if
so.  Both are learned from earlier half years, where what buyers did next is known.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize

HORIZON_MONTHS = 6
TRAINING_PERIODS = 3

# Revenue and lines of the last one, two and four half years and of the last
# two months, all as logarithms, and how long ago the last line is.
_WINDOWS = {"2m": 61, "6m": 182, "12m": 365, "24m": 730}
VALUE_FEATURES = (*(f"{what}_{window}" for window in _WINDOWS for what in ("revenue", "lines")),
                  "recency", "tenure")


def months_before(day: dt.date, months: int) -> dt.date:
    """The last day of the month that is ``months`` before the one that ``day`` ends."""
    after = day + dt.timedelta(days=1)
    number = after.year * 12 + after.month - 1 - months
    return dt.date(number // 12, number % 12 + 1, 1) - dt.timedelta(days=1)


def value_features(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """One row of features per buyer with a line dated up to ``as_of``, from such lines only."""
    age = F.datediff(F.lit(as_of), "date_key")
    sums = []
    for window, days in _WINDOWS.items():
        sums += [F.log1p(F.sum(F.when(age < days, F.col("order_value")).otherwise(0)).cast("double"))
                 .alias(f"revenue_{window}"),
                 F.log1p(F.count_if(age < days)).alias(f"lines_{window}")]
    return fact.filter(F.col("date_key") <= as_of).groupBy("user_key").agg(
        *sums, F.log1p(F.min(age)).alias("recency"), F.log1p(F.max(age)).alias("tenure"))


def spending(fact: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    """What each buyer spent after one day and up to another: ``user_key``, ``spent``."""
    return fact.filter((F.col("date_key") > after) & (F.col("date_key") <= until)).groupBy("user_key").agg(
        F.sum("order_value").cast("double").alias("spent"))


def predict_customer_value(fact: DataFrame, cutoff: dt.date = dt.date(2023, 12, 31),
                           periods: int = TRAINING_PERIODS) -> DataFrame:
    """``user_key`` and ``predicted_revenue`` in the half year after ``cutoff``.

    Only lines dated up to ``cutoff`` are used.  The models learn from the last
    ``periods`` half years before it, each with the features that buyers had when
    it began.  A buyer whose past tells no difference gets the mean: without any
    training rows that is 0.
    """
    past = fact.filter(F.col("date_key") <= cutoff)
    ends = [months_before(cutoff, HORIZON_MONTHS * k) for k in range(periods + 1)]
    training = materialize(reduce(DataFrame.unionByName, [
        value_features(past, begin).join(spending(past, begin, end), "user_key", "left")
        for end, begin in zip(ends[:-1], ends[1:], strict=True)]).select(
        *VALUE_FEATURES, F.coalesce("spent", F.lit(0.0)).alias("spent"))
        .withColumn("bought", (F.col("spent") > 0).cast("double")))
    features = value_features(past, cutoff)
    outcomes = {r.bought for r in training.select("bought").distinct().collect()}
    if 1.0 not in outcomes:
        return features.select("user_key", F.lit(0.0).alias("predicted_revenue"))
    assembler = VectorAssembler(inputCols=list(VALUE_FEATURES), outputCol="features")
    amount = Pipeline(stages=[assembler, LinearRegression(
        labelCol="log_spent", predictionCol="log_amount", regParam=0.01)]).fit(
        training.filter("spent > 0").withColumn("log_spent", F.log1p("spent")))
    scored = amount.transform(features)
    if len(outcomes) == 2:
        chance = LogisticRegression(labelCol="bought", regParam=0.01, predictionCol="buys").fit(
            assembler.transform(training))
        scored = chance.transform(scored).withColumn("chance", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("chance", F.lit(1.0))
    expected = F.col("chance") * F.greatest(F.expm1("log_amount"), F.lit(0.0))
    return scored.select("user_key", expected.alias("predicted_revenue"))
