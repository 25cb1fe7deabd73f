"""Likely categories for products that lack one, and physical, digital and gift products."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize
from cartograph.operators.staging import UNKNOWN_CATEGORY
from cartograph.operators.star import has_product_code

FOLDS = 5
TITLE_FEATURES = 1 << 14


def title_terms(products: DataFrame) -> DataFrame:
    """Add ``terms``: the words of the title and its pairs of neighbouring words."""
    words = F.filter(F.split(F.lower("title"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return (products.withColumn("words", words)
            .withColumn("terms", F.array_distinct(F.concat("words", pairs))).drop("words"))


def suggest_categories(products: DataFrame, folds: int = FOLDS, features: int = TITLE_FEATURES) -> DataFrame:
    """``product_key`` and ``suggested_category`` of each titled product that is no gift card.

    A naive Bayes classifier learns categories from the titles of products that have
    one.  Products are dealt into ``folds`` by key, and each fold gets the suggestions of a
    model that was fitted on the other folds, so no product's own category takes
    part in its suggestion.  A fold is left out when no other has a category.
    """
    titled = materialize(title_terms(products.filter(F.col("title").isNotNull() & ~F.col("is_gift_card"))).select(
        "product_key", "terms", "category", F.pmod(F.xxhash64("product_key"), F.lit(folds)).alias("fold")))
    known = titled.filter(F.col("category") != UNKNOWN_CATEGORY)
    suggested = []
    for fold in range(folds):
        others = known.filter(F.col("fold") != fold)
        if others.isEmpty():
            continue
        model = Pipeline(stages=[
            StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True),
            NaiveBayes(smoothing=0.1)]).fit(others)
        indexer: StringIndexerModel = model.stages[0]
        names = IndexToString(inputCol="prediction", outputCol="suggested_category", labels=indexer.labels)
        scored = model.transform(titled.filter(F.col("fold") == fold))
        suggested.append(names.transform(scored).select("product_key", "suggested_category"))
    empty = titled.select("product_key", F.lit(None).cast("string").alias("suggested_category")).limit(0)
    return reduce(DataFrame.unionByName, suggested, empty)


def map_product_categories(products: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per product with a code: its category, type, suggestion and mapped category.

    A product is digital if most of its purchase lines have no shipping state.
    """
    coded = products.filter(has_product_code())
    digital = enriched.groupBy("product_key").agg(
        (2 * F.count_if("is_digital") > F.count("*")).alias("mostly_digital"))
    suggested = suggest_categories(coded)
    mapped = (F.when(F.col("category") != UNKNOWN_CATEGORY, F.col("category"))
              .when(F.col("is_gift_card"), "GIFT_CARD")
              .otherwise(F.coalesce("suggested_category", F.lit(UNKNOWN_CATEGORY))))
    return (coded.join(digital, "product_key", "left").join(suggested, "product_key", "left").select(
        "product_key", "category",
        F.when(F.col("is_gift_card"), "gift_card").when(F.col("mostly_digital"), "digital")
        .otherwise("physical").alias("product_type"),
        "suggested_category", mapped.alias("mapped_category")))
