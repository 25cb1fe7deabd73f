"""From raw documents to token ids, in five stages over the whole corpus.

Each stage takes (spark, docs, tables_dir), is written as a Parquet table in
the session's shared folder and read again by the next one.  All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm import (
    decontamination,
    language_id,
    near_duplicates,
    repeated_passages,
    sentencepiece_codec,
)
from cartograph.session import shared_dir
from cartograph.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``; those without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text or letters and give the others their detected language.

    The languages are learned from the documents that name theirs.  Without
    any such document, all languages stay as they are.
    """
    trees = language_id.train(docs)
    if not trees.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    # Whole rows take the place of ids, so nothing has to be joined again.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language_id.identify(rows, trees, "row").where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(*[F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near-duplicates.

    Documents without an id stay.
    """
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document has.

    ``n_chars`` follows the text.  Documents of which no word is left go, and
    so do rows without an id, which have no place in the order.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = repeated_passages.remove_repeated_passages(docs, keep=others)
    return (cut.where("n_words = 0 or n_removed < n_words")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return _without(docs, decontamination.contaminated(docs, read_table(spark, tables_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document (``doc_id``, ``ids``) and the text they decode to (``text``)."""
    return sentencepiece_codec.round_trip(docs, sentencepiece_codec.read_model())


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", new_passages),
    ("decontamination", free_of_benchmarks),
    ("sentencepiece", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
