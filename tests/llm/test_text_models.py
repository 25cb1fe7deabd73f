"""SentencePiece round trips, language identification and toxicity."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cartograph.llm import language_id, sentencepiece_codec, toxicity
from cartograph.llm.labels import held_out
from tests.llm.corpora import documents, texts


def test_ids_and_texts_equal_the_library(spark):
    rng = random.Random(2)
    rows = texts() + ["▁x ▁▁ y", "b▁", "a\x00b", "x  "] + [
        "".join(rng.choice(" ab▁ é\nthe") for _ in range(rng.randrange(9))) for _ in range(300)]
    model = sentencepiece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = documents(spark, rows)
    found = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).orderBy("doc_id").collect()
    assert sentencepiece_codec.round_trip(docs, model).orderBy("doc_id").collect() == found
    for text, row in zip(rows, found, strict=True):
        ids = library.encode(text or "")
        assert (row.ids, row.text) == (ids, library.decode(ids) if ids else "")


def test_code_lengths_are_those_of_a_probability(spark):
    rows = spark.createDataFrame([("en", "the cat and the hat"), ("de", "der hut und die katze")], "lang string, text string")
    trees = language_id.train(rows)
    context = int.from_bytes(b" the ", "big") << 8
    grams = np.array([1 << 48 | context | byte for byte in range(256)], np.uint64)
    assert np.allclose(np.exp2(-trees.cost(grams)).sum(axis=0), 1.0, atol=1e-6)


def test_languages_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    found = language_id.document_languages(spark, tables).where("held_out")
    named = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    share = found.join(named, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.98


def test_languages_of_odd_texts(spark):
    trained = spark.createDataFrame([("en", "the cat and the hat"), ("fr", "le chat et le chapeau"), (None, "x"),
                                     ("en", None)], "lang string, text string")
    trees = language_id.train(trained)
    found = language_id.identify(documents(spark, [None, "", "12 !?", "the hat", "le chapeau " * 60_000]), trees)
    rows = found.orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r.score <= 1 for r in rows)
    nothing = language_id.train(trained.where("false"))
    assert language_id.identify(documents(spark, ["word"]), nothing).first().lang_pred == "und"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_the_trie_finds_terms_within_one_edit():
    terms = ["rotten", "rot", "vermin", "verminous"]
    trie, rng = toxicity.FuzzyTrie(terms), random.Random(3)
    for _ in range(5_000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word[at:at + rng.randrange(2)] = rng.choice(["", "r", "e", "x"])
            word = word or ["r"]
        word = "".join(word)
        best = min(_edits(word, t) if len(t) >= 5 else 9 * (word != t) for t in terms)
        assert trie.distance(word) == (best if best <= 1 else -1), word


def test_quoted_terms_count_apart(spark):
    # Sentences made up for this test.
    docs = spark.createDataFrame([(1, 'she said "you rotten liar" to him'), (2, "you rotten liar"),
                                  (3, "you rottn liar"), (4, None)], "id long, text string")
    rows = {r.id: dict(zip(toxicity.FEATURES, r.features, strict=True))
            for r in toxicity.hit_features(docs, ["rotten"], ("id",)).collect()}
    assert rows[1]["quoted"] > 0 and rows[1]["exact"] == 0
    assert rows[2]["exact"] > 0 and rows[2]["quoted"] == 0
    assert rows[3]["misspelled"] > 0 and not any(rows[4].values())


def test_toxicity_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    found = toxicity.document_toxicity(spark, tables).where("held_out")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = found.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in rows}
    assert share[1] > 0.8 and share[0] < 0.02


@pytest.mark.parametrize("labels", [[], [0], [1]])
def test_toxicity_without_both_labels(spark, labels):
    rows = spark.createDataFrame([(label, "some text") for label in labels], "toxic int, text string")
    scored = toxicity.score(documents(spark, [None, "", "some text"]), toxicity.train(rows)).collect()
    assert [round(r.score) for r in scored] == [int(1 in labels)] * 3


def test_one_in_five_ids_is_held_out(spark):
    share = spark.range(5_000).select(F.avg(held_out("id").cast("int"))).first()[0]
    assert 0.17 < share < 0.23
