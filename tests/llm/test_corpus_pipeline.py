"""The language stage of the corpus pipeline on rows whose ids repeat or are missing."""

from __future__ import annotations

import corpus_pipeline


def test_each_row_gets_the_language_of_its_own_text(spark):
    english, french = "the hat and the cat with the other thing", "le chapeau et la chatte avec une autre chose"
    rows = [(1, english, "en", "a b"), (2, french, "fr", None), (3, french, None, None), (3, english, None, None),
            (3, "123", None, None), (None, french, None, None), (None, english, None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `odd name` string")
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.lang, r.text == english) for r in found.collect()) == [
        (0, "en", True), (0, "fr", False), (1, "en", True), (2, "fr", False), (3, "en", True), (3, "fr", False)]
