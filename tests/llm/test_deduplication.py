"""Near-duplicates, repeated passages and repeated strings against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartograph.llm import near_duplicates, repeated_passages, repeated_strings
from cartograph.llm.components import connected_components
from tests.llm.corpora import documents, texts, words


def _shingles(text: str | None, size: int) -> frozenset:
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(found) < size:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[k:k + size]) for k in range(len(found) - size + 1))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    docs = documents(spark)
    sets = {r.doc_id: _shingles(r.text, size) for r in docs.collect()}
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = near_duplicates.near_duplicates(docs, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), c, c == i) for i, c in component.items()}
    assert len(set(component.values())) < len(component)


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 4)
    base = [f"w{k}" for k in range(60)]
    rows = [" ".join([*base[:k], f"new{k}", *base[k + 1:]]) for k in range(0, 60, 3)]
    found = near_duplicates.near_duplicates(documents(spark, rows), size=3, percent=80).collect()
    assert {r.component_id for r in found} == {3}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(51)}, 80: 80, 90: 80}


def test_repeated_passages_equal_all_windows(spark):
    docs = documents(spark)
    rows = {r.doc_id: words(r.text) for r in docs.collect()}
    first: dict[tuple, int] = {}
    for i, text in sorted(rows.items()):
        for k in range(len(text) - 12):
            first.setdefault(tuple(text[k:k + 13]), i)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found.keys() == rows.keys()
    for i, text in rows.items():
        gone = {j for k in range(len(text) - 12) if first[tuple(text[k:k + 13])] < i for j in range(k, k + 13)}
        assert (found[i].n_words, found[i].n_removed) == (len(text), len(gone))
        assert words(found[i].text) == [w for k, w in enumerate(text) if k not in gone]
    assert sum(r.n_removed for r in found.values()) > 300


def test_text_without_repeats_stays_as_it_is(spark):
    rows = ["  padded   text \n", "é x\x1cy"]
    docs = documents(spark, rows)
    found = repeated_passages.remove_repeated_passages(docs, keep=("id", "runs")).orderBy("doc_id").collect()
    assert [(r.text, r.id, r.runs) for r in found] == [(text, "x", None) for text in rows]


def test_few_copies_of_a_common_footer_are_compared(spark):
    footer = "all rights reserved " * 3 + "".join(f"{k} " for k in range(150))
    docs = documents(spark, [f"page {k} {footer}" for k in range(600)]).select(
        F.col("doc_id").alias("id"), F.lit(0).alias("mark"), "text").coalesce(2)
    sent = repeated_strings.candidate_stretches(docs, 100).where("text is not null")
    tasks = sent.rdd.getNumPartitions()
    assert sent.groupBy("text").count().agg(F.max("count")).first()[0] <= 2 * tasks < 600
    removed = repeated_strings.remove_repeated_strings(docs, 100, "id").collect()
    assert len(removed) == 600 and all(r.n_removed >= len(footer) for r in removed)


def test_repeated_strings_equal_all_windows(spark):
    size = 60
    docs = documents(spark, [t for t in texts() if not t or len(t) < 10_000])
    rows = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    counts = Counter(text[k:k + size] for text in rows.values() for k in range(len(text) - size + 1))
    found = {r.doc_id: r for r in repeated_strings.remove_repeated_strings(docs, size).collect()}
    assert found.keys() == rows.keys()
    for i, text in rows.items():
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - size + 1):
            gone[k:k + size] |= counts[text[k:k + size]] > 1
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(text) if not gone[k])
        spans = int((gone[1:] > gone[:-1]).sum() + gone[0])
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(text), gone.sum(), spans)


def test_texts_under_one_id_are_cut_each_by_itself(spark):
    shared = " ".join(f"shared{k}" for k in range(40))
    long = " ".join(f"own{k}" for k in range(300))
    docs = spark.createDataFrame([(1, shared), (2, f"{long} {shared} end"), (2, "short"), (2, f"a {shared}"), (2, None)],
                                 "doc_id long, text string")
    cut = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in cut) == [
        (1, 40, 0), (2, 0, 0), (2, 1, 0), (2, 41, 40), (2, 341, 40)]
    cut = repeated_strings.remove_repeated_strings(docs, 100).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in cut) == [
        (0, 0, 0), (5, 0, 0), (len(shared), len(shared), 1), (len(shared) + 2, len(shared) + 1, 1),
        (len(long) + len(shared) + 5, len(shared) + 1, 1)]


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, repeated_passages.remove_repeated_passages,
    repeated_strings.remove_repeated_strings])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    assert operator(documents(spark, [None, ""])).count() == 2


def test_signatures_estimate_similarity():
    sets, offsets = near_duplicates.shingle_sets(pa.array(texts()), 3)
    keys = near_duplicates.band_keys(sets, offsets, 24)
    same = [i for i, t in enumerate(texts()) if t == "one"]
    assert (keys[same[0]] == keys[same[1]]).all()
    assert near_duplicates.band_count(85) < near_duplicates.band_count(80)
