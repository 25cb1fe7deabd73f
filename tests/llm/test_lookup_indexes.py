"""Spelling variants, exact duplicates and ranked search against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartograph.llm import exact_duplicates, lexical_search, spelling_variants
from tests.llm.corpora import documents, texts

A_TO_Z = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _near(word: str, others: set[str], letters: str) -> set[str]:
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    found |= {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (found & others) - {word}


def _variants(counts: dict[str, int], times: int) -> set[tuple]:
    letters, form, near = "".join(sorted(set("".join(counts)))), {}, {}
    for word, n in counts.items():
        near[word] = _near(word, set(counts), letters)
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= times * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def test_spelling_variants_equal_all_edits(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(120):  # few letters, so that words have repeated letters and many neighbours
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(3, 8)))
        counts[word] = rng.choice([1, 2, 3, 9, 30, 100])
    counts |= {"a" * 300: 50, "a" * 299: 2, "solitary": 3}
    rows = [([word] * n,) for word, n in counts.items()] + [(None,), ([None, ""],), ([],)]
    words = spark.createDataFrame(rows, "words array<string>").withColumn("n", F.lit(1))
    found = spelling_variants.spelling_variants(words, min_length=3, min_count=2, times=3)
    kept = {w: n for w, n in counts.items() if n >= 2}
    assert {tuple(r) for r in found.collect()} == _variants(kept, 3)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb"]
    rows = [([w] * 2**k,) for k, w in enumerate(chain)]
    found = spelling_variants.spelling_variants(
        spark.createDataFrame(rows, "words array<string>"), min_count=1, times=2).collect()
    assert {r.word: r.root for r in found} == dict.fromkeys(chain, "abbbbb")
    with pytest.raises(ValueError, match="times"):
        spelling_variants.spelling_variants(spark.createDataFrame(rows, "words array<string>"), times=1)


def test_words_are_runs_of_latin_letters(spark):
    docs = documents(spark, ["Éa CAFÉ-au_lait ñ2x", None, "日本 😀"])
    found = [r[0] for r in docs.orderBy("doc_id").select(spelling_variants.words_of(F.col("text"))).collect()]
    assert found == [["Éa", "cafÉ", "au", "lait", "ñ", "x"], [], []]


def test_trie_nodes_agree_across_partitions():
    rng = random.Random(8)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(150)})
    parts = [words[:40], [], words[40:41], words[41:90], words[90:]]
    ends, last = [], ""
    for part in parts:
        last = part[-1] if part else last
        ends.append(last)
    node = {}
    for number, part in enumerate(parts):
        path = spelling_variants.TriePath(number, ends)
        for word in part:
            for depth, found in enumerate(path.to(word)):
                assert node.setdefault(word[:depth], found) == found
    assert len(set(node.values())) == len(node)


def _groups(rows: list) -> set[tuple]:
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {(i, min(group)[1], len(group), i == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, group in groups.items() for _, i in group}


@pytest.mark.parametrize("chain", [1_000, 3])
def test_exact_duplicates_equal_grouping_by_text(spark, monkeypatch, chain):
    monkeypatch.setattr(exact_duplicates, "CHAIN_TEXTS", chain)
    monkeypatch.setattr(exact_duplicates, "BUCKET_BYTES", 2_000)
    rows = [*texts(), *(["same text\n"] * 40), "  same\ttext", "sametext"]
    docs = documents(spark, rows).repartition(20)
    found = exact_duplicates.exact_duplicates(docs)
    assert {tuple(r) for r in found.collect()} == _groups([(r.doc_id, r.text) for r in docs.collect()])


def test_one_row_of_a_group_stays_where_ids_repeat(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "ab"), (5, "a b"), (None, "a b"), (None, "c")],
                                 "doc_id long, text string")
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == {
        (None, None, 1): 1, (None, 5, 4): 1, (5, 5, 4): 3}
    assert sum(r.kept for r in found) == 2
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_directory_doubles_until_buckets_fit():
    sizes = np.array([9, 1, 1, 1, 1, 1, 1, 1])
    assert exact_duplicates.bucket_depths(sizes, 4).tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert exact_duplicates.bucket_depths(sizes, 16).tolist() == [0] * 8


def test_texts_of_equal_digest_are_told_apart(spark):
    names = ("chars", "place", "row")
    entries = [(k, 7, text.encode(), 1, dict(zip(names, (len(text), -k, -k), strict=True)))
               for k, text in enumerate(["ab", "cd", "ab", "ef", "cd"])]
    schema = f"row long, key long, text binary, copies long, best {exact_duplicates._BEST}"
    folder = spark.sparkContext.getCheckpointDir() + "/collisions"
    found = exact_duplicates.equal_texts(spark.createDataFrame(entries, schema), folder).collect()
    assert {r.row: (r.copies, -r.best.row) for r in found} == {0: (2, 0), 2: (2, 0), 1: (2, 1), 4: (2, 1), 3: (1, 3)}


def _terms(text: str | None) -> Counter:
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(re.findall(pattern, (text or "").translate(A_TO_Z)))


def _ranked(docs: list, queries: list, count: int) -> list[tuple]:
    terms = {i: found for i, text in docs if (found := _terms(text))}
    length = {i: sum(found.values()) for i, found in terms.items()}
    df = Counter(t for found in terms.values() for t in found)
    n, out = len(terms), []
    for query, text in queries:
        scores = []
        for i, found in terms.items():
            m = 75 + 25 * length[i] * n // sum(length.values())
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (
                10**9 * found[t] // (1000 * found[t] + 12 * m)) for t, times in _terms(text).items() if t in found), i))
        out += [(query, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:count]) if s < 0]
    return sorted(out)


@pytest.mark.parametrize(("count", "limit"), [(20, 500_000), (3, 5)])
def test_search_equals_scoring_every_document(spark, monkeypatch, count, limit):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS_PER_PASS", limit)
    monkeypatch.setattr(lexical_search, "_FIRST_STEP", 1)
    docs = documents(spark, [*texts(), *(["w1 w2 common"] * 9), *(f"common W{k}" for k in range(40))])
    queries = [(1, "common w1 w1 ñ é"), (2, None), (3, "nowhere"), (4, texts()[-3]), (5, "w3 w4 w5 日本"), (6, "ab")]
    found = lexical_search.search(docs.repartition(3), spark.createDataFrame(queries, "item_id long, text string"), count)
    assert sorted(tuple(r) for r in found.collect()) == _ranked(
        [(r.doc_id, r.text) for r in docs.collect()], queries, count)


def test_search_reads_only_the_top_of_long_lists():
    some = np.arange(5_000)
    rows = pa.table({"term": pa.array([None, 1, 2], pa.int64()), "ids": [some, None, None],
                     "sizes": [np.full(5_000, 10), None, None], "at": [None, some.astype(np.int32), some.astype(np.int32)],
                     "tf": [None, *[(some[::-1] + 1).astype(np.int32)] * 2]})
    block = lexical_search.Block(rows, 5_000, 50_000)
    scored = []
    merged = block._merged
    block._merged = lambda docs, *rest: scored.extend(docs) or merged(docs, *rest)
    best = block.search(np.array([1, 2, 3]), np.array([7, 7, 7]), [], 4)
    assert [i for _, i in best] == [0, 1, 2, 3] and len(scored) < 100
    assert not block.met.any() and not any(block.seen)


def test_search_of_nothing(spark):
    docs, queries = documents(spark, []), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, queries).count() == 0
    assert lexical_search.search(documents(spark, ["a"]), queries.limit(0)).count() == 0
