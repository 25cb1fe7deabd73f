"""Results over stored tables: output columns and digests against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece

from cartograph.llm import (
    decontamination,
    exact_duplicates,
    lexical_search,
    near_duplicates,
    repeated_passages,
    repeated_strings,
    sentencepiece_codec,
    sharding,
    warc,
)
from tests.llm.corpora import documents, sentence, texts, words

ITEM = "which river runs past the old mill town near seven stone bridges. The green Alder."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """A folder with made-up tables of documents, pages and benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(4)
    rows = [*texts(), f"{sentence(rng, 30)} {ITEM} {sentence(rng, 30)}"]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    body = "<p>é</p>" * 20
    spark.createDataFrame([(5, "http://a", body), (2, "http://b", body), (9, "http://c", None), (1, None, "tiny"),
                           (3, "http://e", "tiny"), (7, "http://f", body + "x")],
                          "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([(1, ITEM), (2, "nothing of this kind stands anywhere else"), (3, None)],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def stored(spark, tables) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def _digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _rows(df, *columns: str) -> set[tuple]:
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_near_duplicates_share_most_three_word_shingles(spark, tables, stored):
    sets = {}
    for i, text in stored.items():
        found = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[i] = {tuple(found[k:k + 3]) for k in range(max(1, len(found) - 2))} if found else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert _rows(near_duplicates.document_near_duplicates(spark, tables),
                 "doc_id", "n_shingles", "component_id", "kept") == {
        (i, len(sets[i]), g, g == i) for i, g in group.items()}


def test_pages_are_read_back(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    assert _rows(warc.archived_pages(spark, tables),
                 "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == {
        (i, len(b), _digest(b), "revisit" if i == 5 else "response", 2 if i == 5 else None) for i, b in pages.items()}


def test_token_digests_are_those_of_the_library(spark, tables, stored):
    library = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_codec.read_model())
    expected = set()
    for i, text in stored.items():
        ids = library.encode(text)
        expected.add((i, len(ids), _digest(",".join(map(str, ids))), _digest(library.decode(ids) if ids else "")))
    assert _rows(sentencepiece_codec.token_digests(spark, tables),
                 "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_strings_of_400_bytes_stand_once(spark, tables, stored):
    raw = {i: text.encode() for i, text in stored.items()}
    counts = Counter(hash(b[k:k + 400]) for b in raw.values() for k in range(len(b) - 399))
    expected = set()
    for i, b in raw.items():
        gone, upto = bytearray(len(b)), 0
        for k in range(len(b) - 399):
            if counts[hash(b[k:k + 400])] > 1:
                gone[max(k, upto):k + 400] = b"\x01" * (k + 400 - max(k, upto))
                upto = k + 400
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        expected.add((i, len(b), sum(gone), len(re.findall(b"\x01+", bytes(gone))), _digest(kept)))
    assert any(row[2] for row in expected)
    assert _rows(repeated_strings.documents_without_repeated_strings(spark, tables),
                 "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_windows_of_13_words_stay_in_the_first_document(spark, tables, stored):
    split = {i: words(text) for i, text in sorted(stored.items())}
    first: dict[tuple, int] = {}
    for i, found in split.items():
        for k in range(len(found) - 12):
            first.setdefault(tuple(found[k:k + 13]), i)
    expected = set()
    for i, found in split.items():
        gone = {j for k in range(len(found) - 12) if first[tuple(found[k:k + 13])] < i for j in range(k, k + 13)}
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        expected.add((i, len(found), len(gone), _digest(kept)))
    assert any(row[2] for row in expected)
    assert _rows(repeated_passages.documents_without_repeats(spark, tables),
                 "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_only_the_document_with_an_item_is_contaminated(spark, tables, stored):
    assert _rows(decontamination.contaminated_documents(spark, tables), "doc_id", "item_id") == {(max(stored), 1)}


def test_each_document_has_a_place_in_a_shard(spark, tables, stored):
    found = sharding.document_shards(spark, tables).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {
        (i, len(text.encode()) + 16, zlib.crc32(text.encode())) for i, text in stored.items()}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert (r.law, r.grown_shard) == ("rows", None) and 0 <= r.shard < 40
    sizes = [len(slots[shard]) for shard in range(40)]
    assert sum(sizes) == len(stored) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_the_longest_of_equal_texts_stays(spark, tables, stored):
    groups = defaultdict(list)
    for i, text in stored.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    assert _rows(exact_duplicates.document_exact_duplicates(spark, tables),
                 "doc_id", "keep_id", "group_size", "kept", "text_sha256") == {
        (i, min(group)[1], len(group), i == min(group)[1], _digest(text))
        for text, group in groups.items() for _, i in group}


def test_the_document_with_an_item_ranks_first_for_it(spark, tables, stored):
    found = lexical_search.benchmark_matches(spark, tables).collect()
    assert {r.doc_id for r in found if (r.item_id, r.rank) == (1, 1)} == {max(stored)}
    assert all(r.score > 0 and r.rank <= 20 for r in found)
