"""WARC archives, nearest neighbours, shards, decontamination and the pipeline."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from cartograph.llm import decontamination, nearest_neighbours, sharding, warc
from tests.llm.corpora import documents, sentence, texts

PAGE_SCHEMA = "page_id long, url string, html string, digest string, payload int"


def _pages(spark):
    # Made-up pages; one address tries to smuggle a header field into its record.
    body = "<p>é</p>" * 20
    rows = [(5, "http://a/b c\r\nX: y", body), (2, None, body), (9, "http://c", None), (1, "http://d", "tiny"),
            (3, "http://e", "tiny"), (None, "http://f", body), (7, "http://g", "WARC/1.1\r\n\r\n" * 30)]
    return spark.createDataFrame([(*row, "x", 1) for row in rows], PAGE_SCHEMA)


def test_archives_give_back_all_pages(spark, scratch):
    pages = {r.page_id: (r.html or "").encode() for r in _pages(spark).where("page_id is not null").collect()}
    warc.write_archive(_pages(spark), f"{scratch}/archive")
    rows = {r.id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in rows.items()} == {
        i: (len(b), hashlib.sha256(b).hexdigest()) for i, b in pages.items()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {5: 2}
    assert all(bytes(r.payload) == pages[i] for i, r in rows.items() if r.payload is not None)
    some = warc.read_records(spark, f"{scratch}/archive", spark.createDataFrame([(7,), (5,), (99,)], "id long"))
    assert sorted(r.id for r in some.collect()) == [5, 7]


def test_bundles_are_plain_zstandard_files(spark, scratch):
    warc.write_archive(_pages(spark), f"{scratch}/archive")
    warc.export_bundles(spark, f"{scratch}/archive", f"file://{scratch}/files")
    found = b""
    for file in Path(scratch, "files").iterdir():
        with zstandard.ZstdDecompressor().stream_reader(file.read_bytes(), read_across_frames=True) as reader:
            found += reader.read()
    assert found.count(b"WARC-Record-ID") == 6 and b"\r\nX: y" not in found


def test_frames_open_on_their_own():
    writer = warc.BundleWriter(frame_bytes=100)
    records = [bytes([65 + k]) * 70 for k in range(5)]
    for k, record in enumerate(records):
        writer.add(k, record)
    bundle = writer.finish()
    assert len(warc.seek_table(bundle)) == 3
    for place, record in zip(writer.records, records, strict=True):
        frame = warc.read_frame(bundle, place["frame"])
        assert frame[place["start"]:place["start"] + place["length"]] == record


def _exact(rows: dict[int, list[float]], query: int, count: int) -> list[tuple[int, float]]:
    scores = [(i, float(np.dot(v, rows[query]))) for i, v in rows.items() if i != query]
    return sorted(scores, key=lambda r: (-r[1], r[0]))[:count]


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(4)
    rows = {i: rng.normal(size=5).tolist() for i in range(60)}
    rows |= {i: [1.0, 0.0, 0.0, 0.0, 0.0] for i in range(60, 100)}
    odd = [(200, None), (201, [0.0] * 5), (202, [1.0, None, 0.0, 0.0, 0.0]), (203, [float("nan")] * 5),
           (204, [float("inf"), 0.0, 0.0, 0.0, 0.0]), (205, [1.0]), (None, [1.0] * 5), (206, [])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == {0, 20, 40, 60, 80}
    for query, nearest in got.items():
        wanted = _exact(rows, query, 20)
        assert [i for i, _ in nearest] == [i for i, _ in wanted]
        assert np.allclose([s for _, s in nearest], [s for _, s in wanted], atol=1e-12)
    assert nearest_neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_each_query_meets_each_vector_once_and_is_sent_once_per_part(spark):
    vectors = spark.range(600).selectExpr("id AS vid", "array(1.0D, id) AS vector")
    dealt = nearest_neighbours.deal_pairwise(vectors, vectors.where("vid % 20 = 0"), 4, 2).collect()
    assert len(dealt) == 600 * 2 + 30 * 4
    groups: dict[tuple, tuple] = {}
    for r in dealt:
        groups.setdefault((r.part, r.block), ([], []))[r.is_query].append(r.vid)
    met = Counter((q, v) for rows, asked in groups.values() for q in asked for v in rows)
    assert len(met) == 30 * 600 and set(met.values()) == {1}


def test_answers_of_several_parts_are_merged(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "PART_VECTORS", 100)
    monkeypatch.setattr(nearest_neighbours, "BLOCK_QUERIES", 20)
    rows = dict(enumerate(np.random.default_rng(5).normal(size=(900, 6)).tolist()))
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 7).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i, _ in _exact(rows, q, 7)] for q in range(0, 900, 20)}


def test_recall_of_embeddings(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    found = Counter()
    for r in nearest_neighbours.embedding_neighbours(spark, tables).collect():
        found[r.query_id, r.vec_id] += 1
    queries = [i for i in rows if i % 20 == 0]
    hits = sum((i, j) in found for i in queries for j, _ in _exact(rows, i, 20))
    assert hits >= 0.95 * 20 * len(queries) and max(found.values()) == 1


@pytest.mark.parametrize("lengths", ["one very long", "mixed"])
def test_recall_of_vectors_of_different_lengths(spark, data_dir, lengths):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").toPandas()
    ids, rows = table["vec_id"].to_numpy(), np.array(table["embedding"].tolist(), float)
    if lengths == "mixed":
        rows *= np.exp(np.random.default_rng(6).normal(size=(len(rows), 1)) / 2)
    else:
        rows[7] *= 100
    vectors = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, rows, strict=True)],
                                    "vec_id long, embedding array<double>")
    asked = np.flatnonzero(ids % 40 == 0)
    found = nearest_neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 40 = 0")).collect()
    pairs = {(r.query_id, r.vec_id) for r in found}
    scores = rows[asked] @ rows.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = sum((ids[q], ids[k]) in pairs for q, near in zip(asked, best, strict=True) for k in near)
    assert hits >= 0.95 * best.size


def test_pseudo_rotations_keep_lengths():
    rows = np.random.default_rng(1).normal(size=(7, 32))
    assert np.allclose(np.linalg.norm(nearest_neighbours.hadamard(rows), axis=1), np.linalg.norm(rows, axis=1))
    assert np.allclose(nearest_neighbours.hadamard(nearest_neighbours.hadamard(rows)), rows)


@pytest.mark.parametrize("shards", [1, 4, 7])
def test_shards_are_even_and_keep_copies_together(spark, shards):
    rows = [f"text {k // 3}" if k < 60 else f"alone {k}" for k in range(101)] + [None, None, ""]
    dealt = sharding.shard_documents(documents(spark, rows), shards).collect()
    assert len(dealt) == len(rows)
    slots: dict[int, list] = {}
    for r in dealt:
        text = (rows[(r.doc_id - 3) // 7] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = {k: {r.shard for r in dealt if (r.doc_id - 3) // 21 == k} for k in range(20)}
    assert sum(len(home) > 1 for home in homes.values()) <= 2


def test_a_group_larger_than_a_shard_fills_shards(spark):
    dealt = sharding.shard_documents(documents(spark, ["same"] * 50 + [f"t{k}" for k in range(50)]), 5).collect()
    assert Counter(r.shard for r in dealt) == dict.fromkeys(range(5), 20)
    assert sharding.shard_documents(documents(spark, []), 5).count() == 0


@pytest.mark.parametrize("large", [0, 400])
def test_copies_stay_together_without_documents_that_stand_alone(spark, large):
    rows = ["same"] * large + [f"text {k // 2}" for k in range(1_200 - large)]
    homes: dict[str, set] = {}
    loads = Counter()
    for r in sharding.shard_documents(documents(spark, rows), 12).collect():
        homes.setdefault(rows[(r.doc_id - 3) // 7], set()).add(r.shard)
        loads[r.shard] += 1
    assert loads == dict.fromkeys(range(12), 100)
    assert len(homes.pop("same", range(4))) == 4
    assert sum(len(home) > 1 for home in homes.values()) < 12


def _benchmark(spark):
    import random

    rng = random.Random(8)
    items = [(k, f"{sentence(rng, 14, 5_000)}. Answer {sentence(rng, 4, 5_000)}.") for k in range(30)]
    return items, spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")


def test_reworded_items_are_found(spark):
    import random

    items, benchmark = _benchmark(spark)
    rng = random.Random(9)
    reworded = items[3][1].split()
    reworded[2], reworded[7] = "other", "words"
    rows = [*texts(), f"{sentence(rng, 40)} {items[1][1]} {sentence(rng, 40)}",
            f"{sentence(rng, 25)}\n{' '.join(reworded).upper()} {sentence(rng, 9)}",
            f"{sentence(rng, 30)} {' '.join(items[5][1].split()[:8])} {sentence(rng, 30)}"]
    found = decontamination.contaminated(documents(spark, rows), benchmark).collect()
    first = 7 * len(texts()) + 3
    assert {(r.doc_id, r.item_id) for r in found} == {(first, 1), (first + 7, 3)}
    exact = next(r for r in found if r.item_id == 1)
    assert (exact.in_order, exact.first_word, exact.last_word) == (1.0, 40, 59)


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 8)
    items, benchmark = _benchmark(spark)
    found = decontamination.contaminated(documents(spark, [text for _, text in items]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7 * k + 3, k) for k, _ in items}
    assert decontamination.contaminated(documents(spark, []), benchmark).count() == 0
    assert decontamination.contaminated(documents(spark), benchmark.where("false")).count() == 0


def test_items_of_shared_words_are_found(spark):
    import random

    rng = random.Random(10)
    items = [f"{sentence(rng, 16, 5_000)}. {sentence(rng, 4, 5_000)}." for _ in range(100)]
    items += [items[0]] * 5  # one text under several ids
    shared = " ".join(f"s{k}" for k in range(20))
    items = [f"{text} s{k % 20} s{k * 7 % 20}" if 0 < k < 100 else text for k, text in enumerate(items)] + [shared]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [*texts(), *[f"{sentence(rng, 40, 5_000)} {text} {sentence(rng, 40, 5_000)}" for text in (items[0], shared)]]
    found = decontamination.contaminated(documents(spark, rows), benchmark).collect()
    first = 7 * len(texts()) + 3
    assert {(r.doc_id, r.item_id) for r in found} == {
        *[(first, k) for k in (0, 100, 101, 102, 103, 104)], (first + 7, 105)}


def test_long_items_are_found(spark):
    import random

    rng = random.Random(11)
    items = [f"{sentence(rng, 1_500, 90_000)}. Answer {sentence(rng, 5, 90_000)}." for _ in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [f"{sentence(rng, 70, 90_000)} {items[4]} {sentence(rng, 50, 90_000)}", " ".join(items[5].split()[:600])]
    found = decontamination.contaminated(documents(spark, rows), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.in_order, r.first_word, r.last_word) for r in found] == [(3, 4, 1.0, 70, 1_576)]


def test_common_subsequences():
    item, text = np.array([1, 2, 3, 4, 2]), np.array([9, 1, 3, 9, 2, 4, 2, 7])
    assert decontamination.in_order(item, text) == (4, 7)


def test_the_pipeline_keeps_clean_documents(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
    out = corpus_pipeline.run(spark, tables)
    assert out.select("doc_id").distinct().count() == out.count() > 0.8 * docs.count()
    assert out.where((F.size("ids") == 0) & (F.length("text") > 0)).count() == 0
