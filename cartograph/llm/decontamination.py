"""Finding benchmark items, also reworded ones, by latent semantic retrieval.

Passages of all documents are TF-IDF vectors over the words of the items.  A
randomised singular value decomposition, summed up over the cluster, gives
the latent space in which passages and items are compared by cosine.  Passages
that hold most of an item's weight are candidates as well, whatever words
surround it, and long items are compared in parts.  The candidates must then
hold most of the whole item's words in order, by their longest common
subsequence, and part of its answer, the last sentence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize
from cartograph.llm import textbuffers as tb
from cartograph.llm.grouping import map_groups
from cartograph.sources.tables import read_table

PASSAGE_WORDS = 32
ITEMS_AT_ONCE = 500
OVERSAMPLED = 32
COMMON_ITEMS = 3
COMMON_SHARE = 0.01
MIN_DISTINCT = 0.25
SHARPNESS = 3
MIN_COSINE = 0.4
MIN_HELD = 0.5
MIN_IN_ORDER = 0.6
MIN_ANSWER = 0.5

# Upper case and ASCII punctuation do not tell words apart.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, and each text's first word."""
    data, offsets = tb.flat(texts)
    data = _PLAIN[data]
    start, end, rows = tb.word_spans(data, offsets)
    return tb.word_hashes(data, start, end), rows


@dataclass(frozen=True)
class Items:
    """Benchmark items as word hashes; ``answers`` has where each last sentence begins.

    The vocabulary leaves out words of many different items, which do not tell
    them apart, but keeps all words of items that have few others.  ``parts``
    are the items cut to the length of two passages, ``first`` is the first part
    of each item.
    """

    ids: list[int]
    words: list[np.ndarray]
    answers: list[int]
    vocabulary: np.ndarray
    parts: list[np.ndarray]
    first: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        hashes, first = plain_words(pa.array([text for _, text in rows], pa.string()))
        tails = [re.split(r"(?<=[.!?])\s+(?=\S*\w)", text.strip())[-1] for _, text in rows]
        _, last = plain_words(pa.array(tails, pa.string()))
        words = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        kept = [k for k, w in enumerate(words) if len(w)]
        distinct = [np.unique(w) for w in {words[k].tobytes(): words[k] for k in kept}.values()]
        vocabulary, counts = np.unique(np.concatenate([hashes[:0], *distinct]), return_counts=True)
        often = (counts >= COMMON_ITEMS) & (counts > COMMON_SHARE * len(distinct))
        common = often.copy()
        for own in distinct:
            columns = np.searchsorted(vocabulary, own)
            if np.mean(~often[columns]) < MIN_DISTINCT:
                common[columns] = False
        cut = [np.array_split(words[k], -(-len(words[k]) // (2 * PASSAGE_WORDS))) for k in kept]
        return cls([rows[k][0] for k in kept], [words[k] for k in kept],
                   [len(words[k]) - int(last[k + 1] - last[k]) for k in kept], vocabulary[~common],
                   [part for parts in cut for part in parts], np.cumsum([0, *map(len, cut)])[:-1])

    def matrix(self, weights: np.ndarray) -> np.ndarray:
        """TF-IDF vectors, one row per part of an item."""
        out = np.zeros((len(self.parts), len(self.vocabulary)))
        for row, words in enumerate(self.parts):
            np.add.at(out[row], _columns(self.vocabulary, words)[1], 1.0)
        return out * weights


def _columns(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in the vocabulary, and their columns."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    column = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[column] == words)
    return known, column[known]


class Passages:
    """The passages of a slice of texts as a sparse matrix over the items' words."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray) -> None:
        self.hashes, self.rows = plain_words(texts)
        lengths = np.diff(self.rows)
        passages = -(-lengths // PASSAGE_WORDS)
        self.first = np.append(0, np.cumsum(passages))  # passage of each text
        known, self.column = _columns(vocabulary, self.hashes)
        text = np.searchsorted(self.rows, known, "right") - 1
        self.passage = self.first[text] + (known - self.rows[text]) // PASSAGE_WORDS


def shares(vectors: np.ndarray) -> np.ndarray:
    """The share of each word in the squared length of each vector."""
    squares = vectors ** 2
    return squares / np.maximum(squares.sum(axis=1, keepdims=True), 1e-300)


def reach(vectors: np.ndarray) -> np.ndarray:
    """For each word the largest share that it has in the squared length of an item."""
    return shares(vectors).max(axis=0, initial=0.0)


def _within_reach(passage: np.ndarray, column: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The entries of passages that can have the least cosine to any item.

    The squared cosine to an item is at most what the words that a passage and
    its neighbour share with the item make of its squared length.
    """
    if not len(passage):
        return np.zeros(0, bool)
    sums = np.bincount(passage, share[column], minlength=int(passage[-1]) + 2)
    pairs = sums[:-1] + sums[1:] >= MIN_COSINE ** 2
    return (pairs | np.append(False, pairs[:-1]))[passage]


def _project(passage: np.ndarray, column: np.ndarray, weighted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages with any known word, and the products of their vectors with a weighted basis."""
    if not len(passage):
        return passage, np.zeros((0, weighted.shape[1]), np.float32)
    start = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    return passage[start], np.add.reduceat(weighted[column], start)


def _sum_rows(table: pa.Table) -> pa.RecordBatch:
    total = sum(x.values.to_numpy().astype(np.float64) for x in table["values"])
    return pa.RecordBatch.from_arrays([table["row"][:1].combine_chunks(), pa.array([total])], ["row", "values"])


def passage_matrix(docs: DataFrame, items: Items) -> DataFrame:
    """The sparse matrix of all passages, a row per slice of texts: total, passages, columns."""
    vocabulary = items.vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            found = Passages(part["text"], vocabulary)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(found.first[-1])]), pa.array([found.passage.astype(np.int32)]),
                 pa.array([found.column.astype(np.int32)])], ["total", "passages", "columns"])

    return docs.mapInArrow(run, "total long, passages array<int>, columns array<int>")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield (batch["total"][row].as_py(), batch["passages"][row].values.to_numpy(),
                   batch["columns"][row].values.to_numpy())


def word_weights(matrix: DataFrame, size: int) -> np.ndarray:
    """A power of the inverse passage frequency of each word over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, np.int64)
        for total, passage, column in _entries(batches):
            pairs = np.unique(passage.astype(np.int64) * size + column)
            counts[:-1] += np.bincount(pairs % size, minlength=size)
            counts[-1] += total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    counted = matrix.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(size + 1)
    n[counted["word"]] = counted["n"]
    return np.log((2 + n[-1]) / (1 + n[:-1])) ** SHARPNESS


def latent_basis(matrix: DataFrame, weights: np.ndarray, share: np.ndarray, items: int) -> np.ndarray:
    """An orthonormal basis of the space of all passages that come near an item.

    One product of the passage matrix and its transpose with a random sketch.
    The sketch has a direction for each item and some more, so that no item
    found in the corpus is lost.
    """
    rank = min(len(weights), items + OVERSAMPLED)
    sketch = np.random.default_rng(3).standard_normal((len(weights), rank))
    sketch = (sketch * weights[:, None]).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(sketch.shape)
        for _, passage, column in _entries(batches):
            near = _within_reach(passage, column, share)
            passage, column = passage[near], column[near]
            used, product = _project(passage, column, sketch)
            order = np.argsort(column, kind="stable")
            if len(order):
                start = np.flatnonzero(np.append(True, np.diff(column[order]) != 0))
                rows = product[np.searchsorted(used, passage[order])]
                sums[column[order][start]] += np.add.reduceat(rows, start)
        seen = np.flatnonzero(sums.any(axis=1))
        for low in range(0, len(seen), 1_000):
            rows = seen[low:low + 1_000]
            values = pa.FixedSizeListArray.from_arrays(pa.array(sums[rows].astype(np.float32).ravel()), rank)
            yield pa.RecordBatch.from_arrays([pa.array(rows), values.cast(pa.list_(pa.float32()))],
                                             ["row", "values"])

    parts = matrix.mapInArrow(run, "row long, values array<float>")
    product = np.zeros(sketch.shape)
    for row, values in map_groups(parts, ["row"], _sum_rows, "row long, values array<double>").collect():
        product[row] = values  # one row per word of the items
    left, size, _ = np.linalg.svd(product * weights[:, None], full_matrices=False)
    return left[:, size > 1e-9 * max(size.max(initial=0), 1e-300)]


def in_order(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Length of the longest common subsequence, and where in ``words`` it is complete.

    Each bit of a number stands for a word of the item, so that a word of the
    text costs a few operations on whole numbers.
    """
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    mask = (1 << len(item)) - 1
    state, best, end = mask, 0, 0
    for k, word in enumerate(words.tolist()):
        same = state & places.get(word, 0)
        if same:
            state = ((state + same) | (state - same)) & mask
            common = len(item) - state.bit_count()
            if common > best:
                best, end = common, k + 1
    return best, end


def _matches(docs: DataFrame, items: Items, weights: np.ndarray, basis: np.ndarray) -> DataFrame:
    vectors = items.matrix(weights)
    latent, share = vectors @ basis, reach(vectors)
    latent = (latent / np.maximum(np.linalg.norm(latent, axis=1), 1e-12)[:, None]).astype(np.float32)
    weighted = (basis * weights[:, None]).astype(np.float32)
    held_by_word = np.ascontiguousarray(shares(vectors).T, np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            found = Passages(part["text"], items.vocabulary)
            near = _within_reach(found.passage, found.column, share)
            passage, vectors = _project(found.passage[near], found.column[near], weighted)
            words = np.unique(found.passage[near] * len(weights) + found.column[near])
            held = _project(words // len(weights), words % len(weights), held_by_word)[1]
            text = np.searchsorted(found.first, passage, "right") - 1
            # An item may lie across two passages, so each is joined with the next.
            beside = np.flatnonzero((np.diff(passage) == 1) & (np.diff(text) == 0))
            vectors[beside] += vectors[beside + 1]
            held[beside] += held[beside + 1]
            lengths = np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)
            cosine = vectors @ latent.T
            cosine /= lengths[:, None]
            chosen = (cosine >= MIN_COSINE) | (held >= MIN_HELD)
            cosine = np.maximum.reduceat(cosine, items.first, axis=1)
            chosen = np.logical_or.reduceat(chosen, items.first, axis=1)
            best: dict[tuple[int, int], tuple] = {}
            for at, item in zip(*np.nonzero(chosen), strict=True):
                words, row = items.words[item], text[at]
                low = found.rows[row] + (passage[at] - found.first[row]) * PASSAGE_WORDS
                low, high = max(found.rows[row], low - len(words)), min(
                    found.rows[row + 1], low + 2 * PASSAGE_WORDS + len(words))
                common, end = in_order(words, found.hashes[low:high])
                if common < MIN_IN_ORDER * len(words):
                    continue
                back, start = in_order(words[::-1], found.hashes[low:low + end][::-1])
                answer = words[items.answers[item]:]
                near = found.hashes[low + end - start:min(high, low + end + len(answer))]
                answered = in_order(answer, near)[0] / len(answer) if len(answer) else 1.0
                ratio = common / len(words)
                # The words in order must lie about as close together as in the item.
                if answered >= MIN_ANSWER and start <= 2 * len(words) + 2:
                    first = int(low + end - start - found.rows[row])
                    value = (ratio, float(cosine[at, item]), float(answered), first, first + int(start))
                    best[row, item] = max(value, best.get((row, item), value))
            if best:
                keys, values = zip(*sorted(best.items()), strict=True)
                ratio, cos, answered, first, last = map(pa.array, zip(*values, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array([int(k[0]) for k in keys])),
                     pa.array([items.ids[k[1]] for k in keys], pa.int64()), cos, ratio, answered, first, last],
                    ["id", "item_id", "cosine", "in_order", "answered", "first_word", "last_word"])

    return docs.mapInArrow(run, "id long, item_id long, cosine double, in_order double, "
                                "answered double, first_word long, last_word long")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that hold a benchmark item, with the best place for each item.

    Returns ``id_col``, ``item_id``, ``cosine``, ``in_order`` (share of the
    item's words found in order), ``answered`` (the same for its last
    sentence) and the range of words.  Null and empty texts and items match
    nothing; rows without an id are left out.  A benchmark of more than 500
    items, or of fewer long ones, is searched in several steps.
    """
    tb.small_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    source = source.where("id is not null and text is not null")
    rows = benchmark.select(F.col(item_id_col).cast("long").alias("id"),
                            F.col(item_text_col).cast("string").alias("text"))
    rows = rows.where("id is not null and text is not null").distinct()
    words = F.size(F.split("text", r"[\s\p{Punct}]+"))
    size = rows.agg(F.sum(F.ceil(words / (2 * PASSAGE_WORDS)))).first()[0] or 0
    parts = max(1, math.ceil(size / ITEMS_AT_ONCE))
    found = None
    for part in range(parts):
        chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id", "text").collect()
        items = Items.of([tuple(r) for r in chosen])
        if len(items.vocabulary):
            matrix = materialize(passage_matrix(source, items))
            weights = word_weights(matrix, len(items.vocabulary))
            share = reach(items.matrix(weights))
            basis = latent_basis(matrix, weights, share, len(items.parts))
            matches = _matches(source, items, weights, basis)
            found = matches if found is None else found.union(matches)
    if found is None:
        found = source.select("id", F.col("id").alias("item_id"), *[F.lit(0.0).alias(c) for c in (
            "cosine", "in_order", "answered")], *[F.lit(0).cast("long").alias(c) for c in (
                "first_word", "last_word")]).where("false")
    return found.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
