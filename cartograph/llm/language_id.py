"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to ``order`` bytes is counted
on a bounded sample of labelled texts and then frozen.  A byte costs the
negative logarithm of its probability after the longest context that has seen
it; each shorter context costs its escape probability, shared out among the
bytes that the longer context has not seen, so that probabilities add up to
one.  A text belongs to the language that gives it the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cartograph.llm import textbuffers as tb
from cartograph.llm.labels import bounded_sample, held_out
from cartograph.sources.tables import read_table

UNDETERMINED = "und"
ORDER = 5
SAMPLE_PER_LANGUAGE = 800
MAX_NODES = 40_000
_CACHE_BITS = 20


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes up to each byte, packed below a leading 1."""
    out = np.zeros(len(data), np.uint64)
    for k in range(length):
        out[k:] |= data[:len(data) - k].astype(np.uint64) << np.uint64(8 * k)
    return out | np.uint64(1 << 8 * length)


def _padded(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with ``order`` blanks before each text; starts and ends of the texts."""
    texts = pc.binary_join_element_wise(" " * order, pc.fill_null(texts, ""), "")
    data, offsets = tb.flat(texts)
    return tb.lower_ascii(data), offsets[:-1] + order, offsets[1:]


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics: code lengths in bits per context and next byte.

    ``costs[i, l]`` is the cost of the last byte of ``grams[i]`` after the
    bytes before it in language ``l`` (NaN where that context has not seen
    it), ``escapes[i, l]`` the cost of leaving context ``contexts[i]``.
    """

    languages: tuple[str, ...]
    order: int
    grams: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each full-length gram, by language."""
        total = np.zeros((len(grams), len(self.languages)))
        todo = np.ones_like(total, bool)
        for k in range(self.order, -1, -1):
            marker = np.uint64(1 << 8 * (k + 1))
            gram = grams & (marker - np.uint64(1)) | marker
            found = _lookup(self.grams, self.costs, gram, np.nan)
            hit = todo & ~np.isnan(found)
            total[hit] += found[hit]
            todo &= ~hit
            total += np.where(todo, _lookup(self.contexts, self.escapes, gram >> np.uint64(8), 0.0), 0.0)
        return total + 8.0 * todo  # never seen at all: one byte in 256


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], default)


def count_grams(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts of byte runs of 1 to ``order + 1`` bytes per label: label, gram, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text", 1 << 19):
            labels = part["label"].dictionary_encode()
            for code, label in enumerate(labels.dictionary.to_pylist()):
                data, starts, ends = _padded(part["text"].filter(pc.equal(labels.indices, code)), order)
                if not len(data):
                    continue
                real = tb.ragged(ends - starts, starts)
                for k in range(order + 1):
                    grams, n = np.unique(_grams(data, k + 1)[real], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                         pa.array(n)], ["label", "gram", "n"])

    return (labelled.mapInArrow(run, "label string, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order: int = ORDER,
          per_language: int = SAMPLE_PER_LANGUAGE, max_nodes: int = MAX_NODES) -> ContextTrees:
    """Fit the trees on at most about ``per_language`` texts of each language.

    Each tree keeps its ``max_nodes`` most frequent nodes.  Rows without a
    language or text do not count.
    """
    tb.small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).cast("string").alias("label"),
                           F.col(text_col).cast("string").alias("text")).where("text is not null")
    counts = count_grams(bounded_sample(rows, "label", per_language), order)
    most = Window.partitionBy("label").orderBy(F.desc("n"), "gram")
    nodes = counts.withColumn("place", F.row_number().over(most)).where(F.col("place") <= max_nodes)
    nodes = nodes.drop("place").toPandas()
    return _freeze(nodes, order)


def _freeze(nodes: pd.DataFrame, order: int) -> ContextTrees:
    """Turn counts into code lengths, shortest contexts first."""
    languages = tuple(sorted(nodes["label"].unique()))
    costs, escapes = [], []
    for column, language in enumerate(languages):
        own = nodes[nodes["label"] == language]
        gram, n = own["gram"].to_numpy().astype(np.uint64), own["n"].to_numpy().astype(float)
        rank = np.argsort(gram)
        gram, n = gram[rank], n[rank]
        p = np.zeros(len(gram))
        for k in range(order + 1):
            low, high = np.searchsorted(gram, np.array([1 << 8 * (k + 1), 2 << 8 * (k + 1)], np.uint64))
            if low == high:
                break
            context, group = np.unique(gram[low:high] >> np.uint64(8), return_inverse=True)
            seen, total = np.bincount(group), np.bincount(group, n[low:high])
            p[low:high] = n[low:high] / (total + seen)[group]
            if k:  # what the shorter context gives to bytes that this one has seen
                marker = np.uint64(1 << 8 * k)
                shorter = gram[low:high] & (marker - np.uint64(1)) | marker
                below = p[np.searchsorted(gram, shorter)]
            else:
                below = np.full(high - low, 1 / 256)
            rest = np.maximum(1 - np.bincount(group, below), 1e-6)
            escape = -np.log2(np.minimum(seen / (total + seen) / rest, 1.0))
            escapes.append(pd.DataFrame({"key": context, "column": column, "bits": escape}))
        costs.append(pd.DataFrame({"key": gram, "column": column, "bits": -np.log2(p)}))
    return ContextTrees(languages, order, *_wide(costs, len(languages), np.nan),
                        *_wide(escapes, len(languages), 0.0))


def _wide(parts: list[pd.DataFrame], width: int, default: float) -> tuple[np.ndarray, np.ndarray]:
    if not parts:
        return np.zeros(1, np.uint64), np.full((1, width), default)
    rows = pd.concat(parts)
    keys, at = np.unique(rows["key"].to_numpy(), return_inverse=True)
    values = np.full((len(keys), width), default)
    values[at, rows["column"].to_numpy()] = rows["bits"].to_numpy()
    return keys, values


class Scorer:
    """Code lengths of texts, with a bounded table of byte runs met before."""

    def __init__(self, trees: ContextTrees) -> None:
        self.trees = trees
        self.keys = np.zeros(1 << _CACHE_BITS, np.uint64)
        self.bits = np.zeros((1 << _CACHE_BITS, len(trees.languages)), np.float32)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text in each language."""
        data, starts, ends = _padded(texts, self.trees.order)
        out = np.zeros((len(texts), len(self.trees.languages)))
        for row, start, end in _pieces(starts, ends):
            low = start[0] - self.trees.order
            grams = _grams(data[low:end[-1]], self.trees.order + 1)
            sums = np.zeros((len(grams) + 1, out.shape[1]))
            np.cumsum(self._bits(grams), axis=0, out=sums[1:], dtype=float)
            np.add.at(out, row, sums[end - low] - sums[start - low])
        return out

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        slot = (tb.mixed(grams) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        missed = np.flatnonzero(self.keys[slot] != grams)
        if not len(missed):
            return self.bits[slot]
        new, at = np.unique(grams[missed], return_inverse=True)
        bits = self.trees.cost(new).astype(np.float32)
        out = self.bits[slot]
        out[missed] = bits[at]
        where = (tb.mixed(new) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        self.keys[where], self.bits[where] = new, bits
        # Runs that share a slot: keep the pair of key and bits of the same run.
        last = np.zeros(len(new), bool)
        last[np.unique(where[::-1], return_index=True)[1]] = True
        last = last[::-1]
        self.keys[where[last]], self.bits[where[last]] = new[last], bits[last]
        return out


def _pieces(starts: np.ndarray, ends: np.ndarray, size: int = 1 << 18) -> Iterator[tuple]:
    """Groups of neighbouring spans of about ``size`` bytes; longer spans are cut."""
    rows, start, end = [], [], []
    for row, (low, high) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        while low < high:
            stop = min(high, low + size)
            rows.append(row), start.append(low), end.append(stop)
            low = stop
            if stop - start[0] >= size:
                yield np.array(rows), np.array(start), np.array(end)
                rows, start, end = [], [], []
    if rows:
        yield np.array(rows), np.array(start), np.array(end)


def identify(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``lang_pred`` and ``score`` for every row.

    ``score`` is the posterior probability of the language at equal priors.
    Texts that are null or have no letter, and all texts if nothing was
    learned, get ``und`` and 0.  Ties go to the language first in order.
    Other columns are left out, repeated rows stay repeated.
    """
    key = docs.schema[id_col].dataType
    tb.small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(trees)
        names = np.array([*trees.languages, UNDETERMINED], object)
        for part in tb.slices(batches, "text", 1 << 19):
            known = part["has_letter"].to_numpy(zero_copy_only=False)
            if trees.languages:
                bits = scorer.lengths(part["text"])
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            else:
                best, score, known = 0, np.zeros(len(known)), np.zeros(len(known), bool)
            pred = names[np.where(known, best, len(names) - 1)]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(pred, pa.string()), pa.array(np.where(known, score, 0.0))],
                ["id", "lang_pred", "score"])

    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                         F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    schema = T.StructType().add("id", key).add("lang_pred", "string").add("score", "double")
    out = source.mapInArrow(run, schema)
    return out.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the rows not held out."""
    docs = read_table(spark, tables_dir, "documents")
    trees = train(docs.where(~held_out()))
    return identify(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
