"""Toxicity scores from a learned lexicon, matched with spelling errors.

The lexicon holds the words that mark labelled toxic texts.  It is kept as a
trie, and words of a text run through the trie's intersection with Levenshtein
automata, so that misspelled terms are found as well.  A window of words
around each hit tells abuse from quotation: how much of it is quoted, and how
many further terms it holds.  A logistic regression on the sums of these
windows gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize
from cartograph.llm import textbuffers as tb
from cartograph.llm.labels import bounded_sample, held_out
from cartograph.sources.tables import read_table

SAMPLE_PER_LABEL = 8_000
MAX_TERMS = 5_000
WINDOW_WORDS = 6
FEATURES = ("has_hit", "exact", "misspelled", "quoted", "clustered", "density")
_OPENING = re.compile(r"""^[("'\[]*["'“„«‘‹]""")
_CLOSING = re.compile(r"""["'”“»’›][)\]"'.,;:!?]*$""")
_STRIP = " \t\r\n.,;:!?()[]{}\"'“”„«»‘’‹›*_-|"


class FuzzyTrie:
    """A trie of terms intersected with Levenshtein automata, made deterministic on use.

    A state is a set of pairs of trie node and edits so far.  Terms of fewer
    than ``fuzzy_from`` letters must match exactly, longer ones may differ by
    one inserted, deleted or replaced letter.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 5) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.is_term: list[bool] = [False]
        self.longest: list[int] = [0]  # of the terms at or below the node
        for term in terms:
            node = 0
            self.longest[0] = max(self.longest[0], len(term))
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.is_term.append(False)
                    self.longest.append(0)
                node = self.children[node][letter]
                self.longest[node] = max(self.longest[node], len(term))
            self.is_term[node] = True
        self.depth = [0] * len(self.children)
        for node, below in enumerate(self.children):
            for child in below.values():
                self.depth[child] = self.depth[node] + 1
        self.fuzzy_from = fuzzy_from
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.edits: list[int] = []  # of the nearest term that ends here, -1 if none does
        self.start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        full = set(pairs)
        for node, edits in pairs:  # a letter of the term is missing in the word
            if not edits:
                full |= {(child, 1) for child in self.children[node].values()
                         if self.longest[child] >= self.fuzzy_from}
        key = frozenset((n, e) for n, e in full if not e or (n, 0) not in full)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            ends = [e for n, e in key
                    if self.is_term[n] and (not e or self.depth[n] >= self.fuzzy_from)]
            self.edits.append(min(ends, default=-1))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        out = set()
        for node, edits in self.sets[state]:
            child = self.children[node].get(letter)
            if child is not None:
                out.add((child, edits))
            if not edits and self.longest[node] >= self.fuzzy_from:
                out.add((node, 1))
                out |= {(other, 1) for other in self.children[node].values()}
        target = self._state(out)
        self.moves[state][letter] = target
        return target

    def distance(self, word: str) -> int:
        """0 or 1 edits to the nearest term, -1 if none is that near."""
        state, moves = self.start, self.moves
        for letter in word:
            following = moves[state].get(letter)
            if following is None:
                following = self._step(state, letter)
            state = following
            if not self.sets[state]:
                return -1
        return self.edits[state]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of the texts as they stand, with repeats coded, and each text's first word."""
    data, offsets = tb.flat(texts)
    start, end, rows = tb.word_spans(data, offsets)
    lengths = end - start
    kept = data[tb.ragged(lengths, start)]
    bounds = np.append(0, np.cumsum(lengths)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(kept))
    return words.dictionary_encode(), rows


def _term(word: str) -> str:
    return word.strip(_STRIP).lower()


def learn_lexicon(labelled: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """The words that mark texts of label 1, from rows of ``label`` and ``text``.

    A term stands in at least 0.3 % of the toxic texts (and in three) and is 20
    times as frequent there as in the others, after smoothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            words, rows = _words(part["text"])
            terms = pa.array([_term(w) for w in words.dictionary.to_pylist()]).dictionary_encode()
            codes = terms.indices.to_numpy()[words.indices.to_numpy()].astype(np.int64)
            doc = np.repeat(np.arange(part.num_rows), np.diff(rows))
            pair = np.unique(doc * (len(terms.dictionary) + 1) + codes)
            doc, codes = np.divmod(pair, len(terms.dictionary) + 1)
            toxic = part["label"].to_numpy()[doc]
            size = len(terms.dictionary)
            yield pa.RecordBatch.from_arrays(
                [terms.dictionary, pa.array(np.bincount(codes[toxic == 1], minlength=size)),
                 pa.array(np.bincount(codes[toxic != 1], minlength=size))], ["term", "toxic", "clean"])

    totals = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return []
    share = (F.col("toxic") + 0.5) / (toxic + 1)
    ratio = share / ((F.col("clean") + 0.5) / (clean + 1))
    found = (labelled.mapInArrow(run, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.length("term") > 1) & (F.col("toxic") >= max(3, 0.003 * toxic)) & (ratio >= 20))
             .orderBy(F.desc(ratio), "term").limit(max_terms))
    return [r["term"] for r in found.collect()]


def hit_features(docs: DataFrame, lexicon: list[str], key_cols: tuple[str, ...]) -> DataFrame:
    """The key columns and an array ``features`` (see ``FEATURES``) per row.

    Null and empty texts have only zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie(lexicon)
        for part in tb.slices(batches, "text"):
            words, rows = _words(part["text"])
            distance = np.array([trie.distance(_term(w)) for w in words.dictionary.to_pylist()], np.int8)
            codes = words.indices.to_numpy()
            hits = np.flatnonzero(distance[codes] >= 0) if len(codes) else np.zeros(0, np.int64)
            out = np.zeros((part.num_rows, len(FEATURES)))
            doc = np.searchsorted(rows, hits, "right") - 1
            for k, (at, row) in enumerate(zip(hits.tolist(), doc.tolist(), strict=True)):
                low, high = max(at - WINDOW_WORDS, rows[row]), min(at + WINDOW_WORDS + 1, rows[row + 1])
                near = words.dictionary.take(words.indices[low:high]).to_pylist()
                before, after = near[:at - low + 1], near[at - low:]
                quoted = any(map(_OPENING.search, before)) and any(map(_CLOSING.search, after))
                beside = [h for h in (hits[k - 1] if k else -1, hits[k + 1] if k + 1 < len(hits) else -1)
                          if low <= h < high]
                exact = distance[codes[at]] == 0
                out[row] += (0, exact and not quoted, not exact and not quoted, quoted, len(beside) > 0, 1)
            out[:, 0] = out[:, 5] > 0
            out[:, 5] /= np.maximum(np.diff(rows), 1)
            out[:, 1:5] = np.log1p(out[:, 1:5])
            features = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in key_cols),
                                              features.cast(pa.list_(pa.float64()))], [*key_cols, "features"])

    tb.small_batches(docs.sparkSession)
    fields = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in key_cols)
    return docs.select(*key_cols, "text").mapInArrow(run, f"{fields}, features array<double>")


class ToxicityModel:
    """A lexicon and the weights of the features of its hits."""

    def __init__(self, lexicon: list[str], weights: list[float], intercept: float) -> None:
        self.lexicon, self.weights, self.intercept = lexicon, weights, intercept

    def probability(self) -> Column:
        total = F.lit(self.intercept)
        for k, weight in enumerate(self.weights):
            total += F.col("features")[k] * weight
        return 1 / (1 + F.exp(-total))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
          per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit lexicon and weights on at most about ``per_label`` texts of each label.

    Without both labels among the rows, every text gets the share of toxic
    ones (0 without any row).
    """
    rows = labelled.select(F.col(label_col).cast("int").alias("label"),
                           F.col(text_col).cast("string").alias("text")).where("text is not null")
    sample = bounded_sample(rows, "label", per_label)
    lexicon = learn_lexicon(sample)
    features = hit_features(sample, lexicon, ("label",))
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel(lexicon, [0.0] * len(FEATURES), 30.0 if counts.get(1) else -30.0)
    vectors = features.select(F.col("label").cast("double").alias("label"),
                              array_to_vector("features").alias("features")).cache()
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors)
    vectors.unpersist()
    return ToxicityModel(lexicon, [float(w) for w in fitted.coefficients], float(fitted.intercept))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and ``score`` (0 to 1) for every row; only the text counts.

    Null and empty texts get the score of a text without hits.  Repeated rows
    stay repeated and other columns are left out.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return (hit_features(source, model.lexicon, ("id",))
            .select(F.col("id").alias(id_col), model.probability().alias("score")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled rows that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    # At most a few ten thousand ids and labels, so they go to the documents.
    chosen = bounded_sample(labels.select("doc_id", "toxic"), "toxic", SAMPLE_PER_LABEL)
    model = train(materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
