"""Grouping words of a corpus with their misspellings.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  The sorted words form a trie, and so do the words read backwards.
Every node of both tries gets a number, so a word without one of its letters is
a pair of numbers: the node of what stands before the letter and, in the
backward trie, the node of what follows.  Words that differ in one letter share
such a pair, and a word that lacks the letter has the same pair around the gap.
The pairs find all near words exactly.  They take a few integers per letter,
however long the words are, and never more words share one than the alphabet
has letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize

LETTERS = r"[a-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NODES_PER_PART = 1 << 40
_PAIRS_PER_BATCH = 50_000


def words_of(text: Column) -> Column:
    """The runs of Latin letters in a text, A to Z in lower case; none for null."""
    found = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def shared_length(a: str, b: str) -> int:
    """How many letters two words have in common from the start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    return next(k for k in range(most) if a[k] != b[k])


class TriePath:
    """Numbers the trie nodes on the path to each of a sorted run of words.

    The words are those of partition ``part`` of a sorted table, whose partitions
    end with the words ``ends``.  A node on the path to such an end may have words
    in later partitions, so its number follows from the first end that has it.
    All other nodes belong to one partition, which counts them.
    """

    def __init__(self, part: int, ends: list[str]) -> None:
        self.part, self.end = part, ends[part]
        self.word, self.nodes = "", [0]
        for number, end in enumerate(ends[:part]):
            self._turn(end)
            self.nodes += [number * _NODES_PER_PART + d for d in range(len(self.nodes), len(end) + 1)]
        self.free = part * _NODES_PER_PART + len(self.end) + 1

    def _turn(self, word: str) -> None:
        self.nodes = self.nodes[:shared_length(self.word, word) + 1]
        self.word = word

    def to(self, word: str) -> list[int]:
        """The nodes from the root to ``word``, one more than it has letters."""
        self._turn(word)
        with_end = range(len(self.nodes), shared_length(word, self.end) + 1)
        self.nodes += [self.part * _NODES_PER_PART + d for d in with_end]
        new = len(word) + 1 - len(self.nodes)
        self.nodes += range(self.free, self.free + new)
        self.free += new
        return self.nodes


def _sorted_parts(words: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    """``words`` sorted by ``key`` over all partitions, and the last key of each."""
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = materialize(words.repartitionByRange(parts, key).sortWithinPartitions(key))
    found = {r[0]: r[1] for r in words.groupBy(F.spark_partition_id()).agg(F.max(key)).collect()}
    ends = [""]
    for part in range(words.rdd.getNumPartitions()):
        ends.append(found.get(part, ends[-1]))
    return words, ends[1:]


def numbered_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``place`` and ``heads``, the trie nodes on the path to the word.

    ``place`` falls in alphabetical order.
    """
    ordered, ends = _sorted_parts(words.select("word", "n"), "word")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path, place = TriePath(part, ends), part * _NODES_PER_PART
        for batch in batches:
            heads = pa.array([path.to(word) for word in batch["word"].to_pylist()], pa.list_(pa.int64()))
            places = pa.array(-np.arange(place, place + batch.num_rows))
            place += batch.num_rows
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], places, heads],
                                             ["word", "n", "place", "heads"])

    return ordered.mapInArrow(run, "word string, n long, place long, heads array<long>")


def gap_pairs(numbered: DataFrame) -> DataFrame:
    """The pairs of trie nodes around each letter and each gap of the words.

    Columns ``head``, ``tail``, ``place``, ``n``, ``whole`` (true where no letter
    is left out) and ``first`` (false where the letter left out repeats the one
    before it, which gives the same shorter word once more).
    """
    backward, ends = _sorted_parts(
        numbered.select(F.reverse("word").alias("back"), "n", "place", "heads"), "back")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = TriePath(TaskContext.get().partitionId(), ends), []
        for batch in batches:
            for back, n, place, heads in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tails = path.to(back)[::-1]  # node k has what follows the first k letters
                word = back[::-1]
                for k in range(len(word)):
                    out.append((heads[k], tails[k], place, n, True, True))
                    out.append((heads[k], tails[k + 1], place, n, False, k == 0 or word[k] != word[k - 1]))
                out.append((heads[-1], tails[-1], place, n, True, True))
                if len(out) >= _PAIRS_PER_BATCH:
                    yield _batch(out)
                    out = []
        if out:
            yield _batch(out)

    return backward.mapInArrow(
        run, "head long, tail long, place long, n long, whole boolean, first boolean")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                      ["head", "tail", "place", "n", "whole", "first"])


def near_words(pairs: DataFrame) -> DataFrame:
    """Per word (``place``) the number of near words and the most frequent one (``best``).

    No pairs of words are formed: of the words that share a pair of nodes, each
    needs only their number and the two most frequent ones.
    """
    word = F.struct("n", "place")  # of equal counts the larger place comes first in the alphabet
    shared = pairs.groupBy("head", "tail").agg(
        F.sort_array(F.collect_list(F.when(~F.col("whole"), F.struct("n", "place", "first"))), False).alias("cut"),
        F.max(F.when(F.col("whole"), word)).alias("whole")
    ).where("size(cut) > 1 or (size(cut) = 1 and whole is not null)")
    # A letter that repeats the one before it gives the same shorter word once more.
    found = shared.withColumn("longer", F.expr("filter(cut, c -> c.first)")).select(F.explode(F.expr("""
        concat(
            transform(cut, (c, k) -> named_struct(
                'place', c.place,
                'n_near', size(cut) - 1 + if(c.first and whole is not null, 1, 0),
                'best', greatest(
                    if(size(cut) = 1, null, named_struct(
                        'n', if(k = 0, get(cut, 1), cut[0]).n, 'place', if(k = 0, get(cut, 1), cut[0]).place)),
                    if(c.first, whole, null)))),
            if(whole is null, array(), array(named_struct(
                'place', whole.place, 'n_near', size(longer),
                'best', named_struct('n', get(longer, 0).n, 'place', get(longer, 0).place)))))
        """)).alias("w")).select("w.*").where("n_near > 0")
    return found.groupBy("place").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``place`` to ``form`` until there is no further form: ``place``, ``root``.

    Each step doubles the distance, so a chain takes few steps.
    """
    steps = materialize(forms.select("place", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("place").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(further, "root", "left"))
        steps = joined.select("place", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return steps


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5,
                      words_col: str = "words") -> DataFrame:
    """The words of a corpus with their number of near words and their usual form.

    ``words_col`` holds an array of words per document (see :func:`words_of`).
    Words of at least ``min_length`` letters that occur at least ``min_count``
    times are returned: ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and
    ``root``.  The form is the most frequent near word (of equally frequent ones
    the first in alphabetical order) if it occurs at least ``times`` as often, else
    null.  The root is the last word reached by following forms.  Null arrays and
    null words count for nothing.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or words could be each other's form")
    counted = materialize(
        words.select(F.explode(words_col).alias("word")).where(F.length("word") >= min_length)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    numbered = materialize(numbered_words(counted))
    names = numbered.select("place", "word", "n")
    near = near_words(gap_pairs(numbered))
    found = names.join(near, "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= times * F.col("n"), F.col("best")).alias("best"))
    found = materialize(found)
    forms = found.where("best is not null").select("place", F.col("best.place").alias("form"))
    roots = last_forms(forms).join(names.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root")
    usual = names.select(F.col("place").alias("form_place"), F.col("word").alias("form"))
    return (found.join(roots, "place", "left").join(usual, F.col("best.place") == F.col("form_place"), "left")
            .select("word", "n", "n_near", "form", F.col("best.n").alias("form_n"),
                    F.coalesce("root_word", "word").alias("root")))
