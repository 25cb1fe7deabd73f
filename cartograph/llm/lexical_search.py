"""Ranked search of documents for the terms of queries.

Each task indexes its documents in blocks of a few megabytes of text: a list of
documents per query term, the highest impact first, stored once in the session's
shared folder.  A query reads its lists from the top, all in step.  Each new
document is scored in full at once by looking up its places in the other lists,
and these places count as seen too.  Where the seen places of a list reach without
a gap bounds what an unseen document can still get from it, often well below the
entry read last.  A query stops when the sum of these bounds is below its last
result.  Blocks of one task share their results, so later blocks stop sooner.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartograph.functions.materialize import materialize
from cartograph.llm import textbuffers as tb
from cartograph.llm.grouping import runs
from cartograph.sources.tables import read_table

BLOCK_BYTES = 16 << 20
QUERY_TERMS_PER_PASS = 500_000
_FILTER_BITS = 24
_FIRST_STEP = 16

# Terms are runs of digits, letters and all characters beyond ASCII.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each term of each text, the text it is in, and the terms per text."""
    data, offsets = tb.flat(texts)
    data = tb.lower_ascii(data)
    start, end, rows = tb.word_spans(data, offsets, _BREAKS)
    sizes = np.diff(rows)
    return tb.word_hashes(data, start, end), np.repeat(np.arange(len(sizes)), sizes), sizes


def query_terms(queries: DataFrame) -> DataFrame:
    """``query``, ``term`` (a hash) and ``times``, how often the query has the term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            terms, row, _ = term_counts(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["query"].take(pa.array(row)), pa.array(terms.view(np.int64))], ["query", "term"])

    return queries.mapInArrow(run, "query long, term long").groupBy("query", "term").agg(
        F.count("*").alias("times"))


def _leading_bits(terms: DataFrame) -> np.ndarray:
    """Which leading bits the query terms have: two megabytes, whatever their number."""
    number = F.shiftrightunsigned("term", 64 - _FILTER_BITS) + 1  # Spark numbers the bits from 1
    maps = terms.select(number.alias("number")).groupBy(F.expr("bitmap_bucket_number(number)")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(number))")).collect()
    found = np.zeros((1 << _FILTER_BITS) >> 3, np.uint8)
    for bucket, bits in maps:
        found[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def impact_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the query terms, in blocks of documents.

    The first row of each ``block`` has the ids and numbers of terms of its
    documents (``ids``, ``sizes``).  Each other row has a ``term``, the documents
    with it by their place in the block (``at``) and its occurrences there (``tf``).
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_leading_bits(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(wanted.value, bitorder="little").astype(bool)
        for block, part in enumerate(tb.slices(batches, "text", BLOCK_BYTES)):
            found, row, sizes = term_counts(part["text"])
            keep = known[found >> np.uint64(64 - _FILTER_BITS)]
            found, row = found[keep].view(np.int64), row[keep]
            order = np.lexsort((row, found))
            found, row = found[order], row[order]
            first = _changes(found, row)
            tf = np.diff(np.append(first, len(found)))
            found, row = found[first], row[first]
            lists = _changes(found)
            ends = pa.array(np.append(lists, len(found)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([None], pa.int64()), pa.array([part["id"].to_pylist()], _LONGS),
                 pa.array([sizes], _LONGS), pa.array([None], _INTS), pa.array([None], _INTS)], _INDEX_COLUMNS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(lists), block)), pa.array(found[lists]),
                 pa.nulls(len(lists), _LONGS), pa.nulls(len(lists), _LONGS),
                 *(pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (row, tf))],
                _INDEX_COLUMNS)

    return docs.mapInArrow(run, "block long, term long, ids array<long>, sizes array<long>, "
                                "at array<int>, tf array<int>")


_INDEX_COLUMNS = ["block", "term", "ids", "sizes", "at", "tf"]
_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted run of equal values begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


class Block:
    """The impact lists of one block of documents, and its postings by document."""

    def __init__(self, rows: pa.Table, documents: int, terms: int) -> None:
        self.ids = rows["ids"][0].values.to_numpy()
        length = 75 + 25 * rows["sizes"][0].values.to_numpy() * documents // max(terms, 1)
        lists = rows.slice(1).combine_chunks()
        self.terms = lists["term"].to_numpy()
        at = lists["at"].combine_chunks()
        sizes = at.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        doc = at.flatten().to_numpy().astype(np.int64)
        tf = lists["tf"].combine_chunks().flatten().to_numpy().astype(np.int64)
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * length[doc])
        of = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((-impact, of))
        self.doc, self.impact, self.of = doc[order], np.append(impact[order], 0), of
        self.bounds = np.append(0, np.cumsum(sizes))
        self.by_doc = np.argsort(self.doc, kind="stable")
        self.doc_bounds = np.searchsorted(self.doc[self.by_doc], np.arange(len(self.ids) + 1))
        self.weight = np.zeros(len(sizes), np.int64)
        self.met = np.zeros(len(self.ids), bool)
        self.seen = bytearray(len(self.doc))
        self.marks = np.frombuffer(self.seen, np.uint8)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]],
               count: int) -> list[tuple[int, int]]:
        """The ``count`` best of ``best`` and this block, as (minus score, id) in order."""
        lists = np.searchsorted(self.terms, terms)
        here = lists < np.searchsorted(self.terms, terms, "right")
        lists, weights = lists[here], weights[here]
        self.weight[lists] = weights
        read, ends = self.bounds[lists], self.bounds[lists + 1]
        gaps, stops = read.tolist(), ends.tolist()
        step, met, marked = _FIRST_STEP, [], []
        while True:
            take = np.minimum(step, ends - read)
            docs = np.unique(self.doc[tb.ragged(take, read)])
            docs = docs[~self.met[docs]]
            read, step = read + take, 2 * step
            # Score the new documents in full and mark all their places.
            sizes = self.doc_bounds[docs + 1] - self.doc_bounds[docs]
            places = self.by_doc[tb.ragged(sizes, self.doc_bounds[docs])]
            weight = self.weight[self.of[places]]
            sums = np.append(0, np.cumsum(weight * self.impact[places]))[np.append(0, np.cumsum(sizes))]
            best = self._merged(docs, np.diff(sums), best, count)
            places = places[weight > 0]
            self.met[docs], self.marks[places] = True, 1
            met.append(docs)
            marked.append(places)
            # The first place of each list that is not seen bounds all unseen documents.
            for k, stop in enumerate(stops):
                gap = self.seen.find(0, gaps[k], stop)
                gaps[k] = stop if gap < 0 else gap
            open_ = np.array(gaps, np.int64) < ends
            bound = int((weights * self.impact[gaps] * open_).sum())
            if bound == 0 or len(best) == count and bound < -best[-1][0]:
                break
        self.weight[lists], self.met[np.concatenate(met)], self.marks[np.concatenate(marked)] = 0, False, 0
        return best

    def _merged(self, docs: np.ndarray, scores: np.ndarray, best: list[tuple[int, int]],
                count: int) -> list[tuple[int, int]]:
        least = -best[-1][0] if len(best) == count else 1
        good = np.flatnonzero(scores >= least)
        if len(good) > count:
            good = good[np.lexsort((self.ids[docs[good]], -scores[good]))[:count]]
        new = zip((-scores[good]).tolist(), self.ids[docs[good]].tolist(), strict=True)
        return heapq.nsmallest(count, [*best, *new]) if len(good) else best


def _weighted_terms(terms: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """The terms of the queries that occur in documents, the rarer the heavier."""
    found = index.where("term is not null").groupBy("term").agg(F.sum(F.size("at")).alias("df"))
    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("df") + 1)))
    return terms.join(found, "term").select("query", "term", (F.col("times") * weight).alias("weight")).where(
        "weight > 0")


def search(docs: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "doc_id",
           query_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``count`` best documents of each query: ``query_col``, ``rank``, ``id_col``, ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A to Z in
    lower case.  A term that the document has ``tf`` times adds its weight times
    ``tf / (tf + 0.012 m)``, where ``m`` is 75 plus 25 times the document's length
    over the mean; all in whole numbers.  Documents of equal score come in the order
    of their ids.  Only documents with a score above 0 are returned.  Rows without
    an id are left out on both sides; several texts under one query id are one query,
    while documents under one id are ranked each by itself.
    """
    spark = docs.sparkSession
    tb.small_batches(spark)
    terms = materialize(query_terms(queries.select(
        F.col(query_col).cast("long").alias("query"), F.col(text_col).cast("string").alias("text"))
        .where("query is not null")))
    index = materialize(impact_index(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .where("id is not null"), terms))
    documents, length = index.where("term is null").agg(
        F.sum(F.expr("size(filter(sizes, n -> n > 0))")),
        F.sum(F.expr("aggregate(sizes, 0L, (a, n) -> a + n)"))).first()
    weighted = materialize(_weighted_terms(terms, index, documents or 0))
    passes = 1 + weighted.count() // QUERY_TERMS_PER_PASS
    found = None
    for k in range(passes):
        chosen = weighted.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == k)
        results = _searched(index, chosen, documents or 0, length or 0, count)
        found = results if found is None else found.union(results)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count).select(
        F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _searched(index: DataFrame, chosen: DataFrame, documents: int, length: int, count: int) -> DataFrame:
    """Each task's best documents for the queries of one pass: ``query``, ``id``, ``score``."""
    rows = chosen.toArrow().sort_by("query")
    queries = index.sparkSession.sparkContext.broadcast(
        [rows[c].to_numpy() for c in ("query", "term", "weight")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, term, weight = queries.value
        bounds = np.append(_changes(query), len(query)).tolist()
        best: list[list[tuple[int, int]]] = [[] for _ in bounds[1:]]
        for table in runs(batches, ["block"]):
            block = Block(table, documents, length)
            for k, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                best[k] = block.search(term[low:high], weight[low:high], best[k], count)
        out = [(int(query[bounds[k]]), i, -score) for k, found in enumerate(best) for score, i in found]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["query", "id", "score"])

    return index.mapInArrow(run, "query long, id long, score long")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
