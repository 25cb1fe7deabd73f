"""Removing strings of bytes that occur more than once in a corpus.

Every window of ``size`` bytes has an anchor, the smallest hash of the short
strings in it, and neighbouring windows mostly share theirs.  Equal windows
have equal anchors, so only stretches of text whose anchor recurs can hold a
repeated window.  Those stretches meet by anchor, where their windows are put
in order by hash and equal neighbours mark each other as repeated.  Of equal
stretches each task sends two, which is enough to mark their windows; all
windows of the others are known to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize
from cartograph.llm import textbuffers as tb
from cartograph.llm.grouping import map_groups
from cartograph.sources.tables import read_table

ANCHOR_BYTES = 32
_SLICE_BYTES = 2 << 20
_PARTS_PER_INPUT = 64
_STRETCHES_KEPT = 500_000


def anchor_places(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and anchor of each place that is the anchor of some window."""
    if len(data) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = min(ANCHOR_BYTES, size)
    reach = size - width + 1
    strings = tb.string_hashes(data, width)
    # A string is an anchor if it equals the largest of the minima of its windows.
    minima = np.pad(~tb.sliding_minimum(strings, reach), reach - 1, constant_values=2**64 - 1)
    place = np.flatnonzero(~tb.sliding_minimum(minima, reach) == strings)
    return np.searchsorted(offsets, place, "right") - 1, strings[place]


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of one text with the same anchor: row, start in data, windows, anchor."""
    if len(data) < size:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    width = min(ANCHOR_BYTES, size)
    anchors = tb.sliding_minimum(tb.string_hashes(data, width), size - width + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
    inside = np.arange(len(anchors)) + size <= offsets[row + 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    end = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside) + 1
    return row[start], start, end - start, anchors[start]


def recurring_anchors(docs: DataFrame, size: int) -> DataFrame:
    """The anchors of each document that also occur elsewhere: id, anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text", _SLICE_BYTES):
            row, anchor = anchor_places(*tb.flat(part["text"]), size)
            order = np.lexsort((row, anchor))
            row, anchor = row[order], anchor[order]
            first = np.flatnonzero(np.append(np.ones(min(1, len(row)), bool),
                                             (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(row[first])), pa.array(anchor[first].view(np.int64)),
                 pa.array(np.diff(np.append(first, len(row))))], ["id", "anchor", "n"])

    found = docs.mapInArrow(run, "id long, anchor long, n long")
    again = found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    return found.select("id", "anchor").join(again, "anchor").groupBy("id").agg(
        F.collect_set("anchor").alias("anchors"))


class Copies:
    """Tells stretches of which a task has met two equal ones before."""

    def __init__(self) -> None:
        self.met: dict[bytes, bool] = {}  # whether there were two

    def known(self, texts: pa.Array) -> np.ndarray:
        data, offsets = tb.flat(texts)
        view, out = memoryview(data), np.zeros(len(texts), bool)
        for k, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            digest = blake2b(view[low:high], digest_size=16).digest()
            out[k] = self.met.get(digest, False)
            if len(self.met) >= _STRETCHES_KEPT and digest not in self.met:
                self.met.clear()  # later copies are sent twice again
            self.met[digest] = digest in self.met
        return out


def _settle(table: pa.Table, size: int) -> pa.RecordBatch | None:
    """Runs of windows that occur twice among stretches: id, mark, start, count."""
    table = table.combine_chunks()
    column = table["text"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    data, offsets = tb.flat(column)
    hashes = tb.string_hashes(data, size)
    windows = np.diff(offsets) - size + 1
    at = tb.ragged(windows, offsets[:-1])
    hashes = hashes[at]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    row = np.repeat(np.arange(len(windows)), windows)
    changed = np.ones(len(row), bool)
    changed[1:] = (repeated[1:] != repeated[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(changed)
    count = np.diff(np.append(first, len(row)))
    first, count = first[repeated[first]], count[repeated[first]]
    start = table["start"].to_numpy()[row[first]] + at[first] - offsets[row[first]]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(table[c].to_numpy()[row[first]]) for c in ("id", "mark")), pa.array(start), pa.array(count)],
        ["id", "mark", "start", "count"])


def candidate_stretches(docs: DataFrame, size: int) -> DataFrame:
    """Stretches that may hold a repeated window: part, id, mark, start, count, text.

    Stretches with the same anchor have the same part.  Those without a text equal
    two others, so that all their ``count`` windows are repeated.
    """
    parts = docs.rdd.getNumPartitions() * _PARTS_PER_INPUT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies = Copies()
        for part in tb.slices(batches, "text", _SLICE_BYTES):
            data, offsets = tb.flat(part["text"])
            row, start, count, anchor = stretches(data, offsets, size)
            wanted = [part["anchors"][r].values.to_numpy().view(np.uint64) for r in range(part.num_rows)]
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
            keep = np.concatenate([np.isin(anchor[a:b], w) for a, b, w in zip(
                bounds[:-1], bounds[1:], wanted, strict=True)])
            row, start, count, anchor = row[keep], start[keep], count[keep], anchor[keep]
            for low in range(0, len(row), 4_096):
                cut = slice(low, low + 4_096)
                lengths = count[cut] + size - 1
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32)),
                    pa.py_buffer(data[tb.ragged(lengths, start[cut])])])
                texts = pc.if_else(pa.array(copies.known(texts)), pa.scalar(None, pa.binary()), texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((tb.mixed(anchor[cut]) % np.uint64(parts)).astype(np.int64)),
                     *(part[c].take(pa.array(row[cut])) for c in ("id", "mark")), pa.array(start[cut] - offsets[row[cut]]),
                     pa.array(count[cut]), texts], ["part", "id", "mark", "start", "count", "text"])

    candidates = docs.join(recurring_anchors(docs, size), "id")
    return candidates.mapInArrow(run, "part long, id long, mark int, start long, count long, text binary")


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Runs of windows of ``size`` bytes that also start elsewhere: id, mark, start, count.

    ``docs`` has the columns id, mark and text, where ``mark`` tells texts under one id apart.
    """

    def settle(table: pa.Table) -> pa.RecordBatch | None:
        known = pc.is_null(table["text"])
        compared = table.filter(pc.invert(known))
        found = pa.Table.from_batches([_settle(compared, size)]) if len(compared) else None
        rest = table.filter(known).select(["id", "mark", "start", "count"])
        both = pa.concat_tables([rest, found]) if found is not None else rest
        return both.combine_chunks().to_batches()[0] if len(both) else None

    # Known stretches need no company and go to parts of their own, however many there are.
    spread = F.when(F.col("text").isNull(), -1 - F.pmod(F.xxhash64("id", "start"), F.lit(1 << 12)))
    stretched = candidate_stretches(docs, size).withColumn("part", F.coalesce(spread, F.col("part")))
    return map_groups(stretched, ["part"], settle, "id long, mark int, start long, count long")


def _cut(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    data, offsets = tb.flat(part["text"])
    steps = np.zeros(len(data) + 1, np.int64)
    for row in range(part.num_rows):
        if part["runs"][row].is_valid:
            runs = part["runs"][row].values
            start = runs.field("start").to_numpy() + offsets[row]
            np.add.at(steps, start, 1)
            np.add.at(steps, start + runs.field("count").to_numpy() + size - 1, -1)
    removed = np.cumsum(steps[:-1]) > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    opened = offsets[:-1][np.diff(offsets) > 0]
    begins[opened] = removed[opened]
    kept = np.append(0, np.cumsum(~removed))[offsets].astype(np.int32)

    def total(flags: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(flags))[offsets]))

    return pa.RecordBatch.from_arrays(
        [part["id"], pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, [
            None, pa.py_buffer(kept), pa.py_buffer(data[~removed])]),
         pa.array(np.diff(offsets)), total(removed), total(begins)],
        ["id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, size: int = 400, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` per row.

    A byte of the UTF-8 text goes if a string of ``size`` bytes around it also
    starts anywhere else, in the same document or another.  All occurrences
    go, the first one included.  ``n_spans`` counts the stretches removed.  Null
    texts are empty and rows without an id are left out.  Where ids repeat, each row
    is a text of its own.
    """
    tb.small_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("string").alias("text"),
                         F.hash(F.col(text_col).cast("string")).alias("mark")).where("id is not null")
    runs = materialize(repeated_windows(source, size).groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "count")).alias("runs")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            yield _cut(part, size)

    cut = source.join(runs, ["id", "mark"], "left").mapInArrow(
        run, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return cut.withColumnRenamed("id", id_col)


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and a digest of each document without repeated strings of 400 bytes."""
    cut = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
