"""Removing passages that an earlier document holds already.

A passage recurs where a window of ``size`` consecutive words also starts in
another document.  The first step confirms recurring passages with hashes of
all windows.  Each window travels with the smallest hash of the short phrases
in it, which neighbouring windows share, so that a row stands for several
windows.  The second step compiles the confirmed passages of a shard of
documents into an Aho-Corasick automaton and streams the shard through it to
locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm import textbuffers as tb
from cartograph.llm.grouping import map_groups
from cartograph.sources.tables import read_table

PHRASE_WORDS = 7
_TAG = np.uint64(0xD6E8FEB86659FD93)
_PARTS_PER_INPUT = 16
_WINDOWS = ("part long, phrases array<long>, docs array<long>, marks array<int>, starts array<int>, "
            "counts array<int>, tags array<int>")


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Positions where any of the columns changes, and the first."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _windows(ids: np.ndarray, marks: np.ndarray, words: np.ndarray, rows: np.ndarray, size: int,
             parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of windows to compare with other documents, and of those settled here.

    ``ids`` ascend.  Where documents of this slice share a window, only the
    first one asks about it, and for the others it recurs.
    """
    at = np.flatnonzero(tb.fits(rows, size))
    if not len(at):
        return
    hashes = tb.window_hashes(words, size)[at]
    phrases = tb.window_hashes(words, PHRASE_WORDS)
    smallest = phrases[:len(words) - size + 1].copy()
    for k in range(1, size - PHRASE_WORDS + 1):
        np.minimum(smallest, phrases[k:k + len(smallest)], out=smallest)
    smallest = smallest[at]
    row = np.searchsorted(rows, at, "right") - 1
    start = at - rows[row]
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    settled = ids[row] > ids[row[first]][group]

    runs = _run_starts(row, smallest, settled, start - np.arange(len(start)))
    counts = np.diff(np.append(runs, len(at)))
    part = (tb.mixed(smallest[runs]) % np.uint64(parts)).astype(np.int64)
    part[settled[runs]] = -1 - ids[row[runs[settled[runs]]]] % parts
    order = np.argsort(part, kind="stable")
    runs, counts, part = runs[order], counts[order], part[order]
    bounds = np.append(_run_starts(part), len(part)).astype(np.int32)
    tags = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
    asked = np.where(part < 0, 0, counts)
    tags = tags[tb.ragged(asked, runs)]
    tag_bounds = np.append(0, np.cumsum(asked))[bounds].astype(np.int32)

    def lists(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(bounds, pa.array(values))

    yield pa.RecordBatch.from_arrays(
        [pa.array(part[bounds[:-1]]), lists(smallest[runs].view(np.int64)), lists(ids[row[runs]]),
         lists(marks[row[runs]]), lists(start[runs].astype(np.int32)), lists(counts.astype(np.int32)),
         pa.ListArray.from_arrays(tag_bounds, pa.array(tags))],
        ["part", "phrases", "docs", "marks", "starts", "counts", "tags"])


def _settle(table: pa.Table) -> pa.RecordBatch | None:
    """Runs of windows that start in a document of smaller id as well: id, mark, start, count."""
    phrases, docs, marks, starts, counts, tags = (
        np.concatenate([x.values.to_numpy() for x in table[c]])
        for c in ("phrases", "docs", "marks", "starts", "counts", "tags"))
    if table["part"][0].as_py() >= 0:
        run = np.repeat(np.arange(len(counts)), counts)
        keys = tb.mixed(phrases.view(np.uint64)[run] + tags.view(np.uint32) * _TAG)
        order = np.argsort(keys)
        group = _run_starts(keys[order])
        first = np.empty(len(keys), np.int64)
        sizes = np.diff(np.append(group, len(keys)))
        first[order] = np.repeat(np.minimum.reduceat(docs[run][order], group), sizes)
        found = docs[run] > first
        at = _run_starts(run, found)
        counts = np.diff(np.append(at, len(run)))
        at, counts = at[found[at]], counts[found[at]]
        offset = at - np.searchsorted(run, run[at])
        docs, marks, starts = docs[run[at]], marks[run[at]], starts[run[at]] + offset
    return pa.RecordBatch.from_arrays(
        [pa.array(docs), pa.array(marks), pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32))],
        ["id", "mark", "start", "count"])


def recurring_windows(docs: DataFrame, size: int) -> DataFrame:
    """Runs of word windows that a document of smaller id has: id, mark, start, count.

    ``docs`` has the columns id, mark and text, where ``mark`` tells texts under one id apart.
    """
    parts = docs.rdd.getNumPartitions() * _PARTS_PER_INPUT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            part = part.sort_by("id")
            data, offsets = tb.flat(part["text"])
            start, end, rows = tb.word_spans(data, offsets)
            yield from _windows(part["id"].to_numpy(), part["mark"].to_numpy(), tb.word_hashes(data, start, end), rows, size, parts)

    return map_groups(docs.mapInArrow(run, _WINDOWS), ["part"], _settle,
                      "id long, mark int, start int, count int")


def _covered(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``count`` words lie in one of the ranges."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _locate(ids: list[int], texts: list[bytes], passages: list[list[tuple[int, int]]]) -> list[np.ndarray]:
    """Word ranges of every occurrence of the passages in each text of a shard.

    A text is its words with a blank around each.  A passage is known to recur
    from the smallest id of the documents that it was confirmed in.
    """
    automaton = ahocorasick.Automaton()
    ends = [np.flatnonzero(np.frombuffer(text, np.uint8) == 32) for text in texts]
    strings = [text.decode("latin-1") for text in texts]  # a letter per byte
    for row in np.argsort(ids, kind="stable").tolist():
        for low, high in passages[row]:
            passage = strings[row][ends[row][low]:ends[row][high] + 1]
            if passage not in automaton:
                automaton.add_word(passage, (ids[row], high - low, len(passage)))
    automaton.make_automaton()
    found = []
    for row, string in enumerate(strings):
        hits = [(end, words) for end, (since, words, _) in automaton.iter(string) if since <= ids[row]]
        last = np.searchsorted(ends[row], [end for end, _ in hits])
        found.append(np.stack([last - [words for _, words in hits], last]).astype(np.int64))
    return found


def _cut(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Texts of a shard without their recurring passages."""
    data, offsets = tb.flat(part["text"])
    start, end, rows = tb.word_spans(data, offsets)
    removed = np.zeros(len(start), bool)
    flagged = [row for row in range(part.num_rows) if part["runs"][row].is_valid]
    ids, texts, passages = [], [], []
    for row in flagged:
        low, high = rows[row], rows[row + 1]
        runs = part["runs"][row].values
        first = runs.field("start").to_numpy()
        # Runs of neighbouring windows make one passage.
        windows = np.flatnonzero(_covered(high - low, first, first + runs.field("count").to_numpy()))
        breaks = _run_starts(windows - np.arange(len(windows)))
        lasts = windows[np.append(breaks[1:], len(windows)) - 1] + size
        passages.append(list(zip(windows[breaks].tolist(), lasts.tolist(), strict=True)))
        lengths = end[low:high] - start[low:high] + 1
        joined = data[np.minimum(tb.ragged(lengths, start[low:high]), len(data) - 1)]
        joined[np.cumsum(lengths) - 1] = 32
        texts.append(b" " + joined.tobytes())
        ids.append(part["id"][row].as_py())
    for row, (lows, highs) in zip(flagged, _locate(ids, texts, passages) if flagged else [], strict=True):
        removed[rows[row]:rows[row + 1]] = _covered(rows[row + 1] - rows[row], lows, highs)

    keep = np.ones(len(data), bool)
    following = np.append(start[1:], len(data))
    following[rows[1:][np.diff(rows) > 0] - 1] = offsets[1:][np.diff(rows) > 0]
    keep[tb.ragged((following - start)[removed], start[removed])] = False
    kept = np.append(0, np.cumsum(keep))[offsets].astype(np.int32)
    total = np.append(0, np.cumsum(removed))[rows]
    return pa.RecordBatch.from_arrays(
        [part["id"], pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(kept), pa.py_buffer(data[keep])),
         pa.array(np.diff(rows)), pa.array(np.diff(total))], ["id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id",
                             text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``id_col``, ``text`` (what is left), ``n_words`` and ``n_removed`` per row.

    The columns named in ``keep`` follow unchanged.

    A word goes if a window of ``size`` words (at least 7) around it also starts
    in a document with a smaller id.  Texts without such words stay as they
    are, null texts become empty.  Rows without an id are left out.  Repeated
    rows have the same id, so they do not count as each other's copies; nor do
    different texts under one id.
    """
    if size < PHRASE_WORDS:
        raise ValueError(f"windows need at least {PHRASE_WORDS} words")
    tb.small_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("string").alias("text"),
                         F.hash(F.col(text_col).cast("string")).alias("mark"),
                         *[F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)]).where("id is not null")
    runs = recurring_windows(source.select("id", "mark", "text"), size).groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "count")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            cut = _cut(part, size)
            for k in range(len(keep)):
                cut = cut.append_column(f"kept_{k}", part[f"kept_{k}"])
            yield cut

    fields = ["id long", "text string", "n_words long", "n_removed long",
              *(f"kept_{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(keep))]
    cut = source.join(runs, ["id", "mark"], "left").mapInArrow(run, ", ".join(fields))
    return cut.withColumnsRenamed({"id": id_col, **{f"kept_{k}": c for k, c in enumerate(keep)}})


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of each document without passages of earlier ones."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))
