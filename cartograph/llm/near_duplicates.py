"""Near-duplicate documents by min-max hashing of word shingles.

Under each permutation of the shingles both the smallest and the largest
value are kept, so that half the hash evaluations fill the signature.  Values
of different permutations form bands.  Documents that agree in a band are
compared on their full shingle sets, so links are exact; the number of bands
is such that a pair at the threshold is missed once in a million times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize
from cartograph.llm import textbuffers as tb
from cartograph.llm.components import connected_components
from cartograph.llm.grouping import map_groups
from cartograph.sources.tables import read_table

BAND_ROWS = 5
MISSED = 1e-6
BLOCK_DOCS = 512
_CELLS = 4 << 20


def band_count(percent: int) -> int:
    """Bands that miss a pair of ``percent`` similarity with a chance of ``MISSED``."""
    count = math.log(MISSED) / math.log1p(-(percent / 100) ** BAND_ROWS)
    return 2 * math.ceil(count / 2)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their offsets by text.

    Words are runs of characters other than space and 0x09 to 0x0D, with A to Z
    in lower case.  A text of fewer than ``size`` words has one shingle, a text
    without words none.
    """
    data, offsets = tb.flat(texts)
    data = tb.lower_ascii(data)
    start, end, rows = tb.word_spans(data, offsets)
    words = tb.word_hashes(data, start, end)
    windows = tb.window_hashes(words, size)
    sets = []
    for low, high in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if high - low >= size:
            sets.append(np.unique(windows[low:high - size + 1]))
        elif high > low:
            sets.append(tb.window_hashes(words[low:high], high - low) + np.uint64(high - low))
        else:
            sets.append(words[:0])
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([words[:0], *sets]), np.append(0, np.cumsum(lengths))


def band_keys(hashes: np.ndarray, offsets: np.ndarray, bands: int) -> np.ndarray:
    """A key per text and band; texts without shingles get zeros."""
    filled = np.flatnonzero(np.diff(offsets))
    keys = np.zeros((len(offsets) - 1, bands), np.uint64)
    factors = np.random.default_rng(7).integers(0, 2**63, bands // 2 * BAND_ROWS, dtype=np.uint64)
    for at, factor in enumerate(factors):
        values = tb.mixed(hashes ^ factor) if len(hashes) else hashes
        band = at // BAND_ROWS
        for column, extreme in ((band, np.minimum), (band + bands // 2, np.maximum)):
            if len(filled):
                found = extreme.reduceat(values, offsets[filled])
                keys[filled, column] = tb.mixed(keys[filled, column] + found)
    return keys


def signatures(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """id, shingle count, digest of the set (two longs) and band keys of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text", 2 << 20):
            hashes, offsets = shingle_sets(part["text"], size)
            sums = [np.append(np.uint64(0), np.cumsum(v)) for v in (hashes, tb.mixed(hashes + np.uint64(1)))]
            keys = band_keys(hashes, offsets, bands)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.diff(offsets)),
                 *(pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums),
                 lists.cast(pa.list_(pa.int64()))], ["id", "n", "d1", "d2", "bands"])

    return docs.mapInArrow(run, "id long, n long, d1 long, d2 long, bands array<long>")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set on the left with each on the right."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    shared = np.bincount(column) > 1
    rank = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    step = max(1, _CELLS // (len(left) + len(right)))
    for low in range(0, int(shared.sum()), step):  # a bounded number of shingles at a time
        a, b = np.searchsorted(column, [low, low + step])
        cells = np.zeros((len(left) + len(right), step), np.float32)
        cells[row[a:b], column[a:b] - low] = 1
        out += cells[:len(left)] @ cells[len(left):].T
    return out


def _links(table: pa.Table, size: int, percent: int) -> pa.RecordBatch | None:
    """Links among the documents of two blocks, thinned out to a spanning forest."""
    table = table.combine_chunks()
    ids, block = table["id"].to_numpy(), table["block"].to_numpy()
    sets = []
    for part in tb.slices(table.to_batches(), "text"):
        hashes, offsets = shingle_sets(part["text"], size)
        sets += np.split(hashes, offsets[1:-1])
    first = np.flatnonzero(block == table["left"][0].as_py())
    second = np.flatnonzero(block == table["right"][0].as_py())
    if not len(first) or not len(second):
        return None
    common = _common([sets[i] for i in first], [sets[i] for i in second])
    sizes = np.array([len(s) for s in sets], np.float64)
    union = sizes[first][:, None] + sizes[second][None, :] - common
    a, b = np.nonzero(100.0 * common >= percent * union)
    a, b = first[a], second[b]
    label = np.arange(len(ids))
    while True:  # spread the smallest position along the links
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            break
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])


def candidate_groups(classes: DataFrame) -> DataFrame:
    """Groups of classes that agree in a band: leader, id.

    A bucket belongs to its smallest id.  Buckets with the same smallest id
    are one group, so a large group of copies is compared once, not per band.
    """
    keys = classes.select("id", F.posexplode("bands").alias("band", "key"))
    buckets = keys.groupBy("band", "key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    return (keys.join(buckets.where("leader < last"), ["band", "key"])
            .select("leader", "id").distinct())


def confirmed_links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links of enough similarity that span the linked parts of each group: a, b.

    Groups are cut into blocks and each pair of blocks is compared in one task,
    so that no task holds more than two blocks.
    """
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    placed = (groups.join(blocks, "leader")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("leader", "id", "block", F.least("block", "other").alias("left"),
                      F.greatest("block", "other").alias("right")))
    texts = docs.join(placed, "id")
    return map_groups(texts, ["leader", "left", "right"], lambda t: _links(t, size, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Columns ``id_col``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` of their union.  ``component_id`` is the smallest id that
    a document reaches over links, and the document with that id is kept.
    Texts that are null or without words have no shingles and no links.  Rows
    without an id are left out, repeated rows stay repeated, and other columns
    do not matter.
    """
    tb.small_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("string").alias("text")).where("id is not null")
    signed = materialize(signatures(source, size, band_count(percent)))
    # Texts with equal sets are one class, named by its smallest id.
    classes = signed.where("n > 0").groupBy("n", "d1", "d2").agg(
        F.min(F.struct("id", "bands")).alias("first")).select("n", "d1", "d2", "first.*")
    classes = materialize(classes)
    groups = materialize(candidate_groups(classes.select("id", "bands")))
    found = connected_components(confirmed_links(source, groups, size, percent))
    classes = classes.select("n", "d1", "d2", F.col("id").alias("first")).join(
        found.select(F.col("id").alias("first"), "component"), "first", "left")
    return (signed.select("id", "n", "d1", "d2").join(classes, ["n", "d1", "d2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=85)
