"""Finding documents with the same text, white space aside.

The texts without white space go into an extendible-hash index in the session's
shared folder.  A directory maps the leading bits of a text's digest to buckets:
it starts with one bucket and doubles while any holds more text than a task
should read, so every bucket is a range of digests with about as much text as the
others.  One task owns a bucket.  It chains the texts of equal digest and compares
their bytes.  A chain of more texts than :data:`CHAIN_TEXTS` is cut into pages with
tasks of their own, whose remaining texts meet in the next step.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions.joins import broadcast_if_small
from cartograph.functions.materialize import materialize
from cartograph.llm import textbuffers as tb
from cartograph.session import shared_dir
from cartograph.sources.tables import read_table

BUCKET_BYTES = 32 << 20
CHAIN_TEXTS = 1_000
_MOST_DEPTH = 16
_SLICE_BYTES = 8 << 20
_ROWS_PER_TASK = 1 << 40
_CHAINS_PER_BATCH = 4_000

# Of equal texts the one of the largest ``best`` stays: most characters, then
# smallest id; rows without an id come last.
_BEST = "struct<chars: long, place: long, row: long>"
_ENTRY = f"row long, key long, text binary, copies long, best {_BEST}"


def text_rows(docs: DataFrame) -> DataFrame:
    """A row per document: ``row``, ``id``, ``sha``, ``entry`` and, for some, the text.

    Each task compares the texts of a few megabytes at a time.  The first of equal
    ones is their entry in the index, with their number (``copies``) and the best
    of them; the others only name its ``row``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() * _ROWS_PER_TASK
        for part in tb.slices(batches, "text", _SLICE_BYTES):
            yield _compared(part, row)
            row += part.num_rows

    return docs.mapInArrow(run, f"{_ENTRY}, id long, sha binary, entry long")


def _compared(part: pa.RecordBatch, row: int) -> pa.RecordBatch:
    data, offsets = tb.flat(part["text"])
    kept, bounds = tb.without_spaces(data, offsets)
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # a character has one byte that begins it
    chars = np.diff(begins[offsets]).tolist()
    view, first, digests = memoryview(kept.tobytes()), {}, []
    entry = np.zeros(part.num_rows, np.int64)
    copies: list[int | None] = [None] * part.num_rows
    best: list[tuple | None] = [None] * part.num_rows
    texts: list[memoryview | None] = [None] * part.num_rows
    for k, (low, high, i) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(),
                                           part["id"].to_pylist(), strict=True)):
        text = view[low:high]
        at = first.setdefault(text, k)
        if at == k:
            digests.append(sha256(text).digest())
            copies[k], texts[k], best[k] = 0, text, (-1, 0, 0)
        else:
            digests.append(digests[at])
        entry[k] = row + at
        copies[at] += 1
        place = -(2**63) if i is None else -1 - i
        best[at] = max(best[at], (chars[k], place, -row - k))
    names = ("chars", "place", "row")
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(row, row + part.num_rows)),
         pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()),
         pa.array(texts, pa.binary()), pa.array(copies, pa.int64()),
         pa.array([b and dict(zip(names, b, strict=True)) for b in best],
                  pa.struct([(n, pa.int64()) for n in names])),
         part["id"], pa.array(digests, pa.binary()), pa.array(entry)],
        ["row", "key", "text", "copies", "best", "id", "sha", "entry"])


def bucket_depths(sizes: np.ndarray, most: int) -> np.ndarray:
    """How many leading bits tell the bucket of each cell of the full directory.

    ``sizes`` has the bytes of each cell, a power of two of them.  The directory
    doubles until no bucket has more than ``most`` bytes or each is one cell.
    """
    depths, depth = np.zeros(len(sizes), np.int64), 0
    while 1 << depth < len(sizes):
        buckets = sizes.reshape(1 << depth, -1)
        overfull = buckets.sum(axis=1) > most
        if not overfull.any():
            break
        depth += 1
        depths.reshape(buckets.shape)[overfull] = depth
    return depths


def _cell(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth).cast("int") if depth else F.lit(0)


def directory(entries: DataFrame) -> DataFrame:
    """The bucket of each cell of digests: ``cell``, ``bucket``.  At most 65,536 rows."""
    cells = entries.groupBy(_cell(_MOST_DEPTH).alias("cell")).agg(F.sum(F.octet_length("text"))).collect()
    sizes = np.zeros(1 << _MOST_DEPTH, np.int64)
    for cell, size in cells:
        sizes[cell] = size
    spare = _MOST_DEPTH - bucket_depths(sizes, max(BUCKET_BYTES, int(sizes.sum()) >> (_MOST_DEPTH - 2)))
    number = np.arange(len(sizes))
    rows = list(zip(number.tolist(), (number >> spare << spare).tolist(), strict=True))
    return entries.sparkSession.createDataFrame(rows, "cell int, bucket int")


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join equal texts of sorted entries: each row with its head, and the heads' sums."""
    here, chain, done = None, {}, []
    for batch in batches:
        texts, where = batch["text"], list(zip(batch["key"].to_pylist(), batch["page"].to_pylist(), strict=True))
        rest = zip(batch["row"].to_pylist(), batch["copies"].to_pylist(), batch["best"].to_pylist(),
                   batch["pages"].to_pylist(), strict=True)
        for k, (row, copies, best, pages) in enumerate(rest):
            if where[k] != here:
                done += chain.values()
                here, chain = where[k], {}
                if len(done) >= _CHAINS_PER_BATCH:
                    yield _heads(done)
                    done = []
            text = texts[k].as_py()
            held = chain.setdefault(text, [here[0], text if pages > 1 else None, 0, best, []])
            held[2] += copies
            held[3] = max(held[3], best, key=lambda b: (b["chars"], b["place"], b["row"]))
            held[4].append(row)
    yield _heads(done + list(chain.values()))


def _heads(chains: list[list]) -> pa.RecordBatch:
    rows = []
    for key, text, copies, best, members in chains:
        rows += [(row, key, text if row == members[0] else None, copies, best, members[0]) for row in members]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(),
             pa.struct([(n, pa.int64()) for n in ("chars", "place", "row")]), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                      ["row", "key", "text", "copies", "best", "head"])


def equal_texts(entries: DataFrame, folder: str) -> DataFrame:
    """``row``, ``copies`` and ``best`` of all entries with the same text, for each entry."""
    spark, steps = entries.sparkSession, []
    buckets = F.broadcast(directory(entries))
    while True:
        chains = materialize(entries.groupBy("key").count().where(F.col("count") > CHAIN_TEXTS).select(
            "key", F.ceil(F.col("count") / CHAIN_TEXTS).alias("pages")))
        paged = (entries.withColumn("cell", _cell(_MOST_DEPTH)).join(buckets, "cell")
                 .join(broadcast_if_small(chains), "key", "left").withColumn("pages", F.coalesce("pages", F.lit(1)))
                 .withColumn("page", F.pmod(F.xxhash64("row"), "pages")))
        owned = paged.repartition("bucket", "page").sortWithinPartitions("key", "page", "row")
        path = f"{folder}/chains-{len(steps)}"
        owned.select("row", "key", "text", "copies", "best", "page", "pages").mapInArrow(
            _chained, f"{_ENTRY}, head long").write.parquet(path)
        steps.append(spark.read.parquet(path))
        entries = steps[-1].where("text is not null").drop("head")
        if entries.isEmpty():
            break
    found = steps.pop().select("row", "copies", "best")
    while steps:
        later = found.select(F.col("row").alias("head"), F.col("copies").alias("all"), F.col("best").alias("top"))
        found = steps.pop().join(later, "head", "left").select(
            "row", F.coalesce("all", "copies").alias("copies"), F.coalesce("top", "best").alias("best"))
    return found


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document of each group with the same text stays.

    Texts are the same if they are equal without spaces and the controls 0x09 to
    0x0D.  Null counts as empty.  Columns: ``id_col``, ``keep_id`` (the document
    that stays: most characters, then smallest id), ``group_size``, ``kept`` and
    ``sha256`` of the text without white space.  Every row is a document of its
    own, also where ids repeat or are null, and one row of a group is kept.
    """
    spark = docs.sparkSession
    tb.small_batches(spark)
    folder = f"{shared_dir(spark)}/texts-{uuid.uuid4().hex}"
    text_rows(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
              ).write.parquet(f"{folder}/index")
    rows = spark.read.parquet(f"{folder}/index")
    groups = equal_texts(rows.where("text is not null").select("row", "key", "text", "copies", "best"), folder)
    keep_id = F.when(F.col("best.place") > -2**63, -1 - F.col("best.place"))
    return rows.select("entry", "id", "sha", F.col("row").alias("own")).join(
        groups.withColumnRenamed("row", "entry"), "entry").select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("own") == -F.col("best.row")).alias("kept"), F.lower(F.hex("sha")).alias("sha256"))


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document, and whether it stays."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("sha256", "text_sha256")
