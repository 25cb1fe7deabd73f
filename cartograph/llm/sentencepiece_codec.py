"""SentencePiece encoding and decoding of whole texts.

In models whose pieces never hold a whitespace marker behind another
character, merges cannot cross from one marked word into the next.  So a text
is cut into marked words, each distinct word of a slice of texts is segmented
once by the library, and the ids are joined back by position.  Results equal
those of ``SentencePieceProcessor.encode`` on the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm import textbuffers as tb
from cartograph.sources.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default the one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        return file.read()


class ChunkEncoder:
    """Encodes slices of texts through a table of their distinct marked words."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(len(self.processor))]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that cross whitespace markers")
        self.lone_marker = self.processor.piece_to_id(MARKER)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; null and empty texts have none."""
        if texts.null_count:
            texts = texts.fill_null("")
        data, offsets = tb.flat(pc.replace_substring(texts, MARKER, " "))
        space = data == 32
        cut = space.copy()  # the first space after another character opens a word
        cut[1:] &= ~space[:-1]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = False
        cuts = np.flatnonzero(cut)
        filled = offsets[:-1][np.diff(offsets) > 0]
        starts = np.sort(np.concatenate([filled, cuts + 1]), kind="stable")
        # A text that ends in its cut has an empty last word at the next text's start.
        rows = np.searchsorted(filled, cuts, "right") - 1
        words_of = np.bincount(np.searchsorted(offsets, filled, "right") - 1,
                               minlength=len(texts)).astype(np.int64)
        owner = np.searchsorted(offsets, filled, "right") - 1
        words_of += np.bincount(owner[rows], minlength=len(texts)) if len(cuts) else 0
        kept = data[~cut]
        bounds = np.append(starts - np.searchsorted(cuts, starts), len(kept))
        words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(kept))
        table = words.dictionary_encode()
        ids = self.processor.encode(table.dictionary.to_pylist(), num_threads=1)
        ids = [x or [self.lone_marker] for x in ids]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat_ids = np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum()))
        codes = table.indices.to_numpy()
        sizes = lengths[codes]
        values = flat_ids[tb.ragged(sizes, (np.cumsum(lengths) - lengths)[codes])]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(words_of))]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and ``ids`` (array of int) for every row of ``docs``.

    Null and empty texts give an empty array.  Repeated rows stay repeated and
    other columns are left out, whatever their names.
    """
    key = docs.schema[id_col].dataType
    tb.small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model)
        for part in tb.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part["id"], encoder.encode(part["text"])], ["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"id {key.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def _decoded(processor, ids: pa.ListArray) -> pa.Array:
    return pa.array([processor.decode(x) if x else "" for x in ids.to_pylist()], pa.string())


def round_trip(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``ids`` and the ``text`` that these decode to, in one pass.

    The same as :func:`decode` of :func:`encode`, with one Python worker for both.
    """
    key = docs.schema[id_col].dataType
    tb.small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model)
        for part in tb.slices(batches, "text", 1 << 20):
            ids = encoder.encode(part["text"])
            yield pa.RecordBatch.from_arrays([part["id"], ids, _decoded(encoder.processor, ids)],
                                             ["id", "ids", "text"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = source.mapInArrow(run, f"id {key.simpleString()}, ids array<int>, text string")
    return out.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Columns ``id_col``, ``ids_col`` and ``text``, decoded by the library.

    Null and empty id lists give an empty text.
    """
    key = encoded.schema[id_col].dataType
    tb.small_batches(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            row = 0
            while row < batch.num_rows:  # a bounded number of ids as Python objects
                sizes = np.cumsum(batch["ids"][row:].value_lengths().fill_null(0).to_numpy())
                step = max(1, int(np.searchsorted(sizes, 500_000)))
                part = batch.slice(row, step)
                yield pa.RecordBatch.from_arrays([part["id"], part["ids"], _decoded(processor, part["ids"])],
                                                 ["id", "ids", "text"])
                row += step

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    out = source.mapInArrow(run, f"id {key.simpleString()}, ids array<int>, text string")
    return out.withColumnsRenamed({"id": id_col, "ids": ids_col})


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for each document."""
    decoded = round_trip(read_table(spark, tables_dir, "documents"), read_model())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
