"""Web archives as seekable Zstandard bundles of WARC records.

A bundle is one archive file: records are grouped into independent frames, and
a skippable frame at the end holds a seek table with the sizes of all frames.
An index gives each record's frame and its place in the unpacked frame, so
that one record costs the reading of one frame.

Archives are kept as a table with a bundle per row, because Spark can write
and read that in every store and takes back what a lost task has written;
:func:`export_bundles` turns the rows into files.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize
from cartograph.session import shared_dir
from cartograph.sources.tables import read_table

REVISIT_FROM_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 8 << 20

# Numbers of the seekable format: skippable frame, seek table footer.
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1

ARCHIVE_SCHEMA = ("bundle string, data binary, "
                  "records array<struct<id: long, frame: int, start: long, length: long>>")
RECORD_SCHEMA = ("id long, record_type string, refers_to long, url string, payload binary, "
                 "payload_bytes long, payload_digest string")


def record_types(pages: DataFrame, at_least: int = REVISIT_FROM_BYTES) -> DataFrame:
    """``id``, ``digest``, ``n_bytes`` and ``refers_to`` of each page.

    ``refers_to`` is the smallest id among the pages of equal payload, for the
    others of them, if the payload has ``at_least`` bytes.
    """
    digests = materialize(pages.select("id", F.sha2("payload", 256).alias("digest"),
                                       F.octet_length("payload").cast("long").alias("n_bytes")).distinct())
    first = (digests.where(F.col("n_bytes") >= at_least).groupBy("digest")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    return digests.join(first.select("digest", "first"), "digest", "left").select(
        "id", "digest", "n_bytes", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))


def format_record(page_id: int, url: str | None, payload: bytes | None, digest: str, size: int,
                  refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit without."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Payload-Length", str(size))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = http + (payload or b"") if refers_to is None else http
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at ``start`` as a row of ``RECORD_SCHEMA``, and where it ends."""
    middle = data.index(b"\r\n\r\n", start)
    lines = data[start:middle].decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no WARC record at byte {start}")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    body, size = middle + 4, int(fields["Content-Length"])
    row = {"id": int(fields["WARC-Record-ID"][10:-1]), "record_type": fields["WARC-Type"],
           "refers_to": None, "url": fields.get("WARC-Target-URI"), "payload": None,
           "payload_bytes": int(fields["WARC-Payload-Length"]),
           "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}
    if row["record_type"] == "revisit":
        row["refers_to"] = int(fields["WARC-Refers-To"][10:-1])
    else:
        row["payload"] = data[data.index(b"\r\n\r\n", body) + 4:body + size]
        row["payload_bytes"] = len(row["payload"])
        if hashlib.sha256(row["payload"]).hexdigest() != row["payload_digest"]:
            raise ValueError(f"the payload of record {row['id']} does not have its digest")
    return row, body + size + 4


class BundleWriter:
    """Packs records into frames and closes the bundle with a seek table."""

    def __init__(self, frame_bytes: int = FRAME_BYTES) -> None:
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.open, self.frames, self.sizes, self.records = bytearray(), [], [], []
        self.packed = 0

    def add(self, page_id: int, record: bytes) -> None:
        self.records.append({"id": page_id, "frame": len(self.frames), "start": len(self.open),
                             "length": len(record)})
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            frame = self.compressor.compress(bytes(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), len(self.open)))
            self.packed += len(frame)
            self.open = bytearray()

    def finish(self) -> bytes:
        self._close_frame()
        entries = b"".join(struct.pack("<II", *size) for size in self.sizes)
        table = entries + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        return b"".join(self.frames) + struct.pack("<II", _SKIPPABLE, len(table)) + table


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the table at the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the bundle does not end in a seek table")
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        frames.append((start, packed))
        start += packed
    return frames


def read_frame(bundle: bytes, frame: int) -> bytes:
    start, size = seek_table(bundle)[frame]
    return zstandard.ZstdDecompressor().decompress(memoryview(bundle)[start:start + size])


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each page to the archive table ``path``.

    Null payloads are empty.  Of pages with equal payloads of at least 100
    bytes all but the one of the smallest id become revisits of it.  Rows
    without an id are left out; each repeated row gives a record.
    """
    payload = F.coalesce(F.encode(F.col(payload_col).cast("string"), "UTF-8"), F.lit(b""))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         payload.alias("payload")).where("id is not null")
    types = record_types(pages)
    records = (pages.withColumn("digest", F.sha2("payload", 256)).join(types, ["id", "digest"])
               .select("id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                       "digest", "n_bytes", "refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, writer = TaskContext.get().partitionId(), 0, BundleWriter()

        def bundle() -> pa.RecordBatch:
            data = writer.finish()
            schema = pa.list_(pa.struct([("id", pa.int64()), ("frame", pa.int32()),
                                         ("start", pa.int64()), ("length", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{task:06d}-{made:06d}.warc.zst"]), pa.array([data], pa.binary()),
                 pa.array([writer.records], schema)], ["bundle", "data", "records"])

        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                for row in batch.slice(low, 256).to_pylist():
                    writer.add(row["id"], format_record(row["id"], row["url"], row["payload"], row["digest"],
                                                        row["n_bytes"], row["refers_to"], date))
                    if writer.packed >= BUNDLE_BYTES:
                        yield bundle()
                        made, writer = made + 1, BundleWriter()
        if writer.records:
            yield bundle()

    # Bundles are compressed already.
    records.mapInArrow(run, ARCHIVE_SCHEMA).write.option("compression", "none").parquet(path)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])
    return pa.RecordBatch.from_pylist(rows, schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive table, frame by frame (see ``RECORD_SCHEMA``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"]:
                bundle = data.as_py()
                for frame in range(len(seek_table(bundle))):
                    unpacked, at, rows = read_frame(bundle, frame), 0, []
                    while at < len(unpacked):
                        row, at = parse_record(unpacked, at)
                        rows.append(row)
                    yield _rows(rows)

    return spark.read.parquet(path).select("data").mapInArrow(run, RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """The records of the ids in the first column of ``ids``, unpacking only their frames."""
    archive = spark.read.parquet(path)
    index = archive.select("bundle", F.explode("records").alias("record")).select("bundle", "record.*")
    wanted = (index.join(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "id")
              .groupBy("bundle").agg(F.collect_list(F.struct("frame", "start")).alias("places")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                frames: dict[int, list[int]] = {}
                for place in row["places"]:
                    frames.setdefault(place["frame"], []).append(place["start"])
                for frame, starts in frames.items():
                    unpacked = read_frame(row["data"], frame)
                    yield _rows([parse_record(unpacked, start)[0] for start in starts])

    return archive.select("bundle", "data").join(wanted, "bundle").drop("bundle").mapInArrow(run, RECORD_SCHEMA)


def export_bundles(spark: SparkSession, path: str, folder: str) -> None:
    """Write each bundle of an archive table to a file in ``folder``.

    ``folder`` is a URI that pyarrow can open on every executor.
    """

    def save(rows: Iterable) -> None:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        for row in rows:
            with store.open_output_stream(f"{root}/{row['bundle']}", compression=None) as file:
                file.write(row["data"])

    spark.read.parquet(path).select("bundle", "data").foreachPartition(save)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back."""
    path = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
