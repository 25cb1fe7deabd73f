"""Tables written under one root folder, replaced by snapshots, never deleted.

Every full rebuild of a table writes a new snapshot folder
``<root>/<table>/v<timestamp>-<id>`` and readers take the newest snapshot
whose write committed (Spark's ``_SUCCESS`` marker).  A rebuild therefore
replaces the table in full and atomically: a reader sees either the old or
the new snapshot, never a half-written one, and a job that dies mid-write
leaves the previous snapshot current.  Old snapshots stay until an operator
removes them under the site's retention policy; this library deletes
nothing.

Appended tables (raw loads, quarantines, merge deltas) are made of batches.
Every attempt to write a batch goes to a folder of its own under
``<root>/<table>/attempts``, and one small commit record under
``<root>/<table>/commits`` then publishes it.  Readers follow the records, so
what an interrupted attempt left behind never counts, and appending a batch
that already committed is a no-op.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UNSAFE = re.compile(r"[^A-Za-z0-9._-]")


def batch_id_for(text: str) -> str:
    """A folder-safe batch id for ``text`` (a file name or a load label)."""
    return _UNSAFE.sub("_", text)


class TableStore:
    """Snapshot and batch tables under ``root`` (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: dict[str, str] = {}

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _committed(self, path: str) -> bool:
        fs, hpath = self._path(f"{path}/_SUCCESS")
        return bool(fs.exists(hpath))

    def _children(self, path: str) -> list[str]:
        fs, hpath = self._path(path)
        if not fs.exists(hpath):
            return []
        return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath)
                      if status.isDirectory())

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def members(self, name: str) -> list[str]:
        """Names of the tables that are kept below ``name``."""
        return self._children(self.table_path(name))

    # -- snapshot tables -----------------------------------------------------
    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the new snapshot of ``name`` and return it re-read."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.table_path(name)}/v{stamp}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._latest[name] = path
        # Partition columns come back last; restore the written order.
        return self.spark.read.parquet(path).select(*df.columns)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables that don't depend on each other side by side.

        Small tables fill the executors that the last tasks of large ones leave idle.
        """
        with ThreadPoolExecutor(max(1, len(tables))) as pool:
            return dict(zip(tables, pool.map(self.write, tables.values(), tables), strict=True))

    def latest_path(self, name: str) -> str | None:
        if name in self._latest:
            return self._latest[name]
        base = self.table_path(name)
        for child in reversed(self._children(base)):
            if child.startswith("v") and self._committed(f"{base}/{child}"):
                self._latest[name] = f"{base}/{child}"
                return self._latest[name]
        return None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def read(self, name: str) -> DataFrame:
        """The newest committed snapshot of ``name``."""
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed snapshot under {self.root}")
        return self.spark.read.parquet(path)

    # -- appended tables -----------------------------------------------------
    def _commits(self, name: str) -> dict[str, str]:
        """Folder of each committed batch of ``name``, by batch id."""
        fs, folder = self._path(f"{self.table_path(name)}/commits")
        if not fs.exists(folder):
            return {}
        # A record is an empty file called <batch>@<attempt>; the first one by name counts.
        found: dict[str, str] = {}
        for record in sorted(str(status.getPath().getName()) for status in fs.listStatus(folder)):
            batch, _, attempt = record.rpartition("@")
            found.setdefault(batch, f"{self.table_path(name)}/attempts/{attempt}")
        return found

    def committed_batches(self, name: str) -> list[str]:
        return sorted(self._commits(name))

    def batch_path(self, name: str, batch: str) -> str:
        """Folder of one committed batch."""
        return self._commits(name)[batch_id_for(batch)]

    def append(self, df: DataFrame, name: str, batch: str) -> bool:
        """Append ``df`` as batch ``batch`` of ``name`` unless it already committed."""
        batch = batch_id_for(batch)
        if batch in self._commits(name):
            return False
        self._publish(df, name, batch)
        return True

    def _publish(self, df: DataFrame, name: str, batch: str, sources: DataFrame | None = None) -> None:
        attempt = uuid.uuid4().hex
        path = f"{self.table_path(name)}/attempts/{attempt}"
        df.write.parquet(path)
        if sources is not None:
            sources.write.parquet(f"{path}-sources")
        fs, record = self._path(f"{self.table_path(name)}/commits/{batch}@{attempt}")
        fs.create(record, False).close()

    def read_batches(self, name: str, schema=None) -> DataFrame | None:
        """All committed batches of ``name`` as one DataFrame (None when empty)."""
        paths = list(self._commits(name).values())
        if not paths:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # -- loads of sources ----------------------------------------------------
    def not_loaded(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """The rows of ``df`` whose source, named in ``column``, table ``name`` has not loaded."""
        paths = [f"{path}-sources" for path in self._commits(name).values()]
        return df.join(self.spark.read.parquet(*paths), column, "left_anti") if paths else df

    def append_load(self, df: DataFrame, sources: DataFrame, name: str) -> None:
        """Append the rows of new sources and list these as loaded, in one step.

        ``sources`` has one column with a row for each source, also for those
        without rows.  Sources that the table has loaded already are skipped.
        """
        column = sources.columns[0]
        sources = self.not_loaded(sources, name, column)
        if not sources.isEmpty():
            df = self.not_loaded(df, name, column) if column in df.columns else df
            self._publish(df, name, f"load-{uuid.uuid4().hex}", sources)
