"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform)
turns unit vectors, and the signed axis nearest to the result is their hash.
Two such hashes name a cell of a table.  A query probes the cells whose axes
are nearest to it in each table, and all vectors found are ranked by their
exact inner product.

Hashes tell directions only, so vectors are searched in bands of similar
length, where the largest inner products belong to near directions.  Bands of
few vectors are searched whole.

Vectors are dealt into parts, each with tables of its own, and queries into
blocks.  One task searches one part for one block, so a vector is sent once per
block of queries and a query once per part.

The share of cells that is probed sets recall: with 12 tables and 2.5 % of the
cells, 96 % of the 20 nearest of 50,000 directions without any clusters were
found.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from cartograph.functions.materialize import materialize
from cartograph.llm.grouping import map_groups
from cartograph.sources.tables import read_table

TABLES = 12
PROBED_SHARE = 0.025
CELL_VECTORS = 25
WHOLE_VECTORS = 500
PARTS = 16  # of a table whose parts are neither small nor full
PART_VECTORS = 8_192
PART_VALUES = 1 << 22
BLOCK_QUERIES = 16_384


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the width is a power of 2."""
    count, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        step *= 2
    return rows.reshape(count, width) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytope:
    """Hash tables over the directions of vectors of ``dims`` components."""

    dims: int
    second: int
    probes: int

    @classmethod
    def of(cls, dims: int, total: int, probed_share: float) -> CrossPolytope:
        """Tables for ``total`` vectors, of which each query meets about ``probed_share``."""
        second, width = 1, 1 << dims.bit_length()
        while 2 * width * 2 * second * CELL_VECTORS < total and second < width:
            second *= 2
        cells = 2 * width * 2 * second
        probes = max(math.ceil(cells * probed_share), math.ceil(cells * min(1.0, WHOLE_VECTORS / max(total, 1))))
        return cls(dims, second, min(cells, probes))

    @property
    def width(self) -> int:
        return 1 << self.dims.bit_length()

    @property
    def cells(self) -> int:
        return 2 * self.width * 2 * self.second

    def nearness(self, units: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Projections on the signed axes of the two hashes of ``table``."""
        signs = np.random.default_rng(1_000 + table).choice([-1.0, 1.0], (2, 3, self.width))
        out = []
        for turn, width in ((signs[0], self.width), (signs[1], self.second)):
            rotation = np.eye(self.dims, self.width)
            for flips in turn:
                rotation = hadamard(rotation * flips)
            rotated = units @ rotation[:, :width]
            out.append(np.concatenate([rotated, -rotated], axis=1))
        return out[0], out[1]

    def cell(self, units: np.ndarray, table: int) -> np.ndarray:
        first, second = self.nearness(units, table)
        return first.argmax(axis=1) * 2 * self.second + second.argmax(axis=1)

    def probed(self, units: np.ndarray, table: int) -> np.ndarray:
        """For each query and cell, whether it is one of the ``probes`` nearest by what its axes fall short."""
        short = [(n.max(axis=1, keepdims=True) - n) ** 2 for n in self.nearness(units, table)]
        total = (short[0][:, :, None] + short[1][:, None, :]).reshape(len(units), -1)
        out = np.zeros(total.shape, bool)
        np.put_along_axis(out, np.argpartition(total, self.probes - 1, axis=1)[:, :self.probes], True, axis=1)
        return out


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, dims).astype(np.float64)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, and the power of two nearest to the length of each vector."""
    top = np.abs(vectors).max(axis=1, keepdims=True)
    units = vectors / top
    length = np.linalg.norm(units, axis=1, keepdims=True)
    return units / length, np.round(np.log2(top) + np.log2(length)).astype(int).ravel()


def _nearest(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` largest scores, ties by smaller id."""
    kept = np.arange(len(ids))
    if len(ids) > count:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return kept[np.lexsort((ids[kept], -scores[kept]))[:count]]


def _search_part(table: pa.Table, dims: int, count: int, tables: int, probed_share: float) -> pa.RecordBatch | None:
    """The nearest vectors of one part for each query of one block."""
    is_query = table["is_query"].to_numpy()
    queries, rows = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
    if not len(queries) or not len(rows):
        return None
    ids, vectors = rows["vid"].to_numpy(), _matrix(rows["vector"], dims)
    units, lengths = _directions(vectors)
    searched = np.zeros(len(ids), bool)  # whole, for every query
    bands = []
    for length, total in zip(*np.unique(lengths, return_counts=True), strict=True):
        at = np.flatnonzero(lengths == length)
        if total <= WHOLE_VECTORS:
            searched[at] = True
        else:
            hashing = CrossPolytope.of(dims, total, probed_share)
            bands.append((at, hashing, [hashing.cell(units[at], t) for t in range(tables)]))
    asked, wanted = queries["vid"].to_numpy(), _matrix(queries["vector"], dims)
    found_ids, found_scores = [], []
    for low in range(0, len(asked), 256):
        some = wanted[low:low + 256]
        directions = _directions(some)[0]
        probed = [[hashing.probed(directions, t) for t in range(tables)] for _, hashing, _ in bands]
        for number, query in enumerate(some):
            met = searched.copy()
            for (at, _, cells), probes in zip(bands, probed, strict=True):
                hit = np.zeros(len(at), bool)
                for cell, probe in zip(cells, probes, strict=True):
                    hit |= probe[number][cell]
                met[at] = hit
            near = np.flatnonzero(met)
            scores = vectors[near] @ query
            best = _nearest(ids[near], scores, count)
            found_ids.append(ids[near][best])
            found_scores.append(scores[best])
    return _answers(asked.tolist(), found_ids, found_scores)


def _answers(asked: list[int], ids: list[np.ndarray], scores: list[np.ndarray]) -> pa.RecordBatch | None:
    if not asked:
        return None
    ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(asked, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
         pa.ListArray.from_arrays(ends, np.concatenate(scores))], ["query", "ids", "scores"])


def _merge(table: pa.Table, count: int) -> pa.RecordBatch | None:
    """The nearest of the answers of all parts to one query."""
    ids = np.concatenate([x.values.to_numpy() for x in table["ids"]])
    scores = np.concatenate([x.values.to_numpy() for x in table["scores"]])
    best = _nearest(ids, scores, count)
    return _answers([table["query"][0].as_py()], [ids[best]], [scores[best]])


def deal_pairwise(entries: DataFrame, queries: DataFrame, parts: int, blocks: int) -> DataFrame:
    """Deal entries into parts and queries into blocks, so that each pair meets in one ``part`` and ``block``."""
    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vid"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    return entries.select("vid", "vector", F.lit(False).alias("is_query"), dealt(parts).alias("part"),
                          each(blocks).alias("block")).unionByName(
        queries.select("vid", "vector", F.lit(True).alias("is_query"), each(parts).alias("part"),
                       dealt(blocks).alias("block")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = TABLES,
                       probed_share: float = PROBED_SHARE) -> DataFrame:
    """The ``count`` vectors of largest inner product found for each query.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.  A query
    is not its own neighbour; ties go to the smaller id.  Both tables have
    ``id_col`` and ``vector_col``.  Rows take no part if their id is null or
    their vector is null, zero, holds null or non-finite components, or is not
    of the most frequent length.  A repeated row counts once.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        top = F.array_max(F.transform(vector, F.abs))  # NaN counts as the largest
        return (df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
                .where(F.col("id").isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
                .where((top > 0) & (top < float("inf"))).distinct())

    rows = usable(vectors)
    lengths = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    if most is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"),
                           F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    # Equal vectors are one entry with the smallest ids that can reach a result.
    first = Window.partitionBy("vector").orderBy("id")
    entries = materialize(rows.where(F.size("vector") == most["dims"])
                          .withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1)
                          .groupBy("vector").agg(F.min("id").alias("vid"), F.collect_list("id").alias("members")))
    asked = usable(queries).where(F.size("vector") == most["dims"])
    distinct = materialize(asked.groupBy("vector").agg(F.min("id").alias("vid")))
    dims, wanted = most["dims"], count + 1
    total = entries.count()
    most_vectors = max(PART_VECTORS, PART_VALUES // dims)
    parts = math.ceil(total / min(most_vectors, max(PART_VECTORS, total // PARTS)))
    blocks = math.ceil(max(distinct.count(), 1) / BLOCK_QUERIES)
    together = deal_pairwise(entries, distinct, parts, blocks)
    narrow = all(df.schema[vector_col].dataType.elementType == FloatType() for df in (vectors, queries))
    if narrow:  # half the bytes of the same numbers
        together = together.withColumn("vector", F.col("vector").cast("array<float>"))
    schema = "query long, ids array<long>, scores array<double>"
    found = map_groups(together, ["part", "block"], lambda t: _search_part(t, dims, wanted, tables, probed_share),
                       schema, partitions=4 * parts * blocks)
    merged = map_groups(found, ["query"], lambda t: _merge(t, wanted), schema)

    hits = (merged.select("query", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
            .select("query", F.col("hit.ids").alias("vid"), F.col("hit.scores").alias("score"))
            .join(entries.select("vid", "members"), "vid")
            .select("query", F.explode("members").alias("found"), "score"))
    place = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    hits = hits.withColumn("place", F.row_number().over(place)).where(F.col("place") <= count + 1)
    asked = asked.join(distinct.withColumnRenamed("vid", "query"), "vector").select("id", "query")
    nearest = Window.partitionBy("query_id").orderBy("place")
    return (hits.join(asked, "query").where("found <> id")
            .select(F.col("id").alias("query_id"), "place", F.col("found").alias(id_col), "score")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
            .select("query_id", "rank", id_col, "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by id."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0))
