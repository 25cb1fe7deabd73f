"""Dealing documents to shards so that linked ones stay together and sizes stay even.

The groups of linked documents are laid in line, one after another, and the line
is cut into shards of even counts, so that each cut parts one group at most.
Large groups come first and fill shards; small ones are spread over the rest,
and those that a cut parts move together wherever a shard has room.  Documents
without links then fill the shards.  Everything is built-in DataFrame functions
on narrow rows; texts are read once.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize
from cartograph.sources.tables import read_table

ROW_BYTES = 16
_PIECES = 64
_LARGE_PER_SHARD = 8


def ranked(rows: DataFrame, group: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Number the rows of each group from 0 in a fixed order, without a task per group.

    Each group is cut into pieces by a checksum of ``order``.  A window numbers
    the rows of a piece, and the sizes of the pieces before it are added.
    """
    piece = F.pmod(F.xxhash64(*order), F.lit(_PIECES)).cast("int")
    rows = rows.withColumn("_piece", piece)
    sizes = rows.groupBy(*group, "_piece").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_piece").alias("_of"),
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_piece").orderBy(*order)
    match = F.col("_piece") == F.col("_of")
    for column in group:
        match &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    numbered = rows.withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(sizes), match)  # at most groups x pieces rows
            .withColumn(name, F.col("_before") + F.col("_row"))
            .drop("_piece", "_of", "_before", "_row", *[f"_{c}" for c in group]))


def _in_line(groups: DataFrame, large: int) -> DataFrame:
    """Add ``offset``, the rows of all groups before each; groups over ``large`` rows come first."""
    piece = F.when(F.col("copies") > large, -1).otherwise(F.pmod(F.xxhash64("key"), F.lit(_PIECES))).cast("int")
    groups = groups.withColumn("piece", piece)
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (groups.groupBy("piece").agg(F.sum("copies").alias("rows"))  # a row per piece
              .select("piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("piece").orderBy(F.desc("copies"), "key").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("start") + F.coalesce(F.sum("copies").over(within), F.lit(0))
    return groups.join(F.broadcast(starts), "piece").select("key", "copies", offset.alias("offset"))


def _shard_at(slot: Column, ends: list[int]) -> Column:
    """The shard of a place in line, where shards end before ``ends``."""
    bounds = F.array(*[F.lit(e).cast("long") for e in ends])
    return F.size(F.filter(bounds, lambda e: e <= slot))


def reunited(parted: dict[int, dict[int, int]], room: list[int]) -> dict[int, int]:
    """New shards of groups that lie in several (``parted``: rows by shard), as far as there is room.

    A group goes where most of it is already.  Each move makes room elsewhere, so
    groups are tried again until none fits any more.  Updates ``room``.
    """
    moved: dict[int, int] = {}
    while True:
        before = len(moved)
        for group, held in sorted(parted.items()):
            size = sum(held.values())
            fits = [s for s in range(len(room)) if room[s] + held.get(s, 0) >= size]
            if group in moved or not fits:
                continue
            moved[group] = max(fits, key=lambda s: (held.get(s, 0), room[s]))
            for shard, rows in held.items():
                room[shard] += rows
            room[moved[group]] -= size
        if len(moved) == before:
            return moved


def deal(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows of ``key`` (equal for linked rows), ``id`` and ``tie``.

    The numbers of rows in the shards differ by one at most, and slots count
    from 0 without gaps in each shard.  ``tie`` orders rows of equal id.  A
    null key links to nothing.
    """
    rows = rows.withColumn("all", F.lit(0))
    total = rows.count()
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    ends = list(accumulate(capacity))
    large = max(1, total // (_LARGE_PER_SHARD * shards))
    groups = rows.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1 and key is not null")
    groups = materialize(_in_line(groups, large))
    size = F.col("copies")
    linked, filling = groups.agg(F.coalesce(F.sum(size), F.lit(0)),
                                 F.coalesce(F.sum(F.when(size > large, size)), F.lit(0))).first()

    # There are few large groups, but one of them may hold most rows.
    columns = ["key", "id", "tie", "all"]
    few = F.broadcast(groups.where(size > large).select("key", "offset"))
    rest = rows.join(few, "key", "left_anti")
    many = rest.join(groups.where(size <= large).select("key", "offset"), "key")
    place = Window.partitionBy("key").orderBy("id", "tie")
    placed = ranked(rows.join(few, "key"), ["key"], ["id", "tie"]).select(*columns, "offset", "rank").union(
        many.withColumn("rank", F.row_number().over(place) - 1).select(*columns, "offset", "rank"))
    at = F.col("offset") + F.col("rank")
    spread = F.expr(f"{filling}L + (offset + rank - {filling}L) * {total - filling}L div {max(1, linked - filling)}L")
    placed = materialize(placed.withColumn("shard", _shard_at(F.when(at < filling, at).otherwise(spread), ends)))

    load = {r[0]: r[1] for r in placed.groupBy("shard").count().collect()}  # one row per shard
    room = [capacity[shard] - load.get(shard, 0) for shard in range(shards)]
    held = placed.groupBy("offset", "shard").agg(F.count("*").alias("n"))
    held = held.groupBy("offset").agg(F.collect_list(F.struct("shard", "n")).alias("held")).where(F.size("held") > 1)
    moved = reunited({r[0]: dict(r[1]) for r in held.collect()}, room)  # less than one group per shard
    if moved:
        homes = F.create_map(*[F.lit(x).cast("long") for move in moved.items() for x in move])
        placed = placed.withColumn("shard", F.coalesce(
            F.try_element_at(homes, F.col("offset")).cast("int"), F.col("shard")))
    placed = placed.select(*columns, "shard")
    alone = rest.join(groups.select("key"), "key", "left_anti")
    filled = ranked(alone.select(columns), ["all"], ["id", "tie"])
    filled = filled.withColumn("shard", _shard_at(F.col("rank"), list(accumulate(room)))).select(placed.columns)
    return ranked(placed.union(filled), ["shard"], ["id", "tie"], "slot").drop("all")


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Deal documents to ``shards`` shards with equal texts together where they fit.

    Returns ``id_col``, ``size`` (bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot`` for every row, repeated rows and null ids included.
    Null texts count as empty and are not linked to each other.
    """
    text = F.encode(F.col(text_col).cast("string"), "UTF-8")
    narrow = materialize(docs.select(
        F.when(text.isNotNull(), F.xxhash64(text)).alias("key"), F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
        .withColumn("key", F.when(F.col("key").isNotNull(), F.struct("key", "size", "text_crc32")))
        .withColumn("tie", F.struct("size", "text_crc32")))
    dealt = deal(narrow.select("key", "id", "tie"), shards)
    return dealt.select(F.col("id").alias(id_col), "tie.size", "tie.text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose counts differ by one at most."""
    dealt = shard_documents(read_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
