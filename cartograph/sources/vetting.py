"""Vetting landed purchase files before they are loaded.

A file is suspicious if its header names other columns than usual, if a column is
NULL much more often than in the other files, or if an earlier file brought the
same lines.  Each file is compared by a fingerprint of its lines and their order,
which is a sum over lines: tasks add up their share, and no task sees a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.joins import broadcast_if_small
from cartograph.functions.materialize import materialize
from cartograph.schemas import PURCHASE_COLUMNS
from cartograph.sources.landing import CHUNK_LINES, parsed_purchases, split_fields

# The display names in the first line of a purchase file, by position.
PURCHASE_HEADER = ("Order Date", "Purchase Price Per Unit", "Quantity", "Shipping Address State", "Title",
                   "ASIN/ISBN (Product Code)", "Category", "Survey ResponseID")
NULL_SPIKE = 0.05


def file_fingerprints(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``file_name`` and a ``fingerprint`` that files with the same non-empty lines in order share.

    Lines are numbered within chunks first, and the number of lines in the chunks
    before completes the number.
    """
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    filled = (lines.withColumn("chunk", F.floor((F.col("line_no") - 1) / chunk_lines))
              .withColumn("previous", F.lag("line_no").over(in_chunk))
              .filter(~F.col("previous").eqNullSafe(F.col("line_no")) & (F.col("line") != ""))
              .withColumn("at", F.row_number().over(in_chunk)))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (filled.groupBy("file_name", "chunk").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    place = F.col("before") + F.col("at")
    sums = [F.sum(value.cast("decimal(38,0)")) for value in (
        F.xxhash64(place, "line"), F.xxhash64("line", place))]
    found = filled.join(broadcast_if_small(chunks), ["file_name", "chunk"]).groupBy("file_name").agg(
        F.struct(F.count("*").alias("lines"), sums[0].alias("first"), sums[1].alias("second")).alias("fingerprint"))
    return lines.select("file_name").distinct().join(found, "file_name", "left")


def changed_headers(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``schema_drift``: whether line 1 names other columns than usual."""
    first = lines.filter("line_no = 1").dropDuplicates(["file_name"]).select("file_name", F.col("line").alias("record"))
    usual = F.array(*[F.lit(name.lower()) for name in PURCHASE_HEADER])
    names = F.transform("_f", lambda name: F.lower(name))
    return split_fields(first, len(PURCHASE_HEADER)).select(
        "file_name", (~names.eqNullSafe(usual)).alias("schema_drift"))


def record_counts(lines: DataFrame) -> DataFrame:
    """Per file: ``records``, ``invalid_records`` and, of the valid ones, NULLs per column.

    A quote that is never closed makes one broken record of the rest of its file.
    """
    reason = F.col("reason")
    unclosed = F.coalesce(reason == "unclosed_quote", F.lit(False))
    broken = F.max(unclosed.cast("int"))
    valid = reason.isNull()
    return parsed_purchases(lines).groupBy("file_name").agg(
        (F.count_if(~unclosed) + broken).alias("records"),
        (F.count_if(~valid & ~unclosed) + broken).alias("invalid_records"),
        *[F.count_if(valid & F.col(c).isNull()).alias(c) for c in PURCHASE_COLUMNS])


def vet_purchase_drops(lines: DataFrame) -> DataFrame:
    """One row per purchase file of ``lines`` with what is suspicious about it.

    ``null_spikes`` names the columns whose share of NULLs exceeds that of all files
    together by more than 0.05, ``resend_of`` the first file by name with the same
    lines.
    """
    lines = lines.filter(F.col("file_name").startswith("purchases_"))
    counts = materialize(record_counts(lines))
    valid = F.col("records") - F.col("invalid_records")
    everything = counts.agg(F.sum(valid).alias("valid"), *[F.sum(c).alias(c) for c in PURCHASE_COLUMNS]).first()
    usual = {c: (everything[c] or 0) / max(everything["valid"] or 0, 1) for c in PURCHASE_COLUMNS}
    spikes = F.array_compact(F.array(*[
        F.when(F.try_divide(F.col(c), valid) - usual[c] > NULL_SPIKE, F.lit(c)) for c in PURCHASE_COLUMNS]))
    prints = materialize(file_fingerprints(lines))
    first = prints.groupBy("fingerprint").agg(F.min("file_name").alias("first_file"))
    same = first["fingerprint"].eqNullSafe(prints["fingerprint"])
    resent = prints.join(first, same).select(
        "file_name", F.when(F.col("first_file") != F.col("file_name"), F.col("first_file")).alias("resend_of"))
    return (resent.join(counts, "file_name", "left").join(changed_headers(lines), "file_name", "left")
            .select("file_name", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("invalid_records", F.lit(0)).cast("long").alias("invalid_records"),
                    F.coalesce("schema_drift", F.lit(True)).alias("schema_drift"),
                    F.coalesce(spikes, F.array().cast("array<string>")).alias("null_spikes"), "resend_of"))


def drop_alerts(vetted: DataFrame) -> DataFrame:
    """One row per alert: ``file_name``, ``alert`` and ``detail``."""
    alerts = F.concat(
        F.when(F.col("schema_drift"), F.array(F.struct(
            F.lit("schema_drift").alias("alert"), F.lit(None).cast("string").alias("detail"))))
        .otherwise(F.array()),
        F.transform("null_spikes", lambda c: F.struct(F.lit("null_spike").alias("alert"), c.alias("detail"))),
        F.when(F.col("resend_of").isNotNull(), F.array(F.struct(
            F.lit("resend").alias("alert"), F.col("resend_of").alias("detail")))).otherwise(F.array()))
    return vetted.select("file_name", F.explode(alerts).alias("found")).select("file_name", "found.*")
