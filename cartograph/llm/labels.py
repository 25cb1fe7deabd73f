"""Splitting labelled documents into a training and a held-out part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_ONE_IN = 5


def held_out(id_col: str = "doc_id") -> Column:
    """True for about one row in five, decided by the checksum of its id alone."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: int, seed: int = 17) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows without a label are left out.  Only the label column is read to find
    the shares, and the sample is drawn in place, without a shuffle.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    return rows.sampleBy(label, {r[0]: min(1.0, per_label / r[1]) for r in counts}, seed)
