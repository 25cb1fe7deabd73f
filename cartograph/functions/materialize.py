"""Materialising intermediate results that a plan reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartograph.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan (basket
    items, per-month counts, buyer measures): without it Spark would
    re-derive the intermediate, and re-scan the fact, for every branch.  The
    checkpoint is reliable (written to ``spark.checkpoint.dir``, which must
    be shared storage on a cluster), so a lost executor does not lose it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
