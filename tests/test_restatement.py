"""Late-data restatement against two complete builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartograph.operators import monitoring
from cartograph.plans import jobs
from cartograph.plans.build import build_star_schema
from cartograph.sources.store import TableStore
from cartograph.sources.tables import read_raw_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restatement_equals_full_rebuild_comparison(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.01")
    cutoff = dt.datetime(2024, 1, 1)
    raw = read_raw_tables(spark, folder)
    earlier = raw.__class__(**{**raw.__dict__,
                               "purchases": raw.purchases.filter(F.col("loaded_at") < cutoff)})
    old_star = build_star_schema(earlier, TableStore(spark, str(tmp_path / "old")))
    new_star = build_star_schema(raw, TableStore(spark, str(tmp_path / "new")))
    expected = monitoring.restatement(old_star.mart("mart_sales_by_state"),
                                      new_star.mart("mart_sales_by_state"))
    got = jobs.late_data_restatement(spark, folder, cutoff)
    assert _rows(got) == _rows(expected)
    assert got.count() > 0
