"""Refreshed marts equal those of a full rebuild, in whatever batches the files come."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from cartograph.operators.reports import MART_ASSERTIONS
from cartograph.plans import jobs
from cartograph.plans.build import build_star_schema
from cartograph.plans.refresh import MartRefresh, changed_rows, touched_lines
from cartograph.schemas import RAW_PURCHASES, SURVEY_COLUMNS
from cartograph.sources.landing import parse_purchase_drops, parse_survey_wave
from cartograph.sources.store import TableStore
from cartograph.sources.tables import read_raw_tables, read_table


def test_refreshed_marts_equal_a_rebuild(spark, data_dir, scratch):
    tables = str(data_dir / "odd")
    raw, lines = read_raw_tables(spark, tables), read_table(spark, tables, "landing_lines")
    star = build_star_schema(raw, TableStore(spark, f"{scratch}/star"))

    first = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0  # half of the files land later
    MartRefresh(star).take_in(lines.filter(first))
    refreshed = MartRefresh(star).take_in(lines)
    stored = star.store.members("mart_refresh")
    again = MartRefresh(star).take_in(lines)
    assert star.store.members("mart_refresh") == stored == ["0", "1", "2"]

    dropped = parse_purchase_drops(lines)[0].select(*RAW_PURCHASES.fieldNames()).withColumn(
        "loaded_at", F.current_timestamp().cast("timestamp_ntz"))
    waves = parse_survey_wave(lines)[0].select(*SURVEY_COLUMNS)
    rebuilt = build_star_schema(
        replace(raw, purchases=raw.purchases.unionByName(dropped), survey=raw.survey.unionByName(waves)),
        TableStore(spark, f"{scratch}/rebuilt"))
    assert set(refreshed) == set(MART_ASSERTIONS)
    changed = 0
    for name, mart in refreshed.items():
        wanted = rebuilt.mart(name)
        assert mart.columns == wanted.columns
        assert changed_rows(wanted, mart) == (wanted.count(), 0, 0), name
        assert changed_rows(mart, again[name])[1:] == (0, 0)
        changed += changed_rows(star.mart(name), mart)[1]
    assert changed > 0


def test_summary_adds_up(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    found = {r.mart: r for r in jobs.refresh_marts(spark, tables).collect()}
    for name, row in found.items():
        start = jobs.star_for(spark, tables).mart(name).count()
        assert row.row_count - row.added_rows + row.removed_rows == start


def test_only_touched_lines_are_shuffled(spark):
    lines = spark.createDataFrame([("a", "2024-01-01", 1), ("a", "2024-01-02", 2), ("b", "2024-01-01", 3),
                                   ("c", "2024-01-03", 4), ("c", "2024-01-01", 5)],
                                  "survey_responseid string, order_date string, line int")
    added = spark.createDataFrame([("a", "2024-01-01"), ("d", "2024-01-02")], lines.schema[:2])
    found = touched_lines(lines, added, spark.createDataFrame([("c",)], "survey_responseid string"))
    assert sorted(r.line for r in found.collect()) == [1, 4, 5]
    # Each branch first passes lines over by a small broadcast table.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 2
