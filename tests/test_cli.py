"""The command line runs jobs by name."""

from __future__ import annotations

import pytest

from cartograph.__main__ import job_names, main, report_failures


def test_job_list_covers_the_layers():
    names = job_names()
    for name in ("build_star_schema", "mart_sales_by_state", "quality_report", "yoy_growth",
                 "ingest_purchase_drops", "basket_pairs"):
        assert name in names


def test_run_writes_a_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "growth")
    assert main(["run", str(data_dir / "sf0.001"), "yoy_growth", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_selections_reach_the_job(spark, data_dir, tmp_path):
    out = str(tmp_path / "slice")
    assert main(["run", str(data_dir / "sf0.001"), "sales_slice", "--output", out,
                 "--years", "2022", "--states", "California", "CALIFORNIA"]) == 0
    rows = spark.read.parquet(out)
    assert {r.year for r in rows.select("year").distinct().collect()} == {2022}
    assert rows.select("state_name").distinct().count() == 1


def test_a_job_refuses_a_selection_it_does_not_take(data_dir):
    with pytest.raises(SystemExit):
        main(["run", str(data_dir / "sf0.001"), "segment_kpis", "--states", "Ohio"])


def test_failed_assertions_change_the_exit_code(spark):
    schema = "model string, failures long"
    assert report_failures(spark.createDataFrame([("a", 0)], schema)) == 0
    assert report_failures(spark.createDataFrame([("a", 0), ("b", 2)], schema)) == 1
