"""Results follow their inputs, and the package runs from a zip archive."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import zipfile
from decimal import Decimal
from pathlib import Path

from cartograph.plans import jobs
from cartograph.schemas import LANDING_LINES
from fixtures import golden_tables, purchase

ROOT = Path(__file__).resolve().parent.parent


def _write_tables(spark, folder: str) -> None:
    for name, frame in vars(golden_tables(spark)).items():
        frame.write.parquet(f"{folder}/{name}.parquet")


def test_marts_and_merge_see_new_purchases(spark, scratch):
    _write_tables(spark, scratch)
    drop = [("purchases_20240601_a.csv", 1, "header"),
            ("purchases_20240601_a.csv", 2, "2024-06-01,3.00,1.0,CA,Zeta,P7,toy,R1")]
    spark.createDataFrame(drop, LANDING_LINES).write.parquet(f"{scratch}/landing_lines.parquet")
    staged = jobs.stg_purchases(spark, scratch).count()
    before = jobs.sales_kpis(spark, scratch).first().total_revenue
    assert jobs.incremental_purchase_merge(spark, scratch).count() == staged + 1

    row = purchase("2020-05-05", "100.00", "1.0", "CA", "New", "P99", "toy", "R1", dt.datetime(2020, 5, 6))
    purchases = spark.read.parquet(f"{scratch}/purchases.parquet")
    spark.createDataFrame([row], purchases.schema).write.mode("append").parquet(f"{scratch}/purchases.parquet")
    assert jobs.sales_kpis(spark, scratch).first().total_revenue == before + Decimal("100.00")
    assert jobs.incremental_purchase_merge(spark, scratch).count() == staged + 2


def test_lookups_need_only_their_own_table(spark, scratch):
    raw = golden_tables(spark)
    raw.state_codes.write.parquet(f"{scratch}/state_codes.parquet")
    assert jobs.dim_state(spark, scratch).count() == raw.state_codes.count()
    jobs.check_accepted_values(spark, scratch).collect()


def test_census_loads_replace_only_their_years(spark, data_dir, scratch):
    from cartograph.plans.build import store_for

    source = spark.read.parquet(str(data_dir / "sf0.001" / "census_responses.parquet"))
    source.write.parquet(f"{scratch}/census_responses.parquet")
    everything = jobs.load_census(spark, scratch)
    years = {r.survey_year: r["count"] for r in everything.groupBy("survey_year").count().collect()}
    again = jobs.load_census(spark, scratch, years=[2019])
    assert {r.survey_year: r["count"] for r in again.groupBy("survey_year").count().collect()} == years
    problems = store_for(spark, scratch).read("census_load_problems").collect()
    assert [r.survey_year for r in problems] == [2024] and 2024 not in years


def test_the_package_imports_from_a_zip(tmp_path):
    archive = tmp_path / "package.zip"
    with zipfile.ZipFile(archive, "w") as zipped:
        for path in (ROOT / "cartograph").rglob("*"):
            if path.suffix in (".py", ".sql"):
                zipped.write(path, path.relative_to(ROOT))
    code = "import cartograph.plans.jobs as j; print(j.__file__)"
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True,
                          env={**os.environ, "PYTHONPATH": str(archive)}, check=True)
    assert "package.zip" in done.stdout
