"""File loaders and publishing, round-tripped through a fresh folder."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from cartograph.sources.census import load_census
from cartograph.sources.files import (
    load_census_responses,
    load_purchases,
    load_state_codes,
    load_survey,
    load_survey_fields,
    register_views,
    text_lines,
    write_table,
)
from cartograph.sources.store import TableStore

# Made-up CSV content with quotes, padding and a doubled quote.
PURCHASES_CSV = (
    "Order Date,Price,Quantity,State,Title,Code,Category,ID\n"
    '2024-01-02, 5.00 ,1.0, CA ,"Title, with comma",B000000002,BOOK,R_b\n'
    '2024-01-07,1.00,2.5,NY,"He said ""hi""",C,K,R_g\n'
)


def test_purchases_csv_round_trip(spark, tmp_path):
    (tmp_path / "p.csv").write_text(PURCHASES_CSV)
    rows = sorted(load_purchases(spark, str(tmp_path / "p.csv")).collect(), key=lambda r: r[0])
    assert rows[0].order_date == dt.date(2024, 1, 2)
    assert rows[0].purchase_price_per_unit == Decimal("5.00")
    assert rows[0].shipping_address_state == "CA" and rows[0].title == "Title, with comma"
    assert rows[1].title == 'He said "hi"' and rows[1].quantity == Decimal("2.5")


def test_line_breaks_in_quotes_load_from_files_read_in_blocks(spark, tmp_path):
    rows = [f'2024-01-{k % 28 + 1:02},1.00,{k}.0,CA,"Title\n\n{k}, long",C,K,R_{k}' for k in range(300)]
    (tmp_path / "a.csv").write_text("\n".join(["header", *rows]) + "\n")
    (tmp_path / "b.csv").write_text("\r\n".join(["header", *rows[:2]]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        assert text_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 5
        found = load_purchases(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((int(r.quantity), r.title, r.survey_responseid) for r in found) == sorted(
        (k, f"Title\n\n{k}, long", f"R_{k}") for k in [*range(300), 0, 1])


def test_malformed_number_aborts_the_load(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("h\n2024-01-02,N/A,1.0,CA,T,C,K,R\n")
    with pytest.raises(SparkRuntimeException, match="bad_price.* in line 2 of .*bad.csv"):
        load_purchases(spark, str(tmp_path / "bad.csv")).write.format("noop").mode(
            "overwrite").save()


def test_survey_state_codes_and_fields(spark, tmp_path):
    (tmp_path / "s.csv").write_text("h\n" + ",".join(["R_1", "Yes"] + ["x"] * 21) + "\n")
    survey = load_survey(spark, str(tmp_path / "s.csv")).first()
    assert survey.q_demos_age == "Yes" and survey.q_research_society == "x"
    (tmp_path / "c.csv").write_text("postal_code,state_name,state_fips\nCA,California,06\n")
    assert load_state_codes(spark, str(tmp_path / "c.csv")).first().state_fips == "06"
    (tmp_path / "f").mkdir()
    (tmp_path / "f" / "fields.csv").write_text(
        'Field,Label\n"name","text"\nq_a,"Is it A, or B?"\n')
    assert [tuple(r) for r in load_survey_fields(spark, str(tmp_path / "f")).collect()] == [
        ("q_a", "Is it A, or B?")]


def test_saved_census_responses_keep_latest_fetch(spark, tmp_path):
    header = ["NAME", "B19013_001E", "B01003_001E", "state"]
    for name, body in (("first.json", [header, ["Ohio", "1", "2", "39"]]),
                       ("second.json", [header, ["Ohio", "3", "4", "39"]])):
        folder = tmp_path / "survey_year=2021"
        folder.mkdir(exist_ok=True)
        (folder / name).write_text(json.dumps(body))
        time.sleep(0.05)
    os.utime(folder / "first.json", (1, 1))
    payloads = [r.json_payload for r in
                load_census(load_census_responses(spark, str(tmp_path))).collect()]
    assert payloads == ['["Ohio","3","4","39"]']


def test_write_table_and_views(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    write_table(spark.range(3), store, "t")
    assert write_table(spark.range(4), store, "t").count() == 4
    write_table(spark.range(2), store, "a", mode="append", batch="b1")
    assert write_table(spark.range(2), store, "a", mode="append", batch="b1").count() == 2
    assert register_views({"numbers": store.read("t")}) == ["numbers"]
    assert spark.sql("select count(*) from numbers").first()[0] == 4


def test_census_load_can_be_limited_to_years(spark):
    from fixtures import golden_tables
    raw = golden_tables(spark)
    assert {r.survey_year for r in load_census(raw.census_responses, years=[2019]).collect()} == {
        2019}
    assert load_census(raw.census_responses, years=[]).count() == 0
