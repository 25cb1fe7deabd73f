"""CSV drops parsed from landed lines, checked against a character-level parser."""

from __future__ import annotations

import csv
import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartograph.schemas import LANDING_LINES
from cartograph.sources.landing import (
    assemble_records,
    parse_purchase_drops,
    parse_survey_fields,
    parse_survey_wave,
)

# Made-up drop files, including the dirty cases the loader must survive.
PURCHASE_FILE = [
    "Order Date,Purchase Price Per Unit,Quantity,Shipping Address State,Title,ASIN,Category,ID",
    "2024-01-01,10.00,1.0,CA,Plain title,B000000001,BOOK,R_a",
    '2024-01-02, 5.00 ,1.0,CA,"Title, with comma",B000000002,BOOK, R_b ',
    '2024-01-03,6.00,2.0,NY,"Multi',
    'line title",B000000003,TOY,R_c',
    "",
    "2024-06-31,1.00,1.0,CA,T,C,K,R_d",
    "2024-01-04,$19.99,1.0,CA,T,C,K,R_e",
    "2024-01-05,1.00,two,CA,T,C,K,R_f",
    "2024-01-06,1.00,1.0,CA,T",
    '2024-01-07,1.00,1.0,CA,"He said ""hi""",C,K,R_g',
    ",,,,,,,",
    '2024-01-08,-3.50,0.4,,"  padded  ",C,,R_h',
    "06/14/2024,1.00,1.0,CA,T,C,K,R_i",
    "2024-01-09,12.3.4,1.0,CA,T,C,K,R_j",
    "",
]


def _lines(spark, files):
    rows = [(name, i + 1, text) for name, content in files.items()
            for i, text in enumerate(content)]
    return spark.createDataFrame(rows, LANDING_LINES)


def reference_records(content, header_lines=1):
    """Records of one file as Python's csv module reads them: (first line number, fields)."""
    read = [0]

    def feed():
        for line in content:
            read[0] += 1
            yield line + "\n"

    out, start = [], 1
    for fields in csv.reader(feed(), skipinitialspace=True):
        if start > header_lines and fields:
            out.append((start, [f.strip(" ") or None for f in fields]))
        start = read[0] + 1
    return out


def _valid_purchase(fields):
    if len(fields) != 8:
        return False
    date, price, qty = fields[:3]
    if date is not None:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
            return False
        try:
            dt.date.fromisoformat(date)
        except ValueError:
            return False
    return all(v is None or re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in (price, qty))


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 65_536])
def test_record_starts_match_the_csv_module(spark, chunk_lines):
    rng = random.Random(chunk_lines)
    pieces = ['"', '""', ",", "a", " ", ',"', '",']
    files = {f"f{k}": ["h", *("".join(rng.choice(pieces) for _ in range(rng.randrange(6))) for _ in range(9)),
                       '"', '"'] for k in range(60)}
    files["purchases"] = PURCHASE_FILE
    got = {}
    for r in assemble_records(_lines(spark, files), chunk_lines=chunk_lines).collect():
        got.setdefault(r.file_name, []).append((r.line_no, r.closed))
    for name, content in files.items():
        records = reference_records(content)
        found = sorted(got.get(name, []))
        broken = [n for n, closed in found if not closed]
        closed = [n for n, closed in found if closed]
        wanted = [n for n, _ in records]
        assert closed == (wanted if not broken else [n for n in wanted if n < broken[0]]), content


def test_purchase_rows_match_reference_parser(spark):
    lines = _lines(spark, {"purchases_20240101_a.csv": PURCHASE_FILE,
                           "purchases_20240101_a_resend.csv": PURCHASE_FILE,
                           "survey_wave2_x.csv": ["h", "a,b"]})
    rows, rejects = parse_purchase_drops(lines)
    got = sorted((r.file_name, r.line_no, r.survey_responseid, r.title and r.title.strip(" "))
                 for r in rows.collect())
    expected = sorted((f, start, fields[7], fields[4])
                      for f in ("purchases_20240101_a.csv", "purchases_20240101_a_resend.csv")
                      for start, fields in reference_records(PURCHASE_FILE)
                      if _valid_purchase(fields))
    assert got == expected
    reasons = {(r.line_no, r.reason) for r in
               rejects.filter(F.col("file_name") == "purchases_20240101_a.csv").collect()}
    assert reasons == {(7, "bad_date"), (8, "bad_price"), (9, "bad_quantity"),
                       (10, "field_count"), (14, "bad_date"), (15, "bad_price")}


def test_purchase_values_are_typed(spark):
    lines = _lines(spark, {"purchases_20240101_a.csv": PURCHASE_FILE})
    rows = {r.line_no: r for r in parse_purchase_drops(lines)[0].collect()}
    assert rows[3].purchase_price_per_unit == Decimal("5.00")
    assert rows[3].title == "Title, with comma" and rows[3].survey_responseid == "R_b"
    assert rows[4].title == "Multi\nline title"
    assert rows[11].title == 'He said "hi"'
    assert all(rows[12][c] is None for c in ("order_date", "title", "survey_responseid"))
    assert rows[13].title == "  padded  " and rows[13].quantity == Decimal("0.4")
    assert rows[13].shipping_address_state is None
    assert rows[2].order_date == dt.date(2024, 1, 1)


def test_quotes_inside_plain_fields_are_text(spark):
    content = ["h", '2024-01-01,1.00,1.0,CA,14" laptop,C,K,R_a', "2024-01-02,1.00,1.0,CA,T\x1fU,C,K,R_b",
               "2024-01-03,1.00,1.0,CA,T,C,K,R_c", "," * 50_000]
    rows, rejects = parse_purchase_drops(_lines(spark, {"purchases_20240102_b.csv": content}))
    assert {r.line_no: r.title for r in rows.collect()} == {2: '14" laptop', 3: "T\x1fU", 4: "T"}
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(5, "field_count")]


def test_records_of_any_width_are_loaded_or_rejected(spark):
    commas = "," * 25_000
    content = ["h", f'2024-01-01,1.00,1.0,CA,14" laptop,C,"K{commas}",R_a', f'2024-01-02,1.00,1.0,CA,14" laptop{commas}',
               f'2024-01-03,1.00,1.0,CA,"a ""b"", c",C,K{commas}']
    rows, rejects = parse_purchase_drops(_lines(spark, {"purchases_20240102_b.csv": content}))
    assert [(r.title, r.category) for r in rows.collect()] == [('14" laptop', f"K{commas}")]
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [(3, "field_count"), (4, "field_count")]


def test_long_records_are_kept_whole_and_unclosed_ones_by_line(spark):
    title = [f"line {i}" for i in range(1_200)]
    content = ["h", f'2024-01-01,1.00,1.0,CA,"{title[0]}', *title[1:], 'end",C,K,R_a', 'x,"never closed', "more", "last"]
    rows, rejects = parse_purchase_drops(_lines(spark, {"purchases_20240102_b.csv": content}))
    row = rows.collect()
    assert len(row) == 1 and row[0].title == "\n".join([*title, "end"])
    assert sorted((r.line_no, r.record, r.reason) for r in rejects.collect()) == [
        (1203, 'x,"never closed', "unclosed_quote"), (1204, "more", "unclosed_quote"),
        (1205, "last", "unclosed_quote")]


def test_landed_purchases_match_the_csv_module(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "sf0.01" / "landing_lines.parquet"))
    files = {}
    for r in lines.filter("file_name like 'purchases%'").distinct().orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    expected = {(name, start): fields[4] for name, content in files.items()
                for start, fields in reference_records(content) if _valid_purchase(fields)}
    rows = {(r.file_name, r.line_no): r.title for r in parse_purchase_drops(lines)[0].collect()}
    assert rows.keys() == expected.keys()
    assert {k: v and v.strip(" ") for k, v in rows.items()} == expected


def test_survey_wave_and_field_lookup(spark):
    wave = ["header", ",".join(["R_1"] + ["x"] * 22), '"R_2",' + ",".join(["y"] * 21),
            ",".join(["R_3", " 25 - 34 years", '"$50,000 - $74,999"'] + ["z"] * 20)]
    fields = ["Field,Label", '"column name","question text"', "q_a,What is A?",
              'q_b,"Is it B, or ""C""?"', ""]
    lines = _lines(spark, {"survey_wave2_t.csv": wave, "fields.csv": fields})
    rows, rejects = parse_survey_wave(lines)
    got = {r.survey_responseid: r for r in rows.collect()}
    assert set(got) == {"R_1", "R_3"}
    assert got["R_3"].q_demos_age == "25 - 34 years"
    assert got["R_3"].q_demos_hispanic == "$50,000 - $74,999"
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(3, "field_count")]
    lookup = sorted(tuple(r) for r in parse_survey_fields(lines).collect())
    assert lookup == [("q_a", "What is A?"), ("q_b", 'Is it B, or "C"?')]
