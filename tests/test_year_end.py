"""Yearly snapshots and the vetting of purchase files, on made-up rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F
from cartograph.schemas import LANDING_LINES, PURCHASE_COLUMNS
from cartograph.sources.vetting import PURCHASE_HEADER, drop_alerts, file_fingerprints, vet_purchase_drops
from fixtures import  purchase


def _bought(day: str, price: str, user: str, loaded: str, state: str = "CA", category: str = "toy"):
    return purchase(day, price, "1.0", state, f"Thing {price}", f"P{price}", category, user,
                    dt.datetime.fromisoformat(loaded))


PURCHASES = [
    _bought("2018-03-01", "10.00", "R1", "2018-03-02"),
    _bought("2018-12-31", "20.00", "R2", "2019-01-31 23:59:59", "NY", "book"),
    _bought("2018-05-05", "500.00", "R3", "2019-02-01"),  # too late for the figures of 2018
    _bought("2019-06-01", "45.00", "R1", "2019-06-02", "TX"),
    _bought("2019-07-01", "45.00", "R4", "2019-07-02", "CA", None),
    _bought("2021-01-01", "9.00", "R5", "2021-01-02", "ZZ"),
]


def _file(rows: list[str], header: str = ",".join(PURCHASE_HEADER)) -> list[str]:
    return [header, *rows]


def _row(k: int, state: str = "CA", title: str = "Thing") -> str:
    return f"2024-01-{k % 28 + 1:02},{k}.00,1.0,{state},{title},C{k},toy,R{k}"


def _lines(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(name, k + 1, line) for name, lines in files.items()
                                  for k, line in enumerate(lines)], LANDING_LINES)


def test_vetting_finds_drift_spikes_and_resends(spark):
    good = _file([_row(k) for k in range(40)])
    files = {
        "purchases_1.csv": good,
        "purchases_0_resend.csv": [*good[:5], "", *good[5:], ""],
        "purchases_2_reordered.csv": [good[0], good[2], good[1], *good[3:]],
        "purchases_3_spike.csv": _file([_row(k, state="" if k < 3 else "NY") for k in range(12)]),
        "purchases_4_drift.csv": _file([_row(1), "x,y", 'z,"never closed', "more"],
                                       ",".join([*PURCHASE_HEADER[1:], PURCHASE_HEADER[0]])),
        "purchases_5_case.csv": _file([_row(3, title='"two\nlines"')], ' , '.join(PURCHASE_HEADER).upper()),
        "purchases_6_empty.csv": [""],
        "survey_wave2_1.csv": good,
    }
    files["purchases_5_case.csv"] = [part for line in files["purchases_5_case.csv"] for part in line.split("\n")]
    vetted = vet_purchase_drops(_lines(spark, files))
    found = {r.file_name: tuple(r)[1:] for r in vetted.collect()}
    assert found == {
        "purchases_1.csv": (40, 0, False, [], "purchases_0_resend.csv"),
        "purchases_0_resend.csv": (40, 0, False, [], None),
        "purchases_2_reordered.csv": (40, 0, False, [], None),
        "purchases_3_spike.csv": (12, 0, False, ["shipping_address_state"], None),
        "purchases_4_drift.csv": (3, 2, True, [], None),
        "purchases_5_case.csv": (1, 0, False, [], None),
        "purchases_6_empty.csv": (0, 0, True, [], None),
    }
    assert sorted((r.file_name, r.alert, r.detail) for r in drop_alerts(vetted).collect()) == [
        ("purchases_1.csv", "resend", "purchases_0_resend.csv"),
        ("purchases_3_spike.csv", "null_spike", "shipping_address_state"),
        ("purchases_4_drift.csv", "schema_drift", None), ("purchases_6_empty.csv", "schema_drift", None)]
    assert "shipping_address_state" in PURCHASE_COLUMNS


def test_fingerprints_do_not_depend_on_chunks(spark):
    lines = _lines(spark, {"a": [_row(k) for k in range(9)], "b": ["", *[_row(k) for k in range(9)]]})
    for chunk in (1, 2, 4, 100):
        prints = file_fingerprints(lines.union(lines.limit(3)).repartition(3), chunk)
        assert prints.select(F.count_distinct("fingerprint")).first()[0] == 1
