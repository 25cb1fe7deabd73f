"""Snapshot tables, idempotent appends and the order-independent drop merge."""

from __future__ import annotations

import datetime as dt

from cartograph.operators import staging as S
from cartograph.plans.ingest import merge_purchase_drops
from cartograph.schemas import LANDING_LINES, RAW_PURCHASES_LOADED
from cartograph.sources.landing import parse_purchase_drops
from cartograph.sources.store import TableStore
from fixtures import GOLDEN_PURCHASES

HEADER = "date,price,qty,state,title,code,category,user"
# Made-up drop files: B repeats a line of A with a smaller title, C repeats
# a raw purchase line, D has one unparseable record.
DROPS = {
    "purchases_20240601_a.csv": [HEADER, "2024-06-01,3.00,1.0,CA,Zeta,P7,toy,R1",
                                 "2024-06-02,4.00,1.0,NY,Pen,P8,office,R2"],
    "purchases_20240602_b.csv": [HEADER, "2024-06-01,3.00,1.0,CA,Alpha,P7,toy,R1"],
    "purchases_20240603_c.csv": [HEADER, "2018-04-01,8.00,1.0,NY,Book A 2nd ed,P1,books,R2",
                                 "2030-01-01,1.00,1.0,CA,Late,P9,toy,R1"],
    "purchases_20240604_d.csv": [HEADER, "2024-06-03,abc,1.0,CA,Bad,P9,toy,R1"],
}


def _lines(spark, names):
    rows = [(n, i + 1, t) for n in names for i, t in enumerate(DROPS[n])]
    return spark.createDataFrame(rows, LANDING_LINES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshots_replace_and_appends_are_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert TableStore(spark, str(tmp_path)).read("t").count() == 5
    assert store.append(spark.range(2), "a", "file-1") is True
    assert store.append(spark.range(2), "a", "file-1") is False
    assert store.read_batches("a").count() == 2


def test_interrupted_appends_do_not_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append(spark.range(2), "a", "first")
    # What a writer leaves that stops before its commit record.
    spark.range(99).write.parquet(f"{store.table_path('a')}/attempts/torn")
    assert store.read_batches("a").count() == 2
    assert store.append(spark.range(5), "a", "second") is True
    assert store.read_batches("a").count() == 7


def test_loads_take_each_source_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("f1", 1), ("f1", 2), ("f2", 3)], "file_name string, v int")
    sources = spark.createDataFrame([("f1",), ("f2",), ("empty",)], "file_name string")
    spark.range(9).write.parquet(f"{store.table_path('t')}/attempts/torn")
    store.append_load(rows, sources, "t")
    more = rows.union(spark.createDataFrame([("f3", 4)], rows.schema))
    store.append_load(more, sources.union(spark.createDataFrame([("f3",)], sources.schema)), "t")
    assert sorted(r.v for r in store.read_batches("t").collect()) == [1, 2, 3, 4]
    left = store.not_loaded(spark.createDataFrame([("empty",), ("f4",)], sources.schema), "t", "file_name")
    assert [r.file_name for r in left.collect()] == ["f4"]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    purchases = spark.createDataFrame(GOLDEN_PURCHASES, RAW_PURCHASES_LOADED)
    everything = list(DROPS)
    expected_raw = purchases.drop("loaded_at").unionByName(
        parse_purchase_drops(_lines(spark, everything))[0].drop("file_name", "line_no"))
    expected = _rows(S.stg_purchases(expected_raw))
    orders = [everything, everything[::-1], [everything[1], everything[0]] + everything]
    for i, order in enumerate(orders):
        store = TableStore(spark, str(tmp_path / f"run{i}"))
        result = None
        for name in order:
            result = merge_purchase_drops(purchases, _lines(spark, [name]), store)
        assert _rows(result) == expected
    kept = [r for r in expected if r[5] == "P7"]
    assert len(kept) == 1 and kept[0][6] == "Alpha"


def test_partitioned_snapshot_keeps_column_order_and_prunes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(2020, "a", 1), (2021, "b", 2)], "year int, k string, v int")
    table = store.write(df, "p", partition_by=("year",))
    assert table.columns == ["year", "k", "v"]
    plan = table.filter("year = 2021")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_completed_build_is_reopened_and_inputs_are_fingerprinted(spark, tmp_path):
    from cartograph.plans.build import build_star_schema, input_fingerprint, open_star_schema
    from fixtures import golden_tables

    raw = golden_tables(spark)
    store = TableStore(spark, str(tmp_path / "star"))
    assert open_star_schema(raw, store, dt.date(2018, 1, 1), dt.date(2024, 6, 30)) is None
    built = build_star_schema(raw, store)
    reopened = open_star_schema(raw, TableStore(spark, str(tmp_path / "star")),
                                dt.date(2018, 1, 1), dt.date(2024, 6, 30))
    assert reopened is not None
    assert _rows(reopened.fct_orders) == _rows(built.fct_orders)

    folder = tmp_path / "tables"
    for name, frame in vars(raw).items():
        frame.write.parquet(str(folder / f"{name}.parquet"))
    before = input_fingerprint(spark, str(folder))
    assert input_fingerprint(spark, str(folder)) == before
    raw.purchases.limit(3).write.mode("append").parquet(str(folder / "purchases.parquet"))
    assert input_fingerprint(spark, str(folder)) != before
