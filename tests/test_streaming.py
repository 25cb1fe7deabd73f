"""Streaming staging and the streaming state mart equal their batch results after restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartograph.operators import marts as M
from cartograph.operators import staging as S
from cartograph.plans.build import build_star_schema
from cartograph.schemas import RAW_PURCHASES_LOADED
from cartograph.sources.census import load_census
from cartograph.sources.store import TableStore
from cartograph.streaming import purchases as streams
from fixtures import GOLDEN_CENSUS, GOLDEN_CODES, GOLDEN_SURVEY, purchase, raw_tables

KEY = list(S.PURCHASE_KEY) + ["order_year", "order_month", "order_quarter", "order_dow"]

# Made up for the tests: three arrival batches: a repeat arrives in a later batch, a late line
# (ordered 2018, loaded 2024) arrives last, and one repeat differs only by
# a trailing space in the state.
BATCHES = [
    [purchase("2018-01-15", "10.00", "2.0", "CA", "Book A", "P1", "books", "R1",
              dt.datetime(2018, 1, 16)),
     purchase("2018-02-10", "4.00", "2.5", None, "Book A", "P1", "books", "R2",
              dt.datetime(2018, 2, 11))],
    [purchase("2018-01-15", "10.00", "2.0", "CA ", "Book A (Renewed)", "P1", "books", "R1",
              dt.datetime(2018, 1, 17)),
     purchase("2018-04-01", "8.00", "1.0", "NY", "Book A 2nd ed", "P1", "books", "R2",
              dt.datetime(2018, 4, 2)),
     purchase("2017-12-31", "9.00", "1.0", "CA", "Book A", "P1", "books", "R1",
              dt.datetime(2018, 1, 1))],
    [purchase("2018-02-20", "7.00", "1.0", "CA", "Book A", "P1", "books", "R9",
              dt.datetime(2024, 5, 1)),
     purchase("2018-01-15", "10.00", "2.0", "CA", "Book A", "P1", "books", "R1",
              dt.datetime(2024, 5, 2))],
]


def _land(spark, folder, batch):
    spark.createDataFrame(batch, RAW_PURCHASES_LOADED).coalesce(1).write.mode("append").parquet(
        folder)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_staging_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for batch in BATCHES:
        _land(spark, feed, batch)
        streams.run_purchase_staging(spark, feed, out, ckpt).awaitTermination()
    streams.run_purchase_staging(spark, feed, out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], RAW_PURCHASES_LOADED)
    assert _rows(streamed, KEY) == _rows(S.stg_purchases(everything), KEY)


def test_state_sales_stream_matches_batch_mart(spark, tmp_path):
    feed = str(tmp_path / "feed")
    store = TableStore(spark, str(tmp_path / "tables"))
    everything = [r for b in BATCHES for r in b]
    raw = raw_tables(spark, everything, GOLDEN_SURVEY, GOLDEN_CODES, GOLDEN_CENSUS)
    census = load_census(raw.census_responses)
    for batch in BATCHES:
        _land(spark, feed, batch)
        streams.run_state_sales(spark, feed, raw.survey, raw.state_codes, census, store,
                                str(tmp_path / "ckpt")).awaitTermination()
    streamed = streams.latest_state_sales(store)
    star = build_star_schema(raw, TableStore(spark, str(tmp_path / "batch")))
    batch_mart = M.mart_sales_by_state(star.fct_orders, star.dim_date, star.dim_state)
    cols = ["month_label", "year", "month", "state_name", "orders_count", "total_revenue"]
    assert _rows(streamed, cols) == _rows(batch_mart, cols)
    late = streamed.filter((F.col("month_label") == F.lit(dt.date(2018, 2, 1)))
                           & (F.col("state_name") == "California")).first()
    assert late.orders_count == 1  # the line loaded in 2024 updated February 2018


def test_bounded_dedup_state_is_exact_within_its_horizon(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The repeat of the first line arrives one day later, inside the horizon.
    batches = [BATCHES[0], BATCHES[1][:1] + BATCHES[1][1:2]]
    for batch in batches:
        _land(spark, feed, batch)
        streams.run_purchase_staging(spark, feed, out, ckpt,
                                     dedup_horizon="30 days").awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], RAW_PURCHASES_LOADED)
    assert _rows(spark.read.parquet(out), KEY) == _rows(S.stg_purchases(everything), KEY)


def test_many_small_files_are_one_batch_by_size(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), tmp_path / "ckpt"
    for batch in BATCHES:
        _land(spark, feed, batch)
    streams.run_purchase_staging(spark, feed, out, str(ckpt), max_bytes_per_trigger=1 << 20).awaitTermination()
    assert [p.name for p in (ckpt / "commits").iterdir() if p.name.isdigit()] == ["0"]
    everything = spark.createDataFrame([r for b in BATCHES for r in b], RAW_PURCHASES_LOADED)
    assert _rows(spark.read.parquet(out), KEY) == _rows(S.stg_purchases(everything), KEY)


def test_state_does_not_look_up_each_key_to_count_it(spark):
    streams._use_rocksdb(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
