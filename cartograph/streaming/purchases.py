"""Structured Streaming over the raw purchase table.

The raw purchase table is read as a stream of Parquet files in arrival
order.  Both queries stage lines exactly as the batch staging does and
remove repeated loads with streaming deduplication on the six-column
purchase key.  No watermark is set: a repeat can arrive months after the
first copy (late loads), so the deduplication keeps every key it has seen
in its state store.  The RocksDB state store keeps that state on local
disk with incremental checkpoints, so it grows with the number of distinct
lines without pressing on executor memory.

Progress, state and output commits live under the checkpoint folder: a
query stopped at any point restarts from its last committed micro-batch
without losing or repeating a line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartograph.functions.calendar import month_start
from cartograph.functions.joins import broadcast_if_small
from cartograph.operators import staging as S
from cartograph.operators import star as R
from cartograph.schemas import RAW_PURCHASES_LOADED
from cartograph.sources.store import TableStore

STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                   "true")
    # The total of stored keys is only a metric, for which every write would first look its key up.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def read_purchase_stream(spark: SparkSession, source_dir: str,
                         max_files_per_trigger: int | None = None,
                         max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw purchase files under ``source_dir`` as a stream, oldest file first.

    A micro-batch takes files up to a number or, if given, up to a number of
    bytes.  Each one costs a commit of every state partition, so a backlog of
    many small files is caught up with fastest by size.
    """
    reader = spark.readStream.schema(RAW_PURCHASES_LOADED).option("latestFirst", "false")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def staged_purchase_stream(raw: DataFrame, min_date: dt.date = S.DEFAULT_MIN_DATE,
                           as_of: dt.date = S.DEFAULT_AS_OF,
                           dedup_horizon: str | None = None) -> DataFrame:
    """Streaming staged purchases: normalised, valid, first copy of each key kept.

    Any one line of a repeated key is kept, so title and category may come
    from a different copy than the batch staging picks.  By default every
    key stays in the state store, which is exact however late a repeat
    arrives.  ``dedup_horizon`` (e.g. ``"30 days"``) instead forgets a key
    once the load time has moved that far past its first copy, bounding the
    state; it is exact only when repeats are loaded within the horizon.
    """
    staged = (S.normalize_purchases(raw, keep=("loaded_at",))
              .filter(S.valid_purchase(min_date, as_of)))
    if dedup_horizon:
        # Watermarks need a TIMESTAMP column; a horizon is relative, so the
        # session zone used for the conversion does not matter.
        staged = (staged.withColumn("_event_time", F.col("loaded_at").cast("timestamp"))
                  .withWatermark("_event_time", dedup_horizon)
                  .dropDuplicatesWithinWatermark(list(S.PURCHASE_KEY)))
    else:
        staged = staged.dropDuplicates(list(S.PURCHASE_KEY))
    return staged.transform(S.add_order_calendar).select(*S.STAGED_PURCHASE_COLUMNS)


def run_purchase_staging(spark: SparkSession, source_dir: str, output_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = 1,
                         processing_time: str = "1 minute",
                         dedup_horizon: str | None = None,
                         max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the staging stream, writing Parquet to ``output_dir``.

    The file sink commits each micro-batch in its own metadata log, so
    readers of ``output_dir`` see whole batches only, exactly once.  With
    ``available_now`` the query processes everything present and stops;
    otherwise it polls every ``processing_time``.
    """
    _use_rocksdb(spark)
    staged = staged_purchase_stream(read_purchase_stream(spark, source_dir,
                                                         max_files_per_trigger,
                                                         max_bytes_per_trigger),
                                    dedup_horizon=dedup_horizon)
    writer = (staged.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start(output_dir)


def state_sales_stream(raw: DataFrame, survey: DataFrame, state_codes: DataFrame,
                       raw_census: DataFrame, min_date: dt.date = S.DEFAULT_MIN_DATE,
                       as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Streaming monthly lines and revenue per state name.

    Staged lines are enriched with stream-static joins to the survey, state
    lookup and census figures exactly as in the batch wide table, matched to
    the state dimension, and aggregated per (month, state name).  Every
    staged line lies inside the calendar of its own build, so the batch
    mart's calendar join keeps every line and is not needed here.  Late
    lines update the month they belong to.
    """
    staged = staged_purchase_stream(raw, min_date, as_of)
    codes = S.stg_state_codes(state_codes)
    enriched = R.orders_enriched(staged, S.stg_survey(survey), codes,
                                 S.stg_state_demographics(raw_census))
    lookup = R.dim_state(codes).select("state_fips", "state_name")
    return (R.fct_orders(enriched)
            .join(broadcast_if_small(lookup), F.col("state_key") == F.col("state_fips"), "inner")
            .groupBy(month_start("date_key").alias("month_label"), "state_name")
            .agg(F.count("*").alias("orders_count"),
                 F.sum("order_value").cast("decimal(38,2)").alias("total_revenue")))


def finish_state_sales(snapshot: DataFrame) -> DataFrame:
    """Columns of the state sales mart from a snapshot of the streaming aggregate."""
    return snapshot.select(
        "month_label", F.year("month_label").alias("year"), F.month("month_label").alias("month"),
        "state_name", "orders_count", "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("orders_count"))
        .alias("avg_order_value"))


SNAPSHOT_TABLE = "state_sales_snapshots"


def run_state_sales(spark: SparkSession, source_dir: str, survey: DataFrame,
                    state_codes: DataFrame, raw_census: DataFrame, store: TableStore,
                    checkpoint_dir: str, available_now: bool = True,
                    max_files_per_trigger: int | None = 1,
                    processing_time: str = "1 minute",
                    max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the state sales stream; each micro-batch publishes a full snapshot.

    The aggregate runs in complete mode and ``foreachBatch`` writes the
    whole (small: months x states) result as batch ``<epoch>`` of the
    snapshot table.  A retried epoch finds its batch committed and skips
    it, so publishing is idempotent.
    """
    _use_rocksdb(spark)
    aggregate = state_sales_stream(read_purchase_stream(spark, source_dir,
                                                        max_files_per_trigger,
                                                        max_bytes_per_trigger),
                                   survey, state_codes, raw_census)

    def publish(batch: DataFrame, epoch: int) -> None:
        store.append(finish_state_sales(batch), SNAPSHOT_TABLE, f"{epoch:012d}")

    writer = (aggregate.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def latest_state_sales(store: TableStore) -> DataFrame:
    """The newest published snapshot of the streaming state sales mart."""
    batches = store.committed_batches(SNAPSHOT_TABLE)
    if not batches:
        raise FileNotFoundError("the state sales stream has not published a snapshot yet")
    return store.spark.read.parquet(store.batch_path(SNAPSHOT_TABLE, batches[-1]))
