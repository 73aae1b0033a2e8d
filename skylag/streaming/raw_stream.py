"""Structured Streaming jobs over the raw flight feed.

The feed is read as a file stream: every new Parquet file in the landing
folder is a new slice of records, processed in micro-batches.  Each job keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off.  Sinks are exactly-once in one of three ways:

* the Parquet file sink, whose commit log records each batch once;
* ``foreachBatch`` writes that replace the batch's own partition (or merge
  idempotently), so a batch replayed after a crash leaves the same result;
* snapshots of a complete-mode aggregate, published atomically per batch.

All jobs run with ``trigger(availableNow=True)`` when asked to catch up: they
process everything that has landed, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skylag.config import ARR_LABEL, RAW_COLUMNS
from skylag.functions.columns import delay_minutes, trimmed_carrier, utc_date
from skylag.operators.upsert import merge_latest
from skylag.operators.validation import quarantined_rows, typed_valid_rows, with_rule_checks
from skylag.plans.delay_job import DelayModels
from skylag.sources.feeds import RAW_FEED_SCHEMA
from skylag.sources.sinks import latest_version_path, mark_published, version_path

BATCH = "batch_id"


def raw_feed_stream(
    spark: SparkSession, folder: str, name_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The raw feed as a stream of Parquet files landing in ``folder``.

    ``name_glob`` limits the stream to files whose names match it, so a
    landing folder can hold other tables too.
    """
    reader = spark.readStream.schema(RAW_FEED_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _catch_up(writer: DataStreamWriter, checkpoint: str, name: str) -> StreamingQuery:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
    return query


def _batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch into its own partition; a replay replaces it."""
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _publish_snapshot(df: DataFrame, batch_id: int, root: str) -> None:
    """Write a complete-mode result as this batch's version, then publish it."""
    version = f"{batch_id:012d}"
    df.write.mode("overwrite").parquet(version_path(root, version))
    mark_published(df.sparkSession, root, version)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest published snapshot of a complete-mode stream."""
    return spark.read.parquet(latest_version_path(spark, root))


def upsert_stream(
    stream: DataFrame,
    airports: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Validate each micro-batch, quarantine bad records and merge good ones, latest winning."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = with_rule_checks(batch, airports).persist()
        try:
            _batch_partition(quarantined_rows(checked), batch_id, quarantine_path)
            merge_latest(spark, typed_valid_rows(checked), table_path)
        finally:
            checked.unpersist()

    return _catch_up(stream.writeStream.foreachBatch(apply), checkpoint, "upsert")


def hourly_loads_by_carrier(stream: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Records per one-hour load window and carrier, and those without a usable arrival delay.

    No record is dropped as late, so the aggregate keeps every window and is
    published as a complete snapshot after each batch.
    """
    counts = stream.groupBy(
        F.window("LoadedAt", "1 hour").start.alias("window_start"),
        trimmed_carrier("Carrier").alias("carrier"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_minutes(ARR_LABEL).isNull()).alias("no_arrival"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, i: _publish_snapshot(df, i, out_root)
    )
    return _catch_up(writer, checkpoint, "hourly_loads")


def distinct_deliveries(
    stream: DataFrame, out_path: str, checkpoint: str, state_horizon: str = "2 days"
) -> StreamingQuery:
    """Each distinct raw record once.

    Exact repeats share their load time, so the load time is part of the
    duplicate key and the watermark lets the job forget records loaded more
    than ``state_horizon`` before the newest one.
    """
    distinct = stream.withWatermark("LoadedAt", state_horizon).dropDuplicates(list(RAW_COLUMNS))
    writer = distinct.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _catch_up(writer, checkpoint, "distinct")


def running_carrier_delay(stream: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Records, readable arrival delays and their running mean per carrier."""
    arr = delay_minutes(ARR_LABEL)
    per_carrier = (
        stream.where(F.col("Carrier").isNotNull())
        .groupBy(trimmed_carrier("Carrier").alias("carrier"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(arr).alias("arr_rows"),
            F.avg(arr).alias("mean_arr_delay"),
        )
    )
    writer = per_carrier.writeStream.outputMode("complete").foreachBatch(
        lambda df, i: _publish_snapshot(df, i, out_root)
    )
    return _catch_up(writer, checkpoint, "running_delay")


def score_stream(
    stream: DataFrame, models: DelayModels, out_path: str, checkpoint: str
) -> StreamingQuery:
    """Score arriving records with models loaded once, before the stream starts.

    Records need a day of month, a weekday, a flight number and a carrier the
    models know; the models' coefficients are constants of the streaming plan.
    """
    labels = list(models.indexer.labelsArray[0])
    usable = stream.where(
        F.col("DayofMonth").isNotNull()
        & F.col("DayOfWeek").isNotNull()
        & F.col("FlightNum").isNotNull()
        & F.col("Carrier").isin(labels)
    )
    out = models.score(usable).withColumn("pred_total", F.col("pred_dep") + F.col("pred_arr"))
    out = out.select(*RAW_COLUMNS, "pred_dep", "pred_arr", "pred_total")
    writer = out.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _catch_up(writer, checkpoint, "score")


def route_late_rows(
    stream: DataFrame, out_path: str, late_path: str, checkpoint: str, late_after_days: int = 2
) -> StreamingQuery:
    """Tag each record late when loaded more than ``late_after_days`` after its flight date.

    Every record goes to ``out_path``; late records also go to ``late_path``.
    """
    tagged = stream.withColumn(
        "late", F.datediff(utc_date("LoadedAt"), F.col("FlightDate")) > late_after_days
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            _batch_partition(kept, batch_id, out_path)
            _batch_partition(kept.where(F.col("late")), batch_id, late_path)
        finally:
            kept.unpersist()

    return _catch_up(tagged.writeStream.foreachBatch(apply), checkpoint, "late_rows")


def daily_counts_with_watermark(
    stream: DataFrame, out_path: str, checkpoint: str, allowed_lateness: str = "3 days"
) -> StreamingQuery:
    """Records per flight date, each day closed once the watermark passes it.

    The event time is the flight date.  A day closes (and is emitted) at the
    end of the micro-batch that moves the watermark, the newest flight date
    seen minus ``allowed_lateness``, past it; records for a closed day that
    arrive in later batches are dropped.
    """
    # Midnight UTC of the flight date, whatever the session time zone, so that
    # one-day windows (aligned to UTC) hold exactly one flight date each.
    midnight = F.timestamp_seconds(F.unix_date(F.col("FlightDate")).cast("long") * 86_400)
    events = stream.withColumn("flight_time", midnight)
    daily = (
        events.withWatermark("flight_time", allowed_lateness)
        .groupBy(F.window("flight_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("flights"))
        .select(utc_date(F.col("window.start")).alias("FlightDate"), "flights")
    )
    writer = daily.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _catch_up(writer, checkpoint, "daily_counts")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Rows written by a per-batch sink, without the batch column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.drop(BATCH) if BATCH in df.columns else df

