"""Ready-to-run streaming jobs over the raw feed, each a function of (spark, data_dir).

Each job streams the raw feed table until it has caught up, then returns the
state its sink holds.  Checkpoints and outputs go to fresh folders under the
checkpoint root, so every call starts a new stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.jobs.model_jobs import last_models
from skylag.operators.upsert import read_flight_table
from skylag.session import hadoop_fs, remove_written, scratch_path
from skylag.sources.feeds import read_airports, read_raw_feed, table_path
from skylag.streaming import raw_stream


# Files that one micro-batch takes from a backlog.
FILES_PER_BATCH = 1000


def _in_load_order(spark: SparkSession, data_dir: str, run: Callable[[DataFrame], object]) -> None:
    """Stream the raw feed through ``run`` in the order in which it was loaded.

    The table's files may hold any mix of load times.  A table of few files is one
    micro-batch, which has no order to keep.  A larger one lands slice by slice,
    each holding later load times than the one before, and ``run`` goes on from its
    checkpoint after each landing.  So no record comes after a watermark has passed it.
    """
    raw = read_raw_feed(spark, data_dir)
    slices = math.ceil(len(raw.inputFiles()) / FILES_PER_BATCH)
    if slices <= 1:
        path = table_path(data_dir, "raw_flight_data")
        fs, hadoop_path = hadoop_fs(spark, path)
        if fs.getFileStatus(hadoop_path).isDirectory():
            run(raw_stream.raw_feed_stream(spark, path))
        else:
            run(raw_stream.raw_feed_stream(spark, data_dir, "raw_flight_data.parquet"))
        return
    loaded = F.unix_micros("LoadedAt")
    shares = [i / slices for i in range(1, slices)]
    cuts = raw.agg(F.percentile_approx(loaded, shares, 10 * slices)).first()[0] or []
    landing = scratch_path(spark, "landing")
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        late_enough = F.lit(True) if low is None else loaded >= low
        early_enough = F.lit(True) if high is None else loaded < high
        # A record without a load time comes first.
        wanted = F.coalesce(late_enough & early_enough, F.lit(low is None))
        raw.where(wanted).write.mode("append").parquet(landing)
        run(raw_stream.raw_feed_stream(spark, landing))
    remove_written(spark, landing)


def stream_upsert_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed, validated feed kept as the latest delivery of each flight."""
    root = scratch_path(spark, "stream-upsert")
    airports = read_airports(spark, data_dir)
    _in_load_order(
        spark,
        data_dir,
        lambda feed: raw_stream.upsert_stream(feed, airports, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint"),
    )
    return read_flight_table(spark, f"{root}/table")


def stream_hourly_loads_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per load hour and carrier, with those lacking a usable arrival delay."""
    root = scratch_path(spark, "stream-hourly")
    _in_load_order(spark, data_dir, lambda feed: raw_stream.hourly_loads_by_carrier(feed, f"{root}/out", f"{root}/checkpoint"))
    return raw_stream.read_snapshot(spark, f"{root}/out")


def stream_distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw record once."""
    root = scratch_path(spark, "stream-distinct")
    _in_load_order(spark, data_dir, lambda feed: raw_stream.distinct_deliveries(feed, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(read_raw_feed(spark, data_dir).schema).parquet(f"{root}/out")


def stream_running_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-carrier count and mean of reported arrival delay."""
    root = scratch_path(spark, "stream-running")
    _in_load_order(spark, data_dir, lambda feed: raw_stream.running_carrier_delay(feed, f"{root}/out", f"{root}/checkpoint"))
    return raw_stream.read_snapshot(spark, f"{root}/out")


def stream_score_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving raw records scored with the models of the latest refresh."""
    root = scratch_path(spark, "stream-score")
    models = last_models(spark, data_dir)
    _in_load_order(spark, data_dir, lambda feed: raw_stream.score_stream(feed, models, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_route_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record tagged late or on time; late ones also kept apart."""
    root = scratch_path(spark, "stream-late")
    _in_load_order(spark, data_dir, lambda feed: raw_stream.route_late_rows(feed, f"{root}/all", f"{root}/late", f"{root}/checkpoint"))
    return raw_stream.read_batches(spark, f"{root}/all")


def stream_daily_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per flight date, each day closed by a watermark on the flight date."""
    root = scratch_path(spark, "stream-daily")
    _in_load_order(spark, data_dir, lambda feed: raw_stream.daily_counts_with_watermark(feed, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")
