"""The daily refresh: rerun the corrected job on the feeds as they now stand.

Each run rereads both feeds in full, refits both models, and publishes a new
version holding the predictions (headed CSV), the fitted models with their
carrier dictionary, and the run metrics.  Nothing from earlier runs is reused.
Publication is atomic (see :mod:`skylag.sources.sinks`): a run stopped at any
point leaves the previous version readable, and the rerun publishes exactly
the rows an uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.config import ARR_LABEL, CORRECTED, DEP_LABEL, JobSettings
from skylag.functions.columns import month_start
from skylag.plans.delay_job import DelayJobRun, DelayModels, run_delay_job
from skylag.session import hadoop_fs
from skylag.sources.feeds import FLIGHTS_SCHEMA
from skylag.sources.sinks import (
    VERSIONS,
    latest_version,
    latest_version_path,
    published_versions,
    mark_published,
    new_version_id,
    read_csv,
    read_note,
    version_path,
    write_csv,
    write_note,
)
from skylag.operators.scoring import add_total, flag_against

# Names the state of the feeds that a version was fitted on.
FEEDS_NOTE = "feeds.txt"

PREDICTIONS_SCHEMA = T.StructType(
    list(FLIGHTS_SCHEMA.fields)
    + [
        T.StructField("pred_dep", T.DoubleType()),
        T.StructField("pred_arr", T.DoubleType()),
        T.StructField("pred_total", T.DoubleType()),
        T.StructField("delay_flag", T.IntegerType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("clean_rows", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("rmse_dep", T.DoubleType()),
        T.StructField("rmse_arr", T.DoubleType()),
        T.StructField("mean_total", T.DoubleType()),
        T.StructField("flagged_rows", T.LongType()),
    ]
)


@dataclass
class RefreshResult:
    """The published version, its folder and the run metrics."""

    version: str
    path: str
    metrics: DataFrame


def run_metrics(run: DelayJobRun) -> dict:
    """Row counts, test errors, mean total and flagged rows of one corrected run."""
    counts = run.split.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
    ).first()
    scored = run.predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col(DEP_LABEL) - F.col("pred_dep")) ** 2)).alias("rmse_dep"),
        F.sqrt(F.avg((F.col(ARR_LABEL) - F.col("pred_arr")) ** 2)).alias("rmse_arr"),
        F.count_if(F.col("delay_flag") == 1).alias("flagged_rows"),
    ).first()
    return {
        "clean_rows": counts["clean_rows"],
        "train_rows": counts["train_rows"],
        "test_rows": scored["test_rows"],
        "rmse_dep": scored["rmse_dep"],
        "rmse_arr": scored["rmse_arr"],
        "mean_total": run.mean_total,
        "flagged_rows": scored["flagged_rows"],
    }


def refresh_predictions(
    spark: SparkSession,
    raw: DataFrame,
    curated: DataFrame,
    out_root: str,
    settings: JobSettings = CORRECTED,
    feeds: str | None = None,
) -> RefreshResult:
    """Refit on both feeds and publish predictions, models and metrics atomically.

    The clean table is written once under the checkpoint root for the model
    steps and deleted when the version is published.  ``feeds`` names the state of the
    feeds (see :func:`feeds_state`), so that later runs can tell whether the models are up to
    date.  A run that fails removes what it wrote.
    """
    run = run_delay_job(raw, curated, settings)
    version = new_version_id()
    path = version_path(out_root, version)
    try:
        write_csv(run.predictions.select(*PREDICTIONS_SCHEMA.fieldNames()), f"{path}/predictions")
        run.models.save(f"{path}/model")
        metrics = spark.createDataFrame([run_metrics(run)], METRICS_SCHEMA)
        metrics.coalesce(1).write.mode("overwrite").json(f"{path}/metrics")
        if feeds is not None:
            write_note(spark, f"{path}/{FEEDS_NOTE}", feeds)
        mark_published(spark, out_root, version)
    except BaseException:
        fs, partial = hadoop_fs(spark, path)
        fs.delete(partial, True)
        raise
    finally:
        run.release()
    return RefreshResult(version, path, metrics)


def published_predictions(spark: SparkSession, out_root: str) -> DataFrame:
    """The predictions of the newest published refresh."""
    return read_csv(spark, f"{latest_version_path(spark, out_root)}/predictions", PREDICTIONS_SCHEMA)


def published_models(spark: SparkSession, out_root: str) -> DelayModels:
    """The fitted models of the newest published refresh."""
    return DelayModels.load(f"{latest_version_path(spark, out_root)}/model")


def feeds_state(*feeds: DataFrame) -> str:
    """A digest of the files behind ``feeds``: it changes when files are added, removed or replaced."""
    digest = hashlib.sha256()
    for feed in feeds:
        files = sorted(feed.inputFiles())
        for file in files:
            digest.update(file.encode() + b"\n")
        for folder in {file.rpartition("/")[0] for file in files} if len(files) != 1 else files:
            fs, path = hadoop_fs(feed.sparkSession, folder)
            digest.update(f"{fs.getFileStatus(path).getModificationTime()} {fs.getContentSummary(path).getLength()}\n".encode())
    return digest.hexdigest()


def current_models(spark: SparkSession, raw: DataFrame, curated: DataFrame, out_root: str) -> DelayModels:
    """The models of the last refresh under ``out_root``; a refresh runs first only if the feeds have changed since."""
    state, version = feeds_state(raw, curated), latest_version(spark, out_root)
    if version is None or read_note(spark, f"{version_path(out_root, version)}/{FEEDS_NOTE}") != state:
        refresh_predictions(spark, raw, curated, out_root, feeds=state)
    return published_models(spark, out_root)


def refresh_history(spark: SparkSession, out_root: str) -> DataFrame:
    """Run metrics of every published refresh under ``out_root``, with its version.

    All versions' metrics are read in one pass through a path pattern; versions
    without a publication marker (runs that stopped) are left out.
    """
    published = published_versions(spark, out_root)
    if not published:
        return spark.createDataFrame([], T.StructType([T.StructField("version", T.StringType()), *METRICS_SCHEMA.fields]))
    # One row per published version: the publication markers themselves.
    markers = spark.createDataFrame([(v,) for v in published], "version string")
    metrics = spark.read.schema(METRICS_SCHEMA).json(f"{out_root.rstrip('/')}/{VERSIONS}/*/metrics")
    version = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
    tagged = metrics.select(version.alias("version"), *METRICS_SCHEMA.fieldNames())
    return tagged.join(F.broadcast(markers), "version")


def score_flights(models: DelayModels, flights: DataFrame, direction: str = "above") -> DataFrame:
    """Score flights with stored models and flag them against the batch mean.

    A NULL or unknown carrier gets NULL predictions and flag 0; the mean is
    taken over the non-NULL totals of the batch.
    """
    scored = add_total(models.score(flights), "pred_dep", "pred_arr", "pred_total")
    mean_total = scored.agg(F.avg("pred_total")).first()[0]
    return flag_against(scored, "pred_total", mean_total, direction, "delay_flag")


def monthly_performance(scored_test: DataFrame, date_col: str = "FlightDate") -> DataFrame:
    """Test rows and both RMSEs per calendar month of the flight date."""
    return (
        scored_test.groupBy(month_start(date_col).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.sqrt(F.avg((F.col(DEP_LABEL) - F.col("pred_dep")) ** 2)).alias("rmse_dep"),
            F.sqrt(F.avg((F.col(ARR_LABEL) - F.col("pred_arr")) ** 2)).alias("rmse_arr"),
        )
    )


def append_performance_history(
    report: DataFrame, history_path: str, run_date: dt.date | None = None, run_id: str | None = None
) -> None:
    """Append a performance report to a history table, tagged with the run's date and id.

    Every run has an entry of its own, also several on one date.  A retry that passes the
    ``run_id`` of the failed attempt replaces only that attempt's rows.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    (
        report.withColumn("run_date", F.lit(run_date))
        .withColumn("run_id", F.lit(run_id or new_version_id()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "run_id")
        .parquet(history_path)
    )


__all__ = [
    "METRICS_SCHEMA",
    "PREDICTIONS_SCHEMA",
    "RefreshResult",
    "append_performance_history",
    "current_models",
    "feeds_state",
    "monthly_performance",
    "published_models",
    "published_predictions",
    "refresh_history",
    "refresh_predictions",
    "run_metrics",
    "score_flights",
]
