"""Keeping a flight table that holds the latest delivery of each flight.

``latest_per_flight`` picks, for every flight key, the row with the greatest
load time (ties go to the greatest remaining values, so the pick never depends
on batching or order).  It is one hash aggregation: a flight has only a few
deliveries, so no key is hot.

``merge_latest`` applies a batch to a stored table.  The table is cut by flight
month.  A merge reads and rewrites only the months its batch touches: it writes
them to a new version folder and then publishes a small index naming the
version that holds each month.  A merge stopped at any point leaves the earlier
index, and with it every earlier row, in place.  Merging a batch twice changes
nothing.  One merge at a time may write to a table.  Folders of replaced months
stay until the table's owner removes them, so a reader that began earlier can finish.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.config import FLIGHT_KEY
from skylag.functions.columns import month_start
from skylag.session import hadoop_fs
from skylag.sources.feeds import TYPED_FEED_SCHEMA
from skylag.sources.sinks import new_version_id, version_path

MONTH = "flight_month"
_INDEX = "months"


def latest_per_flight(rows: DataFrame, key=FLIGHT_KEY, order: str = "LoadedAt") -> DataFrame:
    """One row per flight key: the one loaded last."""
    others = [c for c in rows.columns if c not in key and c != order]
    best = F.max(F.struct(order, *others)).alias("_best")
    return rows.groupBy(*key).agg(best).select(
        *[F.col(f"_best.{c}").alias(c) if c not in key else F.col(c) for c in rows.columns]
    )


def _month() -> Column:
    """The month folder of a flight; flights without a date share one."""
    return F.coalesce(F.date_format(month_start("FlightDate"), "yyyy-MM"), F.lit("undated"))


def month_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The version folder that holds each month of the table at ``path``; empty before its first merge."""
    fs, folder = hadoop_fs(spark, f"{path.rstrip('/')}/{_INDEX}")
    if not fs.exists(folder):
        return {}
    names = sorted(n for n in (s.getPath().getName() for s in fs.listStatus(folder)) if n.endswith(".json"))
    if not names:
        return {}
    return json.loads(spark.read.text(f"{path.rstrip('/')}/{_INDEX}/{names[-1]}", wholetext=True).first()[0])


def _publish(spark: SparkSession, path: str, version: str, versions: dict[str, str]) -> None:
    """Make ``versions`` the table's index; the rename shows it whole or not at all."""
    fs, partial = hadoop_fs(spark, f"{path.rstrip('/')}/{_INDEX}/{version}.partial")
    stream = fs.create(partial, True)
    stream.write(bytearray(json.dumps(versions).encode()))
    stream.close()
    _, final = hadoop_fs(spark, f"{path.rstrip('/')}/{_INDEX}/{version}.json")
    if not fs.rename(partial, final):
        raise OSError(f"could not publish {final}")


def _read_months(spark: SparkSession, path: str, versions: dict[str, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], TYPED_FEED_SCHEMA)
    folders = [f"{version_path(path, version)}/{MONTH}={month}" for month, version in sorted(versions.items())]
    return spark.read.schema(TYPED_FEED_SCHEMA).parquet(*folders)


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """A merged flight table in the typed feed's columns."""
    return _read_months(spark, path, month_versions(spark, path))


def merged_months(spark: SparkSession, batch: DataFrame, path: str) -> tuple[DataFrame, list[str]]:
    """The months that ``batch`` touches, with the batch merged into them, and their names."""
    rows = batch.select(*TYPED_FEED_SCHEMA.fieldNames())
    # The calendar bounds this list.
    months = [row[0] for row in rows.select(_month()).distinct().collect()]
    versions = month_versions(spark, path)
    stored = _read_months(spark, path, {m: versions[m] for m in months if m in versions})
    return latest_per_flight(stored.unionByName(rows)), months


def merge_latest(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge typed flight rows into the table at ``table_path``, latest delivery winning."""
    merged, months = merged_months(spark, batch, table_path)
    if not months:
        return
    version = new_version_id()
    # The rebalance hint lets adaptive execution size the writing tasks per
    # month: small months are coalesced into few files, a large month is split
    # into many, instead of every task writing a file for every month.
    (
        merged.withColumn(MONTH, _month())
        .hint("rebalance", MONTH)
        .write.partitionBy(MONTH)
        .parquet(version_path(table_path, version))
    )
    _publish(spark, table_path, version, month_versions(spark, table_path) | dict.fromkeys(months, version))
