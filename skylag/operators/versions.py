"""Every version of each flight's record with the time during which it was the latest.

Closed versions never change again, so each load appends its newly closed ones
and replaces only the open ones.  A load is published when all of it is written;
one that stops midway leaves the earlier history as it was, and loading the same deliveries
again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, DEP_LABEL, FLIGHT_KEY
from skylag.sources.sinks import mark_published, new_version_id, published_versions, version_path

CONTENT = ("DestAirportID", DEP_LABEL, ARR_LABEL)
VERSIONS_SCHEMA = (
    "FlightDate date, Carrier string, FlightNum int, OriginAirportID long, version int, "
    "DestAirportID long, DepDelay int, ArrDelay int, valid_from timestamp, valid_to timestamp"
)


def flight_versions(deliveries: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """The versions that ``deliveries`` (typed rows with ``LoadedAt``) make of each flight, following ``open_versions``.

    Of several contents loaded at one time, the greatest counts.  A delivery
    that differs from the one before starts a version; equal ones add none.
    """
    content = F.struct(*CONTENT)
    known = deliveries.groupBy(*FLIGHT_KEY, "LoadedAt").agg(F.max(content).alias("content"))
    known = known.withColumn("version", F.lit(None).cast("int"))
    if open_versions is not None:
        earlier = open_versions.select(*FLIGHT_KEY, F.col("valid_from").alias("LoadedAt"), content.alias("content"), "version")
        known = known.unionByName(earlier)
    # A flight has a few deliveries.
    in_order = Window.partitionBy(*FLIGHT_KEY).orderBy("LoadedAt")
    before = F.lag("content").over(in_order)
    starts = known.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("content")))
    number = F.coalesce(F.first("version").over(in_order), F.lit(1)) + F.row_number().over(in_order) - 1
    return starts.select(
        *FLIGHT_KEY,
        number.cast("int").alias("version"),
        "content.*",
        F.col("LoadedAt").alias("valid_from"),
        F.lead("LoadedAt").over(in_order).alias("valid_to"),
    )


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The whole history at ``path``: closed versions of every load and the open ones of the last."""
    loads = published_versions(spark, path)
    if not loads:
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    folders = [f"{version_path(path, load)}/closed" for load in loads]
    return spark.read.schema(VERSIONS_SCHEMA).parquet(*folders, f"{version_path(path, loads[-1])}/open")


def load_versions(spark: SparkSession, deliveries: DataFrame, path: str) -> None:
    """Add deliveries loaded after those already in the history at ``path``; earlier ones are skipped."""
    loads = published_versions(spark, path)
    open_versions = None
    if loads:
        last = version_path(path, loads[-1])
        open_versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{last}/open")
        until = spark.read.schema("until timestamp").parquet(f"{last}/until").first()["until"]
        deliveries = deliveries.where(F.col("LoadedAt") > F.lit(until)) if until else deliveries
    newest = deliveries.agg(F.max("LoadedAt").alias("until"))
    if newest.first()["until"] is None and loads:
        return
    load = new_version_id()
    out = version_path(path, load)
    versions = flight_versions(deliveries, open_versions).persist()
    try:
        versions.where(F.col("valid_to").isNotNull()).write.parquet(f"{out}/closed")
        versions.where(F.col("valid_to").isNull()).write.parquet(f"{out}/open")
    finally:
        versions.unpersist()
    newest.write.parquet(f"{out}/until")
    mark_published(spark, path, load)
