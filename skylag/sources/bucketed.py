"""Flight tables stored in buckets by flight key, so that later joins on the key need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import FLIGHT_COLUMNS, FLIGHT_KEY
from skylag.operators.upsert import latest_per_flight

BUCKETS = 64


def store_by_flight(df: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` under ``path`` in ``buckets`` buckets of flight keys and return the stored table.

    The rows are dealt to the buckets before writing, so each bucket is one file.  Tables
    stored with the same number of buckets join and group by flight key without a shuffle.
    """
    spark = df.sparkSession
    name = f"flights_{uuid.uuid4().hex}"
    placed = df.repartition(buckets, *FLIGHT_KEY)
    placed.write.bucketBy(buckets, *FLIGHT_KEY).sortBy(*FLIGHT_KEY).option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def complete_flights(curated: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per flight from both stored feeds, with ``source``: the curated record or, without one, the latest valid delivery."""
    known = curated.dropDuplicates([*FLIGHT_KEY, *(c for c in FLIGHT_COLUMNS if c not in FLIGHT_KEY)])
    others = latest_per_flight(deliveries).join(curated.select(*FLIGHT_KEY), list(FLIGHT_KEY), "left_anti")
    return known.select(*FLIGHT_COLUMNS, F.lit("curated").alias("source")).unionByName(
        others.select(*FLIGHT_COLUMNS, F.lit("raw").alias("source"))
    )
