"""Declared schemas and readers for the flight feeds and the airport table.

Every reader takes the schema it expects instead of inferring one, so a bad
token in one file cannot silently turn a numeric column into text.  Parquet is
the default format; the raw feed is also accepted as headed CSV, the form in
which it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("DayofMonth", T.IntegerType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Carrier", T.StringType()),
        T.StructField("FlightNum", T.IntegerType()),
        T.StructField("OriginAirportID", T.LongType()),
        T.StructField("DestAirportID", T.LongType()),
        T.StructField("DepDelay", T.IntegerType()),
        T.StructField("ArrDelay", T.IntegerType()),
        T.StructField("FlightDate", T.DateType()),
    ]
)

RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("DayofMonth", T.IntegerType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Carrier", T.StringType()),
        T.StructField("FlightNum", T.IntegerType()),
        T.StructField("OriginAirportID", T.LongType()),
        T.StructField("DestAirportID", T.LongType()),
        T.StructField("DepDelay", T.StringType()),
        T.StructField("ArrDelay", T.StringType()),
        T.StructField("FlightDate", T.DateType()),
        T.StructField("LoadedAt", T.TimestampType()),
    ]
)

# A validated raw record: delays read as whole minutes, load time kept.
TYPED_FEED_SCHEMA = T.StructType(
    [f for f in FLIGHTS_SCHEMA.fields] + [T.StructField("LoadedAt", T.TimestampType())]
)

SCHEDULED_SCHEMA = T.StructType(
    [f for f in FLIGHTS_SCHEMA.fields if f.name not in ("DepDelay", "ArrDelay")]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)


# The CSV parser returns its null marker for an unquoted empty field and
# empty text for a quoted one ("").  Reading with a marker no real field can
# equal, and then treating that marker as NULL, keeps the two apart.
CSV_NULL_MARKER = "\u0000"


def csv_reader(spark: SparkSession):
    """A reader for headed CSV: unquoted empty fields are NULL, quoted ones empty text.

    White space around values is kept, as delivered.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", CSV_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one table with a declared schema, as Parquet or as headed CSV."""
    if fmt == "csv":
        return csv_reader(spark).schema(schema).csv(path)
    return spark.read.schema(schema).format(fmt).load(path)


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw flight feed as delivered: delays are text, one row per delivery."""
    return read_table(spark, table_path(data_dir, "raw_flight_data"), RAW_FEED_SCHEMA)


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated flight table."""
    return read_table(spark, table_path(data_dir, "flights"), FLIGHTS_SCHEMA)


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport reference table."""
    return read_table(spark, table_path(data_dir, "airports"), AIRPORTS_SCHEMA)


def read_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upcoming flights that have not flown yet."""
    return read_table(spark, table_path(data_dir, "scheduled_flights"), SCHEDULED_SCHEMA)
