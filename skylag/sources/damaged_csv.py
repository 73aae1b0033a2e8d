"""Loading headed CSV in which text spans lines and some records are broken.

Whole records are read with declared types.  A record with a missing field, or with a
value that its column's type can't hold, is broken: it is kept as text in a table of
its own, so that its sender can be shown what arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.sources.feeds import csv_reader

BROKEN = "broken_record"


def read_damaged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record under ``path`` in the columns of ``schema``, and ``broken_record``.

    Text in double quotes may hold commas, line breaks and doubled quotes.  A broken
    record has NULL in every column but ``broken_record``, which holds it exactly as sent,
    without its closing line break; whole records have NULL there.  Times are in UTC.
    A record cut off inside quoted text can't be told from text that goes on, so it is
    reported together with what follows, up to the next closing quote.

    Each file is read by one task, because only a reader that starts at the
    beginning knows which line breaks lie inside text.
    """
    records = (
        csv_reader(spark)
        .schema(T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())]))
        .option("columnNameOfCorruptRecord", BROKEN)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("timeZone", "UTC")
        .csv(path)
    )
    whole = F.col(BROKEN).isNull()
    return records.select(*(F.when(whole, F.col(c)).alias(c) for c in schema.names), BROKEN)


def load_damaged_csv(spark: SparkSession, path: str, schema: T.StructType, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the whole records under ``path`` and the broken ones to two tables in the new folder ``out``.

    Both tables come from one pass over the files.  Returns the typed records and the
    broken ones, the latter in the single column ``broken_record``.
    """
    records = read_damaged_csv(spark, path, schema)
    records.withColumn("state", F.when(F.col(BROKEN).isNull(), "whole").otherwise("broken")).write.partitionBy("state").parquet(out)
    # Read through the folder above them, a table without any record is empty, not missing.
    stored = spark.read.schema(T.StructType([*records.schema.fields, T.StructField("state", T.StringType())])).parquet(out)
    whole, broken = (stored.where(F.col("state") == state) for state in ("whole", "broken"))
    return whole.select(*schema.names), broken.select(BROKEN)
