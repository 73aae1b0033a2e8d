"""Validating the raw flight feed on load.

A raw record is valid when

1. ``flight_number``: FlightNum is present and positive;
2. ``carrier``: Carrier, trimmed and upper-cased, is two ASCII letters or digits;
3. ``day_fields``: DayofMonth and DayOfWeek (1 = Monday) match FlightDate;
4. ``airport``: origin and destination differ and both are known airports;
5. ``delay``: each delay text is missing (NULL, empty, NA, N/A, null) or an integer.

Valid records become typed rows (carrier cleaned, delays as integers); invalid
records go to quarantine unchanged, with the first rule they break.  The
airport table is a small fixed list, sent whole to every task behind a size
check, so validation adds no shuffle of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, DEP_LABEL, RAW_COLUMNS
from skylag.functions.columns import (
    delay_is_readable,
    delay_minutes,
    iso_weekday,
    normalized_carrier,
    trimmed_carrier,
)

RULES = ("flight_number", "carrier", "day_fields", "airport", "delay")


def _known(airports: DataFrame, key: str, flag: str) -> DataFrame:
    return (
        airports.where(F.col("airport_id").isNotNull())
        .select(F.col("airport_id").alias(key))
        .distinct()
        .withColumn(flag, F.lit(True))
    )


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def with_rule_checks(raw: DataFrame, airports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``reason``: the first broken rule, or NULL for a valid record.  Other columns than the feed's go unless in ``keep``."""
    joined = raw.join(_known(airports, "OriginAirportID", "_origin_known"), "OriginAirportID", "left").join(
        _known(airports, "DestAirportID", "_dest_known"), "DestAirportID", "left"
    )
    date = F.col("FlightDate")
    ok = {
        "flight_number": _true(F.col("FlightNum") > 0),
        "carrier": normalized_carrier("Carrier").isNotNull(),
        "day_fields": _true(
            (F.col("DayofMonth") == F.dayofmonth(date)) & (F.col("DayOfWeek") == iso_weekday(date))
        ),
        "airport": _true(
            (F.col("OriginAirportID") != F.col("DestAirportID"))
            & F.col("_origin_known")
            & F.col("_dest_known")
        ),
        "delay": delay_is_readable(DEP_LABEL) & delay_is_readable(ARR_LABEL),
    }
    reason = F.lit(None).cast("string")
    for rule in reversed(RULES):
        reason = F.when(~ok[rule], F.lit(rule)).otherwise(reason)
    return joined.withColumn("reason", reason).select(*RAW_COLUMNS, "reason", *keep)


def typed_valid_rows(checked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid records as typed flights: carrier cleaned, delays as integers, and the columns ``keep``."""
    return checked.where(F.col("reason").isNull()).select(
        "DayofMonth",
        "DayOfWeek",
        trimmed_carrier("Carrier").alias("Carrier"),
        "FlightNum",
        "OriginAirportID",
        "DestAirportID",
        delay_minutes(DEP_LABEL).alias(DEP_LABEL),
        delay_minutes(ARR_LABEL).alias(ARR_LABEL),
        "FlightDate",
        "LoadedAt",
        *keep,
    )


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Invalid records exactly as delivered, with the first rule they break."""
    return checked.where(F.col("reason").isNotNull())


def validate_feed(raw: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (typed valid rows, quarantined rows with a reason)."""
    checked = with_rule_checks(raw, airports)
    return typed_valid_rows(checked), quarantined_rows(checked)


def load_feed(
    raw: DataFrame, airports: DataFrame, valid_path: str, quarantine_path: str
) -> None:
    """Validate the feed and write both sides as Parquet, replacing earlier loads.

    The checked feed is kept while both sides are written, so the raw files
    are read once.  Loading the same feed again leaves the same tables.
    """
    checked = with_rule_checks(raw, airports).persist()
    try:
        typed_valid_rows(checked).write.mode("overwrite").parquet(valid_path)
        quarantined_rows(checked).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
