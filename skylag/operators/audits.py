"""Audits of the raw flight feed: repeats, corrections, late loads and bad fields.

The raw feed arrives as delivered: records sent twice, sent again with final
delays, loaded weeks late, with misspelt carriers and day fields that disagree
with the flight date.  These reports measure each problem.  All of them are
grouped aggregations with map-side partial sums, so a hub airport or a large
carrier never funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, DEP_LABEL, RAW_COLUMNS
from skylag.functions.columns import (
    delay_minutes,
    is_clean_carrier,
    iso_weekday,
    load_lag_days,
    normalized_carrier,
    trimmed_carrier,
)

# A flight in the raw feed: carrier trimmed and upper-cased.
RAW_KEY = ("FlightDate", "Carrier", "FlightNum", "OriginAirportID")


def keyed_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with a usable flight key: ``key_carrier`` is the trimmed, upper-cased carrier.

    Rows with a NULL carrier or flight number have no key and are left out.
    """
    return raw.where(F.col("Carrier").isNotNull() & F.col("FlightNum").isNotNull()).withColumn(
        "key_carrier", trimmed_carrier("Carrier")
    )


def _key_columns() -> list:
    return [F.col("FlightDate"), F.col("key_carrier").alias("Carrier"), F.col("FlightNum"), F.col("OriginAirportID")]


def late_load_report(raw: DataFrame) -> DataFrame:
    """Raw rows per number of days between the flight date and the UTC load date."""
    lag = load_lag_days("LoadedAt", "FlightDate").cast("int")
    return raw.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Flights delivered more than once: deliveries, distinct versions, first and last load."""
    keyed = keyed_raw(raw).select(*_key_columns(), *[F.col(c).alias(f"_v_{c}") for c in RAW_COLUMNS])
    versions = [f"_v_{c}" for c in RAW_COLUMNS if c != "LoadedAt"]
    per_version = keyed.groupBy(*RAW_KEY, *versions).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v_LoadedAt").alias("lo"),
        F.max("_v_LoadedAt").alias("hi"),
    )
    per_key = per_version.groupBy(*RAW_KEY).agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_loaded"),
        F.max("hi").alias("last_loaded"),
    )
    return per_key.where(F.col("deliveries") >= 2).select(
        *RAW_KEY,
        F.col("deliveries").cast("bigint"),
        F.col("versions").cast("bigint"),
        "first_loaded",
        "last_loaded",
    )


def delay_corrections_audit(raw: DataFrame) -> DataFrame:
    """Flights whose delays differ between their first and their last delivery.

    The rows at the earliest and at the latest load time of a flight must agree
    among themselves; flights where they do not are left out as ambiguous.

    Both steps are hash aggregations over fixed-width values: per flight and
    load time, counts and extremes of each delay tell whether the rows agree
    (and give the common value); per flight, ``min_by`` and ``max_by`` on the
    load time pick the first and the last load.
    """
    keyed = keyed_raw(raw).select(
        *_key_columns(),
        "LoadedAt",
        delay_minutes(DEP_LABEL).alias("dep"),
        delay_minutes(ARR_LABEL).alias("arr"),
    )
    n = F.count(F.lit(1))

    def agrees(c: str):
        # All NULL, or all present and equal.
        return (F.count(c) == 0) | ((F.count(c) == n) & (F.min(c) == F.max(c)))

    per_load = keyed.groupBy(*RAW_KEY, "LoadedAt").agg(
        (agrees("dep") & agrees("arr")).alias("same"),
        F.min("dep").alias("dep"),
        F.min("arr").alias("arr"),
    )
    per_key = per_load.groupBy(*RAW_KEY).agg(
        F.min_by("same", "LoadedAt").alias("first_same"),
        F.min_by("dep", "LoadedAt").alias("first_dep"),
        F.min_by("arr", "LoadedAt").alias("first_arr"),
        F.max_by("same", "LoadedAt").alias("last_same"),
        F.max_by("dep", "LoadedAt").alias("last_dep"),
        F.max_by("arr", "LoadedAt").alias("last_arr"),
        F.min("LoadedAt").alias("first_loaded"),
        F.max("LoadedAt").alias("last_loaded"),
    )
    changed = (
        F.col("first_same")
        & F.col("last_same")
        & ~(F.col("first_dep").eqNullSafe(F.col("last_dep")) & F.col("first_arr").eqNullSafe(F.col("last_arr")))
    )
    return per_key.where(changed).select(
        *RAW_KEY, "first_dep", "first_arr", "last_dep", "last_arr", "first_loaded", "last_loaded"
    )


def unknown_airport_rows(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport ids the raw feed uses but the airport table does not know, with use counts."""
    ends = raw.select(
        F.explode(
            F.array(
                F.struct(F.col("OriginAirportID").alias("airport_id"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("DestAirportID").alias("airport_id"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("e")
    ).select("e.*")
    known = airports.select("airport_id").where(F.col("airport_id").isNotNull())
    unknown = ends.where(F.col("airport_id").isNotNull()).join(known, "airport_id", "left_anti")
    return unknown.groupBy("airport_id").agg(
        F.sum("o").cast("bigint").alias("as_origin"), F.sum("d").cast("bigint").alias("as_destination")
    )


def day_field_mismatches(raw: DataFrame) -> DataFrame:
    """Rows whose day-of-month or weekday disagree with the flight date, by problem."""
    dom, dow, date = F.col("DayofMonth"), F.col("DayOfWeek"), F.col("FlightDate")
    counts = raw.agg(
        F.count_if(dom.isNull()).alias("day_of_month_null"),
        F.count_if(dom.isNotNull() & (dom != F.dayofmonth(date))).alias("day_of_month_wrong"),
        F.count_if(dow.isNull() | ~dow.between(1, 7)).alias("day_of_week_out_of_range"),
        F.count_if(dow.between(1, 7) & (dow != iso_weekday(date))).alias("day_of_week_wrong"),
    )
    return counts.select(
        F.expr(
            "stack(4, 'day_of_month_null', day_of_month_null, 'day_of_month_wrong', day_of_month_wrong, "
            "'day_of_week_out_of_range', day_of_week_out_of_range, 'day_of_week_wrong', day_of_week_wrong)"
        ).alias("problem", "rows")
    ).select("problem", F.col("rows").cast("bigint"))


def carrier_spelling_variants(raw: DataFrame) -> DataFrame:
    """Raw carrier texts that are not clean codes, with the code they stand for, if any."""
    return (
        raw.where(F.col("Carrier").isNotNull() & ~is_clean_carrier("Carrier"))
        .groupBy(F.col("Carrier").alias("carrier_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("carrier_text", normalized_carrier("carrier_text").alias("normalized"), "rows")
    )


def parse_delay_text(raw: DataFrame) -> DataFrame:
    """Each distinct delay text of either delay column, the minutes it reads as, and its cells."""
    texts = raw.select(F.explode(F.array(F.col(DEP_LABEL), F.col(ARR_LABEL))).alias("delay_text"))
    return (
        texts.where(F.col("delay_text").isNotNull())
        .groupBy("delay_text")
        .agg(F.count(F.lit(1)).alias("cells"))
        .select("delay_text", delay_minutes("delay_text").alias("minutes"), "cells")
    )
