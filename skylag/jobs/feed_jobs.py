"""Ready-to-run jobs on the raw flight feed, each a function of (spark, data_dir).

They load and validate the feed, keep the latest delivery of each flight, and
audit the feed's repeats, corrections, late loads and malformed fields.
Jobs that write tables put them in a fresh folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.operators import audits, cleaning, conflicts
from skylag.operators.upsert import merge_latest, read_flight_table
from skylag.operators.validation import load_feed, validate_feed
from skylag.operators.versions import load_versions, read_versions
from skylag.session import remove_written, scratch_path, write_and_reread
from skylag.sources.bucketed import complete_flights, store_by_flight
from skylag.sources.feeds import (
    FLIGHTS_SCHEMA,
    RAW_FEED_SCHEMA,
    TYPED_FEED_SCHEMA,
    read_airports,
    read_flights,
    read_raw_feed,
)
from skylag.sources.sinks import read_csv, write_csv


def _load(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = scratch_path(spark, "feed-load")
    valid, quarantine = f"{root}/flights", f"{root}/quarantine"
    load_feed(read_raw_feed(spark, data_dir), read_airports(spark, data_dir), valid, quarantine)
    return valid, quarantine


def ingest_raw_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated raw records as a typed flight table (written, then read back)."""
    valid, _ = _load(spark, data_dir)
    return spark.read.schema(TYPED_FEED_SCHEMA).parquet(valid)


def quarantine_invalid_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw records, unchanged, with the first rule each breaks."""
    _, quarantine = _load(spark, data_dir)
    schema = RAW_FEED_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    return spark.read.schema(f"{schema}, reason string").parquet(quarantine)


def upsert_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated feed merged into a flight table where the latest delivery wins."""
    valid, _ = validate_feed(read_raw_feed(spark, data_dir), read_airports(spark, data_dir))
    table = scratch_path(spark, "latest-flights")
    merge_latest(spark, valid, table)
    return read_flight_table(spark, table)


def csv_roundtrip_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated flight table written as headed CSV (twice, replacing) and read back."""
    out = scratch_path(spark, "flights-csv")
    flights = read_flights(spark, data_dir)
    write_csv(flights, out)
    write_csv(flights, out)
    return read_csv(spark, out, FLIGHTS_SCHEMA)


def drop_missing_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without a NULL in any column."""
    return cleaning.drop_missing(read_raw_feed(spark, data_dir))


def drop_duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each whole raw row."""
    return cleaning.drop_duplicates(read_raw_feed(spark, data_dir))


def parse_delay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delay text with the minutes it reads as and how often it occurs."""
    return audits.parse_delay_text(read_raw_feed(spark, data_dir))


def filter_valid_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose two delays both read as integers, with the integers."""
    return cleaning.filter_valid_strict(read_raw_feed(spark, data_dir))


def filter_valid_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows passing the interactive script's differently bracketed delay check."""
    return cleaning.filter_valid_loose(read_raw_feed(spark, data_dir))


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows by days between flight date and load date."""
    return audits.late_load_report(read_raw_feed(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights delivered more than once, with copies and versions."""
    return audits.duplicate_delivery_report(read_raw_feed(spark, data_dir))


def delay_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose delays changed between first and last delivery."""
    return audits.delay_corrections_audit(read_raw_feed(spark, data_dir))


def unknown_airport_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport ids of the raw feed missing from the airport table."""
    return audits.unknown_airport_rows(read_raw_feed(spark, data_dir), read_airports(spark, data_dir))


def day_field_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw rows whose day fields disagree with the flight date."""
    return audits.day_field_mismatches(read_raw_feed(spark, data_dir))


def carrier_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw carrier spellings that are not clean codes."""
    return audits.carrier_spelling_variants(read_raw_feed(spark, data_dir))


def feed_conflicts_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, how many raw records differ in it from the curated record of their flight."""
    return conflicts.conflicts_by_field(read_raw_feed(spark, data_dir), read_flights(spark, data_dir))


def repair_quarantined_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw records mended from the curated flight they belong to, and merged into the typed flight table."""
    airports = read_airports(spark, data_dir)
    valid, rejected = validate_feed(read_raw_feed(spark, data_dir), airports)
    # The few rejected records are stored, so that the joins do not validate the whole feed again.
    rejected, written = write_and_reread(rejected, "rejected-flights")
    try:
        mended, _ = write_and_reread(conflicts.mend_rejected(rejected, read_flights(spark, data_dir), airports), "mended-flights")
    finally:
        remove_written(spark, written)
    table = scratch_path(spark, "latest-flights")
    # Merging keeps one row per flight, so mending the same records again adds none.
    merge_latest(spark, valid.unionByName(mended.drop("reason")), table)
    return mended


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each flight's raw record with the time during which it was the latest."""
    valid, _ = validate_feed(read_raw_feed(spark, data_dir), read_airports(spark, data_dir))
    history = scratch_path(spark, "flight-versions")
    load_versions(spark, valid, history)
    return read_versions(spark, history)


def master_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete flight table: curated records, and the latest valid delivery of flights without one."""
    root = scratch_path(spark, "master-flights")
    valid, _ = validate_feed(read_raw_feed(spark, data_dir), read_airports(spark, data_dir))
    curated = store_by_flight(read_flights(spark, data_dir), f"{root}/curated")
    deliveries = store_by_flight(valid, f"{root}/deliveries")
    merged, _ = write_and_reread(complete_flights(curated, deliveries), "master-flights")
    return merged
