"""Files that land between two runs in one session: jobs and streams see them all."""

from __future__ import annotations

from collections import Counter

import pytest

from skylag.jobs import model_jobs, stream_jobs
from skylag.sources.feeds import read_airports, read_flights, read_raw_feed


@pytest.fixture
def growing_dir(spark, small_dir, tmp_path):
    """A folder of tables whose raw feed holds its first half, and a function that lands the rest."""
    raw = read_raw_feed(spark, small_dir)
    first, rest = raw.where("FlightNum % 2 = 0"), raw.where("FlightNum % 2 <> 0 OR FlightNum IS NULL")
    folder = str(tmp_path)
    read_flights(spark, small_dir).write.parquet(f"{folder}/flights.parquet")
    read_airports(spark, small_dir).write.parquet(f"{folder}/airports.parquet")
    first.repartition(3).write.parquet(f"{folder}/raw_flight_data.parquet")
    return folder, lambda: rest.repartition(3).write.mode("append").parquet(f"{folder}/raw_flight_data.parquet")


def test_later_runs_see_files_that_landed_since(spark, small_dir, growing_dir):
    folder, land_the_rest = growing_dir
    before = model_jobs.clean_flights(spark, folder).count()
    flagged = model_jobs.delay_job_corrected(spark, folder).count()
    land_the_rest()
    whole = model_jobs.clean_flights(spark, small_dir).count()
    assert before < model_jobs.clean_flights(spark, folder).count() == whole
    assert flagged < model_jobs.delay_job_corrected(spark, folder).count()


@pytest.mark.parametrize(
    "name",
    [
        "stream_distinct_deliveries",
        "stream_upsert_raw_flights",
        "stream_hourly_loads_by_carrier",
        "stream_running_carrier_delay",
        "stream_route_late_rows",
        "stream_score_raw_flights",
    ],
)
def test_streams_over_files_of_mixed_load_times_lose_nothing(spark, small_dir, growing_dir, monkeypatch, name):
    folder, land_the_rest = growing_dir
    land_the_rest()
    job = getattr(stream_jobs, name)
    expected = Counter(job(spark, small_dir).collect())
    monkeypatch.setattr(stream_jobs, "FILES_PER_BATCH", 2)
    assert Counter(job(spark, folder).collect()) == expected


def test_daily_counts_over_several_slices_close_each_day_once(spark, growing_dir, monkeypatch):
    monkeypatch.setattr(stream_jobs, "FILES_PER_BATCH", 2)
    days = [row["FlightDate"] for row in stream_jobs.stream_daily_counts_with_watermark(spark, growing_dir[0]).collect()]
    assert days and len(days) == len(set(days))
