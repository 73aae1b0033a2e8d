"""Models and histories that outlive a run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skylag.jobs import model_jobs
from skylag.plans import refresh
from skylag.sources.feeds import read_scheduled


def test_second_scoring_fits_nothing(spark, small_dir, monkeypatch):
    first = model_jobs.score_scheduled_flights(spark, small_dir)
    monkeypatch.setattr(refresh, "refresh_predictions", lambda *a, **k: pytest.fail("fitted again"))
    second = model_jobs.score_scheduled_flights(spark, small_dir)
    assert first.exceptAll(second).isEmpty() and first.count() == second.count()


def test_outlook_counts_every_flight_at_both_ends(spark, small_dir):
    rows = model_jobs.schedule_delay_outlook(spark, small_dir).toPandas()
    scored = model_jobs.score_scheduled_flights(spark, small_dir).toPandas()
    assert rows.departures.sum() == rows.arrivals.sum() == read_scheduled(spark, small_dir).count()
    assert rows.flagged_departures.sum() == scored.delay_flag.sum()
    assert not rows.duplicated(["airport_id", "FlightDate"]).any()
    means = scored.groupby(["DestAirportID", "FlightDate"]).pred_arr.mean()
    found = rows.set_index(["airport_id", "FlightDate"]).mean_pred_arr
    assert all(found[key] == pytest.approx(mean, nan_ok=True) for key, mean in means.items())


def test_runs_of_one_date_have_entries_of_their_own(spark, tmp_path):
    report = spark.range(3).select(F.col("id").alias("test_rows"))
    day = dt.date(2026, 1, 5)
    for run_id in ("a", "b", "b"):
        refresh.append_performance_history(report, str(tmp_path / "history"), day, run_id)
    runs = spark.read.parquet(str(tmp_path / "history")).groupBy("run_id").count().collect()
    assert sorted(map(tuple, runs)) == [("a", 3), ("b", 3)]


def test_each_performance_report_adds_to_one_history(spark, small_dir):
    history = f"{model_jobs.published_root(spark, small_dir)}/performance-history"
    for runs in (1, 2):
        model_jobs.model_performance_report(spark, small_dir)
        assert spark.read.parquet(history).select("run_id").distinct().count() == runs
