"""The replayed refresh history against real refreshes of the feed as it stood."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skylag.functions.columns import utc_date
from skylag.plans.delay_job import run_delay_job
from skylag.plans.refresh import run_metrics
from skylag.plans.refresh_replay import extend_history, replay_refreshes
from skylag.sources.feeds import read_flights, read_raw_feed


def test_history_equals_refreshes_of_the_feed_as_it_stood(spark, small_dir, tmp_path):
    raw, curated = read_raw_feed(spark, small_dir), read_flights(spark, small_dir)
    days = sorted(r[0] for r in raw.select(utc_date("LoadedAt")).distinct().collect())
    middle, last = days[len(days) // 3], days[-1]
    path = str(tmp_path / "history")
    early = raw.where(utc_date("LoadedAt") <= F.lit(middle))
    first = {r.run_date: r for r in extend_history(replay_refreshes(early, curated), path).collect()}
    rows = extend_history(replay_refreshes(raw, curated), path).collect()
    history = {r.run_date: r for r in rows}
    assert len(history) == len(rows) and max(history) == last
    assert first.items() <= history.items()
    counts = [history[d].clean_rows for d in sorted(history)]
    assert counts == sorted(counts)
    assert history[min(history)].rmse_dep is None  # too few rows for a unique fit
    for day in (middle, last):
        run = run_delay_job(raw.where(utc_date("LoadedAt") <= F.lit(day)), curated)
        try:
            expected = run_metrics(run)
        finally:
            run.release()
        for name in ("clean_rows", "train_rows", "test_rows", "rmse_dep", "rmse_arr"):
            assert history[day][name] == pytest.approx(expected[name], rel=1e-8)


def test_empty_feed_has_no_history(spark, small_dir):
    raw, curated = read_raw_feed(spark, small_dir), read_flights(spark, small_dir)
    assert replay_refreshes(raw.limit(0), curated).isEmpty()
