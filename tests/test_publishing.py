"""Publishing is atomic: readers never see a version that was not fully written."""

from __future__ import annotations

import datetime as dt

import pytest

from skylag.plans.refresh import PREDICTIONS_SCHEMA, published_predictions
from skylag.session import cluster_settings
from skylag.sources.sinks import (
    latest_version,
    mark_published,
    new_version_id,
    version_path,
    write_csv,
)


def test_unpublished_versions_are_never_read(spark, tmp_path):
    root = str(tmp_path / "published")
    first = spark.createDataFrame(
        [(1, 1, "AB", 10, 1, 2, 5, 6, dt.date(2024, 1, 1), 1.0, 2.0, 3.0, 1)],
        PREDICTIONS_SCHEMA,
    )
    with pytest.raises(FileNotFoundError):
        published_predictions(spark, root)
    v1 = new_version_id()
    write_csv(first, f"{version_path(root, v1)}/predictions")
    mark_published(spark, root, v1)
    # A later run stopped while writing: its folder exists but carries no marker.
    v2 = new_version_id()
    write_csv(first.union(first), f"{version_path(root, v2)}/predictions")
    assert latest_version(spark, root) == v1
    assert published_predictions(spark, root).count() == 1
    mark_published(spark, root, v2)
    assert published_predictions(spark, root).count() == 2


def test_version_names_sort_by_creation():
    names = [new_version_id() for _ in range(5)]
    assert names == sorted(names) and len(set(names)) == 5


def test_cluster_settings_size_partitions_by_input():
    small = cluster_settings(10 * 1024**3)
    big = cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_delay_job_from_csv_feeds_equals_parquet(spark, small_dir, tmp_path):
    from skylag.plans.delay_job import run_delay_job
    from skylag.sources.feeds import (
        FLIGHTS_SCHEMA,
        RAW_FEED_SCHEMA,
        read_flights,
        read_raw_feed,
        read_table,
    )

    raw, curated = read_raw_feed(spark, small_dir), read_flights(spark, small_dir)
    write_csv(raw, str(tmp_path / "raw"))
    write_csv(curated, str(tmp_path / "flights"))
    raw_csv = read_table(spark, str(tmp_path / "raw"), RAW_FEED_SCHEMA, fmt="csv")
    curated_csv = read_table(spark, str(tmp_path / "flights"), FLIGHTS_SCHEMA, fmt="csv")
    assert raw_csv.count() == raw.count() and raw_csv.exceptAll(raw).isEmpty()
    a = run_delay_job(raw, curated).predictions
    b = run_delay_job(raw_csv, curated_csv).predictions
    assert a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_report_suite_equals_the_single_reports(spark, small_dir, tmp_path):
    from skylag.operators import reports
    from skylag.plans.report_suite import REPORTS, build_report, publish_reports
    from skylag.sources.feeds import read_airports, read_flights

    flights, airports = read_flights(spark, small_dir), read_airports(spark, small_dir)
    root = str(tmp_path / "reports")
    path = publish_reports(spark, flights, airports, root)
    assert latest_version(spark, root) == path.rsplit("/", 1)[1]
    for name in REPORTS:
        alone = build_report(name, flights, airports)
        suite = spark.read.parquet(f"{path}/{name}").select(*alone.columns)
        assert suite.count() == alone.count(), name
        assert suite.exceptAll(alone).isEmpty(), name
    assert reports.distinct_rows(flights).count() > 0


def test_refresh_history_lists_published_runs_only(spark, small_dir, tmp_path):
    from skylag.plans.refresh import refresh_history, refresh_predictions
    from skylag.sources.feeds import read_flights, read_raw_feed

    raw, curated = read_raw_feed(spark, small_dir), read_flights(spark, small_dir)
    root = str(tmp_path / "refresh")
    assert refresh_history(spark, root).count() == 0
    first = refresh_predictions(spark, raw, curated, root)
    second = refresh_predictions(spark, raw, curated, root)
    # A stopped run: metrics written, never published.
    spark.createDataFrame([], second.metrics.schema).write.json(f"{version_path(root, new_version_id())}/metrics")
    history = refresh_history(spark, root).collect()
    assert sorted(r.version for r in history) == sorted([first.version, second.version])
    rows = {r.version: r for r in history}
    assert rows[first.version].clean_rows == rows[second.version].clean_rows > 0
    assert rows[first.version].rmse_dep == rows[second.version].rmse_dep
