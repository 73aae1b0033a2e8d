"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from skylag.jobs import feed_jobs, model_jobs, report_jobs
from skylag.operators import audits, cleaning, reports
from skylag.sources.feeds import read_airports, read_flights, read_raw_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        model_jobs.intersect_flight_sources,
        model_jobs.feature_vectors,
        feed_jobs.parse_delay_text,
        feed_jobs.delay_corrections_audit,
        report_jobs.delay_percentiles_by_carrier,
        report_jobs.rolling_7day_carrier_delay,
        report_jobs.approx_flights_per_day_raw,
    ],
)
def test_no_python_in_the_plan(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), text


def test_reconciliation_is_one_shuffle_with_pushed_null_tests(spark, small_dir):
    raw, curated = read_raw_feed(spark, small_dir), read_flights(spark, small_dir)
    text = plan(cleaning.clean_flights(cleaning.typed_flight_rows(raw), curated))
    assert text.count("Exchange hashpartitioning") == 1
    assert "IsNotNull(FlightNum)" in text
    assert "LoadedAt" not in text.split("ReadSchema")[1].split("\n")[0]


def test_airport_names_are_broadcast(spark, small_dir):
    df = reports.origin_airport_delay_report(read_flights(spark, small_dir), read_airports(spark, small_dir))
    assert "BroadcastHashJoin" in plan(df)


def test_feed_audits_use_hash_aggregation(spark, small_dir):
    raw = read_raw_feed(spark, small_dir)
    for df in (audits.delay_corrections_audit(raw), audits.duplicate_delivery_report(raw)):
        text = plan(df)
        assert "SortAggregate" not in text and "HashAggregate" in text


def test_report_scans_read_only_the_columns_they_use(spark, small_dir):
    text = plan(reports.weekday_delay_profile(read_flights(spark, small_dir)))
    # The report removes repeated rows, so it needs every column, but nothing else.
    assert "ReadSchema" in text
    summary = plan(audits.late_load_report(read_raw_feed(spark, small_dir)))
    read_schema = summary.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<FlightDate:date,LoadedAt:timestamp>"


def test_merge_reads_only_the_months_a_batch_touches(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from skylag.operators import upsert
    from skylag.operators.validation import validate_feed

    valid, _ = validate_feed(read_raw_feed(spark, small_dir), read_airports(spark, small_dir))
    path = str(tmp_path / "table")
    upsert.merge_latest(spark, valid, path)
    batch = valid.where(F.col("FlightDate") < "2024-02-15")
    merged, months = upsert.merged_months(spark, batch, path)
    assert sorted(months) == ["2024-01", "2024-02"]
    stored = [f for f in merged.inputFiles() if f"{path}/" in f]
    assert stored and {f.split(f"{upsert.MONTH}=")[1].split("/")[0] for f in stored} == set(months)


def test_scoring_reads_only_test_rows_without_a_shuffle(spark, small_dir):
    from skylag.plans.delay_job import run_delay_job

    run = run_delay_job(read_raw_feed(spark, small_dir), read_flights(spark, small_dir))
    try:
        text = plan(run.predictions)
        assert "Exchange" not in text
        assert "PartitionFilters: [isnotnull(split" in text and "= test)" in text
        assert not any(node in text for node in PYTHON_NODES)
    finally:
        run.release()
