"""Streams over a landing folder, stopped and restarted, and batched merges.

The tests cut the raw feed into files by load time, land them in a fresh
folder a few at a time, and run each stream after every landing, as a
restarted job would.  The final state must equal the batch answer.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skylag.operators import cleaning, upsert
from skylag.operators.upsert import latest_per_flight, merge_latest, read_flight_table
from skylag.operators.validation import validate_feed
from skylag.sources.feeds import TYPED_FEED_SCHEMA, read_airports, read_raw_feed
from skylag.streaming import raw_stream

SLICES = 4


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    """The raw feed cut into SLICES files by load time, not yet landed."""
    raw = read_raw_feed(spark, small_dir)
    cuts = raw.select(
        F.percentile_approx("LoadedAt", [i / SLICES for i in range(1, SLICES)], 10_000).alias("q")
    ).first().q
    edges = [None, *cuts, None]
    staged = str(tmp_path_factory.mktemp("staged"))
    parts = []
    for i in range(SLICES):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("LoadedAt") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("LoadedAt") <= F.lit(edges[i + 1]))
        path = f"{staged}/slice{i}"
        raw.where(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return raw, parts


def land_and_run(spark, parts, run, tmp_path):
    """Land the slices two at a time, running the stream (a restart) after each landing."""
    folder = tmp_path / "landing"
    folder.mkdir()
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), folder / f"slice{i}-{name}")
        if i % 2 == 1 or i == len(parts) - 1:
            run(raw_stream.raw_feed_stream(spark, str(folder), files_per_batch=1))


def test_stream_upsert_equals_batch_merge(spark, small_dir, landing, tmp_path):
    raw, parts = landing
    airports = read_airports(spark, small_dir)
    table, quarantine, ck = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck")
    land_and_run(spark, parts, lambda s: raw_stream.upsert_stream(s, airports, table, quarantine, ck), tmp_path)
    valid, bad = validate_feed(raw, airports)
    expected = latest_per_flight(valid)
    got = read_flight_table(spark, table)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty()
    assert raw_stream.read_batches(spark, quarantine).count() == bad.count()


def test_stream_distinct_equals_batch_distinct(spark, landing, tmp_path):
    raw, parts = landing
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    land_and_run(spark, parts, lambda s: raw_stream.distinct_deliveries(s, out, ck), tmp_path)
    got = spark.read.schema(raw.schema).parquet(out)
    expected = cleaning.drop_duplicates(raw)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty()


def test_stream_running_delay_equals_batch(spark, landing, tmp_path):
    raw, parts = landing
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    land_and_run(spark, parts, lambda s: raw_stream.running_carrier_delay(s, out, ck), tmp_path)
    got = {r.carrier: r for r in raw_stream.read_snapshot(spark, out).collect()}
    rows = cleaning.with_delay_minutes(raw).where(F.col("Carrier").isNotNull())
    expected = rows.groupBy(F.upper(F.trim("Carrier")).alias("carrier")).agg(
        F.count(F.lit(1)).alias("records"), F.count("ArrDelay").alias("arr_rows"), F.avg("ArrDelay").alias("m")
    ).collect()
    assert len(got) == len(expected)
    for r in expected:
        assert got[r.carrier].records == r.records
        assert got[r.carrier].arr_rows == r.arr_rows
        assert got[r.carrier].mean_arr_delay == pytest.approx(r.m)


def test_stream_hourly_loads_equals_batch(spark, landing, tmp_path):
    raw, parts = landing
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    land_and_run(spark, parts, lambda s: raw_stream.hourly_loads_by_carrier(s, out, ck), tmp_path)
    got = raw_stream.read_snapshot(spark, out)
    expected = raw.groupBy(
        F.date_trunc("hour", "LoadedAt").alias("window_start"), F.upper(F.trim("Carrier")).alias("carrier")
    ).agg(F.count(F.lit(1)).alias("rows"))
    assert got.count() == expected.count()
    assert got.select("window_start", "carrier", "rows").exceptAll(expected).isEmpty()


def test_stream_late_rows_keep_every_record(spark, landing, tmp_path):
    raw, parts = landing
    out, late, ck = str(tmp_path / "all"), str(tmp_path / "late"), str(tmp_path / "ck")
    land_and_run(spark, parts, lambda s: raw_stream.route_late_rows(s, out, late, ck), tmp_path)
    got = raw_stream.read_batches(spark, out)
    assert got.count() == raw.count()
    assert got.drop("late").exceptAll(raw).isEmpty()
    late_rows = raw_stream.read_batches(spark, late)
    assert late_rows.count() == got.where("late").count()


def test_merge_in_batches_equals_one_merge_and_is_idempotent(spark, small_dir, tmp_path):
    raw = read_raw_feed(spark, small_dir)
    valid, _ = validate_feed(raw, read_airports(spark, small_dir))
    valid = valid.persist()
    one = str(tmp_path / "one")
    merge_latest(spark, valid, one)
    many = str(tmp_path / "many")
    cuts = ["2024-06-01", "2025-01-01", "2025-06-01"]
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        part = valid
        if lo:
            part = part.where(F.col("LoadedAt") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.where(F.col("LoadedAt") < F.lit(hi).cast("timestamp"))
        merge_latest(spark, part, many)
        if hi == cuts[0]:
            merge_latest(spark, part, many)  # the same batch again changes nothing
    a, b = read_flight_table(spark, one), read_flight_table(spark, many)
    assert a.count() == b.count() == latest_per_flight(valid).count()
    assert a.exceptAll(b).isEmpty()
    valid.unpersist()


def test_time_based_jobs_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from skylag.jobs import feed_jobs, stream_jobs

    def results():
        hourly = stream_jobs.stream_hourly_loads_by_carrier(spark, small_dir).select(
            F.unix_seconds("window_start").alias("start"), "carrier", "rows", "no_arrival"
        )
        daily = stream_jobs.stream_daily_counts_with_watermark(spark, small_dir)
        lags = feed_jobs.late_load_report(spark, small_dir)
        return [sorted(map(tuple, df.collect()), key=str) for df in (hourly, daily, lags)]

    in_utc = results()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = results()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere


def test_watermark_closes_days_and_drops_later_records(spark, tmp_path):
    import datetime as dt

    from skylag.sources.feeds import RAW_FEED_SCHEMA

    # Made-up records landing in three files.  The first covers ten days; the
    # second brings one more record for day 1 in the batch that moves the
    # watermark to day 7 (a batch filters late records against the previous
    # watermark, so this one still counts, and day 1 closes when the batch
    # ends); the third brings a record for day 1 after it closed: dropped.
    def row(day):
        d = dt.date(2024, 1, day)
        return (day, 1, "AB", 1, 1, 2, "1", "1", d, dt.datetime(2024, 1, day, 12))

    folder = tmp_path / "landing"
    files = [[row(d) for d in range(1, 11)], [row(1), row(10)], [row(1), row(10)]]
    for name, rows in zip("abc", files):
        spark.createDataFrame(rows, RAW_FEED_SCHEMA).coalesce(1).write.parquet(str(folder / name))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = raw_stream.raw_feed_stream(spark, str(folder / "*"), files_per_batch=1)
    query = raw_stream.daily_counts_with_watermark(stream, out, ck, allowed_lateness="3 days")
    got = {r.FlightDate.day: r.flights for r in spark.read.parquet(out).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p.get("stateOperators", [])
    )
    assert dropped == 1


def test_merge_stopped_before_publishing_keeps_every_earlier_row(spark, small_dir, tmp_path, monkeypatch):
    valid, _ = validate_feed(read_raw_feed(spark, small_dir), read_airports(spark, small_dir))
    first, second = valid.where("FlightNum % 2 = 0"), valid.where("FlightNum % 2 = 1")
    table = str(tmp_path / "table")
    merge_latest(spark, first, table)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_latest(spark, second, table)
    kept, expected = read_flight_table(spark, table), latest_per_flight(first)
    assert kept.count() == expected.count() and kept.exceptAll(expected).isEmpty()
    merge_latest(spark, second, table)
    whole, expected = read_flight_table(spark, table), latest_per_flight(valid)
    assert whole.count() == expected.count() and whole.exceptAll(expected).isEmpty()


def test_merge_keeps_undated_flights_and_accepts_an_empty_batch(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, 1, "AA", 7, 1, 2, 0, 0, None, None)], TYPED_FEED_SCHEMA)
    merge_latest(spark, rows.limit(0), table)
    assert read_flight_table(spark, table).isEmpty()
    merge_latest(spark, rows, table)
    merge_latest(spark, rows, table)
    assert read_flight_table(spark, table).collect() == rows.collect()
