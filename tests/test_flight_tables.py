"""Stored flight tables: buckets that join without a shuffle, and version histories that grow by loads."""

from __future__ import annotations


from skylag.operators.validation import validate_feed
from skylag.operators.versions import load_versions, read_versions
from skylag.sources.bucketed import complete_flights, store_by_flight
from skylag.sources.feeds import read_airports, read_flights, read_raw_feed


def valid_rows(spark, data_dir):
    return validate_feed(read_raw_feed(spark, data_dir), read_airports(spark, data_dir))[0]


def test_stored_feeds_meet_without_a_shuffle(spark, small_dir, tmp_path):
    flights, valid = read_flights(spark, small_dir), valid_rows(spark, small_dir)
    curated, deliveries = store_by_flight(flights, f"{tmp_path}/a", 4), store_by_flight(valid, f"{tmp_path}/b", 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = complete_flights(curated, deliveries)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "SortMergeJoin" in plan
        expected = complete_flights(flights, valid)
        assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_loads_in_batches_equal_one_load(spark, small_dir, tmp_path):
    valid = valid_rows(spark, small_dir).persist()
    load_versions(spark, valid, f"{tmp_path}/once")
    cuts = ["2024-08-01", "2025-06-01"]
    batches = [f"LoadedAt < '{cuts[0]}'", f"LoadedAt >= '{cuts[0]}' AND LoadedAt < '{cuts[1]}'", f"LoadedAt >= '{cuts[1]}'"]
    closed = None
    for batch in batches:
        load_versions(spark, valid.where(batch), f"{tmp_path}/thrice")
        # Loading the same deliveries again adds nothing.
        load_versions(spark, valid.where(batch), f"{tmp_path}/thrice")
        history = read_versions(spark, f"{tmp_path}/thrice")
        if closed is not None:
            assert closed <= set(map(tuple, history.collect()))
        closed = {tuple(r) for r in history.where("valid_to IS NOT NULL").collect()}
    once = read_versions(spark, f"{tmp_path}/once")
    assert closed and once.exceptAll(history).isEmpty() and history.exceptAll(once).isEmpty()
    valid.unpersist()
