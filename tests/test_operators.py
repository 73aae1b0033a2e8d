"""Operators on small inputs built in the test, odd rows included.

Every flight row in this module is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from skylag.functions.columns import (
    delay_is_missing,
    delay_minutes,
    is_clean_carrier,
    iso_weekday,
    normalized_carrier,
    split_bucket,
)
from skylag.operators import audits, cleaning, conflicts, reports, validation
from skylag.operators.modeling import EmptyInputError, apply_carrier_index, fit_carrier_index
from skylag.operators.scoring import flag_against, flag_against_mean
from skylag.plans.delay_job import join_on_arrival, joined_arrival_mean, run_delay_job
from skylag.sources.feeds import FLIGHTS_SCHEMA, RAW_FEED_SCHEMA
from skylag.sources.sinks import data_files, read_csv, write_csv


def test_delay_text_reads_only_32_bit_integers(spark):
    texts = ["12", " 7 ", "+7", "-0", "0042", "12.5", "1e2", "abc", "", "NA", "3000000000",
             "2147483647", "-2147483648", "2147483648", None, "--",
             "\t15\n", "\x0b7", "\x0115", "15\x01", "1 5", "+ 5", "\u00a015", "12.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(delay_minutes("t").alias("m")).collect()]
    assert got == [12, 7, 7, 0, 42, None, None, None, None, None, None,
                   2147483647, -2147483648, None, None, None,
                   15, 7, None, None, None, None, None, None]


def test_strict_and_loose_validity(spark):
    pairs = [("0", "0"), ("5", "-7"), ("-5", "7"), ("-5", "-7"), ("5", None), ("-5", None),
             (None, "-7"), (None, "7"), (None, None), ("NA", "3"), ("4", "x")]
    df = spark.createDataFrame(pairs, "DepDelay string, ArrDelay string")
    strict = {(r.DepDelay, r.ArrDelay) for r in cleaning.filter_valid_strict(df).collect()}
    loose = {(r.DepDelay, r.ArrDelay) for r in cleaning.filter_valid_loose(df).collect()}
    assert strict == {("0", "0"), ("5", "-7"), ("-5", "7"), ("-5", "-7")}
    assert loose == {("0", "0"), ("5", "-7"), ("-5", "7"), ("-5", "-7"), ("5", None), (None, "-7"), ("4", "x")}


def test_drop_missing_keeps_empty_text_and_infinity(spark):
    df = spark.createDataFrame(
        [(1.0, ""), (float("nan"), "x"), (None, "x"), (float("inf"), "x")], "a double, b string"
    )
    kept = cleaning.drop_missing(df).collect()
    assert [(r.a, r.b) for r in kept] == [(1.0, ""), (float("inf"), "x")]


def test_intersect_matches_by_name_and_null_equals_null(spark):
    left = spark.createDataFrame([(1, None), (1, 2), (1, 2), (3, 4)], "a int, b int")
    right = spark.createDataFrame([(None, 1), (2, 1), (2, 1), (3, 4)], "b int, a int")
    got = cleaning.intersect_sources(left, right, ["a", "b"]).collect()
    assert {(r.a, r.b) for r in got} == {(1, None), (1, 2)}
    assert len(got) == 2


def test_clean_flights_is_idempotent(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_flight_data.parquet")
    curated = spark.read.parquet(f"{small_dir}/flights.parquet")
    once = cleaning.clean_flights(cleaning.typed_flight_rows(raw), curated)
    twice = cleaning.clean_flights(once, once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).isEmpty()


def test_flag_directions_and_ties(spark):
    df = spark.createDataFrame([(10.0,), (30.0,), (-20.0,), (None,), (20.0 / 3,)], "t double")
    mean = 20.0 / 3
    above = [r.flag for r in flag_against(df, "t", mean, "above", "flag").collect()]
    below = [r.flag for r in flag_against(df, "t", mean, "below", "flag").collect()]
    assert above == [1, 1, 0, 0, 0]
    assert below == [0, 0, 1, 0, 0]
    with pytest.raises(ValueError):
        flag_against(df, "t", mean, "sideways", "flag")
    assert [r.delay_flag for r in flag_against_mean(df.where("t IS NULL"), "t").collect()] == [0]


def test_join_mean_without_the_join(spark):
    # Three test flights; two share ArrDelay 10, so the join has 2² + 1 rows.
    scored = spark.createDataFrame(
        [(10, 0.0, 10.0), (10, 20.0, 10.0), (-15, -5.0, -15.0)], "ArrDelay int, pred_dep double, pred_arr double"
    )
    joined = scored.alias("l").join(scored.select("ArrDelay", "pred_arr").alias("r"), "ArrDelay")
    direct = joined.select(F.avg(F.col("l.pred_dep") + F.col("r.pred_arr"))).first()[0]
    assert joined.count() == 5
    assert joined_arrival_mean(scored) == pytest.approx(direct)
    assert direct == pytest.approx(12.0)


def test_white_space_and_control_characters_around_text(spark):
    # Made-up feed text with tabs, line breaks and a DEL character.
    rows = spark.createDataFrame([("\taa\n", "15\u007f", "\tNA\n"), ("AA\n", "\t15\n", "x")], "carrier string, delay string, word string")
    got = rows.select(
        normalized_carrier("carrier"), is_clean_carrier("carrier"), delay_minutes("delay"), delay_is_missing("word")
    ).collect()
    assert [tuple(r) for r in got] == [("AA", False, None, True), ("AA", False, 15, False)]


def test_carrier_index_orders_by_count_then_code(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",)], "Carrier string")
    model = fit_carrier_index(df)
    assert list(model.labelsArray[0]) == ["z", "a", "b"]
    unseen = spark.createDataFrame([("q",), (None,), ("a",)], "Carrier string")
    got = [r.carrier_index for r in apply_carrier_index(model, unseen).collect()]
    assert got == [None, None, 1.0]


def test_split_bucket_uses_decimal_and_iso_date_text(spark):
    df = spark.createDataFrame([(1, "AA", dt.date(2024, 1, 5))], "n int, c string, d date")
    got = df.select(split_bucket("n", "c", "d").alias("b")).first().b
    import hashlib

    digest = hashlib.md5(b"42|1|AA|2024-01-05").hexdigest()
    assert got == int(digest[:8], 16) % 100


def test_weekday_and_carrier_normalising(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), " ju "), (dt.date(2024, 1, 7), "J U"), (dt.date(2024, 1, 3), None)],
        "d date, c string",
    )
    got = df.select(iso_weekday("d").alias("w"), normalized_carrier("c").alias("n")).collect()
    assert [(r.w, r.n) for r in got] == [(1, "JU"), (7, None), (3, None)]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_FEED_SCHEMA)


def test_validation_reasons_follow_rule_order(spark):
    airports = spark.createDataFrame([(1, "A", None, "Alpha"), (2, "B", "XX", "Beta")], "airport_id long, city string, state string, name string")
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    day = dt.date(2024, 1, 1)  # a Monday
    rows = [
        (1, 1, " ab ", 10, 1, 2, " 5", "NA", day, t),   # valid
        (1, 1, "AB", None, 1, 2, "5", "5", day, t),     # no flight number
        (1, 1, "A-", 0, 1, 2, "5", "5", day, t),        # flight number before carrier
        (1, 1, "A-", 3, 1, 2, "5", "5", day, t),        # carrier
        (2, 1, "AB", 3, 1, 2, "5", "5", day, t),        # day fields
        (1, 1, "AB", 3, 1, 1, "5", "5", day, t),        # same airports
        (1, 1, "AB", 3, 1, 9, "5", "5", day, t),        # unknown airport
        (1, 1, "AB", 3, 1, 2, "1e2", "5", day, t),      # delay text
        (1, 1, "AB", 3, None, 2, "5", "5", day, t),     # NULL airport
    ]
    valid, bad = validation.validate_feed(_raw(spark, rows), airports)
    assert [(r.Carrier, r.DepDelay, r.ArrDelay) for r in valid.collect()] == [("AB", 5, None)]
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == sorted(["flight_number", "flight_number", "carrier", "day_fields", "airport", "airport", "delay", "airport"])


def test_delay_corrections_skip_ambiguous_ends(spark):
    day = dt.date(2024, 1, 1)
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 3, 10)
    rows = [
        (1, 1, "AB", 1, 1, 2, "5", "5", day, t1),
        (1, 1, "ab ", 1, 1, 2, "9", "5", day, t2),     # corrected, carrier spelt differently
        (1, 1, "CD", 2, 1, 2, "5", "5", day, t1),
        (1, 1, "CD", 2, 1, 2, "6", "5", day, t1),      # two versions at the first load
        (1, 1, "CD", 2, 1, 2, "7", "5", day, t2),
        (1, 1, "EF", 3, 1, 2, "NA", "5", day, t1),
        (1, 1, "EF", 3, 1, 2, None, "5", day, t2),     # NULL equals NULL: unchanged
    ]
    got = audits.delay_corrections_audit(_raw(spark, rows)).collect()
    assert [(r.Carrier, r.first_dep, r.last_dep) for r in got] == [("AB", 5, 9)]


def test_percentiles_are_values_at_ceil_rank(spark):
    values = [(1,), (2,), (3,), (4,), (5,), (6,), (7,), (8,), (9,), (10,), (None,)]
    df = spark.createDataFrame([("C",) + v for v in values], "Carrier string, v int")
    got = reports.value_percentiles(df, "Carrier", "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).first()
    assert (got.n, got.p50, got.p90, got.p99) == (10, 5, 9, 10)


def test_csv_round_trip_keeps_null_apart_from_empty_text(spark, tmp_path):
    rows = [(1, 1, "", 5, 1, 2, None, 3, dt.date(2024, 1, 1)), (2, 2, None, 6, 1, 2, 4, None, dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    out = str(tmp_path / "flights-csv")
    write_csv(df, out)
    write_csv(df, out, single_file=True)
    assert len(data_files(spark, out)) == 1
    back = read_csv(spark, out, FLIGHTS_SCHEMA).orderBy("DayofMonth").collect()
    assert [tuple(r) for r in back] == rows


def test_a_single_csv_file_can_be_written_without_shuffling_the_finished_rows(spark, tmp_path):
    def with_task(batches):
        task = TaskContext.get().taskAttemptId()
        for batch in batches:
            yield batch.append_column("task", pa.array([task] * len(batch)))

    out = str(tmp_path / "one-file")
    write_csv(spark.range(0, 40, 1, 4).mapInArrow(with_task, "id long, task long"), out, single_file=True, shuffle=False)
    back = read_csv(spark, out).collect()
    assert len(data_files(spark, out)) == 1
    assert sorted(r.id for r in back) == list(range(40))
    # The writing task made every row itself.
    assert len({r.task for r in back}) == 1


def test_reconciling_groups_rows_only_after_the_shuffle(spark, capsys):
    feed = spark.createDataFrame([], FLIGHTS_SCHEMA)
    cleaning.tag_sources(feed, feed).explain()
    before_shuffle = capsys.readouterr().out.split("Exchange")
    assert len(before_shuffle) == 2
    assert "Aggregate" not in before_shuffle[-1]


def _mending_tables(spark):
    day, loaded = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    flights = [
        (1, 1, "AA", 10, 1, 2, 5, 6, day),
        (1, 1, "AA", 10, 1, 2, 5, 6, day),
        (1, 1, "BB", 20, 1, 2, 7, 8, day),
        (1, 1, "CC", 30, 1, 3, 0, 0, day),
        (1, 1, "CC", 30, 2, 3, 0, 0, day),
    ]
    rejected = [
        (1, 1, " aa", None, 1, 2, "5", "x", day, loaded, "flight_number"),
        (9, 1, "BB", 20, 1, 2, None, "9", day, loaded, "day_fields"),
        (9, 1, "BB", 20, 1, 2, None, "9", day, loaded, "day_fields"),
        (1, 1, "BB", 20, 1, 99, "1", "1", day, loaded, "airport"),
        (1, 1, "CC", 30, 99, 3, "1", "1", day, loaded, "airport"),
        (1, 1, "AA", 10, 2, 1, "1", "1", day, loaded, "airport"),
    ]
    airports = spark.createDataFrame([(1,), (2,), (3,)], "airport_id long")
    schema = RAW_FEED_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + ", reason string"
    return spark.createDataFrame(rejected, schema), spark.createDataFrame(flights, FLIGHTS_SCHEMA), airports


def test_rejected_records_are_mended_from_the_one_flight_that_agrees_most(spark):
    mended = conflicts.mend_rejected(*_mending_tables(spark)).collect()
    got = sorted((r.Carrier, r.FlightNum, r.OriginAirportID, r.DestAirportID, r.DepDelay is None, r.ArrDelay, r.reason) for r in mended)
    # The record of CC fits two flights alike, and the last one agrees in two fields only.
    assert got == [
        ("AA", 10, 1, 2, False, 6, "flight_number"),
        ("BB", 20, 1, 2, False, 1, "airport"),
        ("BB", 20, 1, 2, True, 9, "day_fields"),
        ("BB", 20, 1, 2, True, 9, "day_fields"),
    ]


def test_mending_reads_the_curated_flights_twice_at_most(spark, tmp_path, capsys):
    rejected, flights, airports = _mending_tables(spark)
    flights.write.parquet(str(tmp_path / "flights"))
    conflicts.mend_rejected(rejected, spark.read.parquet(str(tmp_path / "flights")), airports).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 2


def test_the_join_on_arrival_delay_is_spread_over_tasks_though_its_input_is_small(spark):
    rows = spark.range(0, 400, 1, 1).select((F.col("id") % 40).alias("ArrDelay"), "id")
    joined = join_on_arrival(rows, rows.withColumnRenamed("id", "other"))
    per_task = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 40 * 10 * 10
    assert len(per_task) > 4


def test_empty_training_set_is_an_error(spark):
    raw = spark.createDataFrame([], RAW_FEED_SCHEMA)
    curated = spark.createDataFrame([], FLIGHTS_SCHEMA)
    with pytest.raises(EmptyInputError):
        run_delay_job(raw, curated)


def test_salted_arrival_join_equals_the_plain_join(spark):
    from skylag.plans.delay_job import join_on_arrival

    # One hot ArrDelay value (0) with 60 rows, others with a few.
    rows = [(0, i, float(i)) for i in range(60)] + [(5, 100 + i, 1.0) for i in range(3)] + [(7, 200, 2.0)]
    scored = spark.createDataFrame(rows, "ArrDelay int, FlightNum int, pred float")
    left = scored.select("ArrDelay", "FlightNum", F.col("pred").alias("pred_dep"))
    right = scored.select("ArrDelay", F.col("pred").alias("pred_arr"))
    plain = left.join(right, "ArrDelay", "left")
    salted = join_on_arrival(left, right, max_pairs=100)
    assert salted.count() == 60 * 60 + 9 + 1
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()


def test_a_label_among_the_features_is_copied(spark):
    from skylag.operators.modeling import fit_linear_model

    rows = [(float(x), float((x * 7) % 11)) for x in range(12)]
    df = spark.createDataFrame(rows, "x double, y double")
    model = fit_linear_model(df, ["x", "y"], "y")
    assert list(model.coefficients) == pytest.approx([0.0, 1.0], abs=1e-9)
    assert model.intercept == pytest.approx(0.0, abs=1e-9)
    assert model.summary.rootMeanSquaredError == pytest.approx(0.0, abs=1e-9)


def test_fitting_rejects_missing_feature_values(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from skylag.operators.modeling import fit_linear_model

    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0), (2.0, 5.0)], "x double, y double")
    with pytest.raises((PySparkException, Py4JJavaError)):
        fit_linear_model(df, ["x"], "y")


def test_hot_arrival_value_copies_few_rows(spark):
    from skylag.plans.delay_job import _in_groups

    rows = spark.range(1000).select(F.lit(60).alias("ArrDelay"), F.col("id").alias("FlightNum"))
    hot = spark.createDataFrame([(60, 10)], "ArrDelay int, _groups int")
    copied = _in_groups(rows, hot, own="_left", other="_right")
    assert copied.count() == 10_000
    sizes = [r["count"] for r in copied.groupBy("_left", "_right").count().collect()]
    assert len(sizes) == 100 and max(sizes) < 200
