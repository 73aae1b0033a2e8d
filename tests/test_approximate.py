"""Approximate and sampled answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from skylag.jobs import model_jobs, report_jobs
from skylag.sources.feeds import read_flights, read_raw_feed


def test_distinct_routes_within_five_percent_and_exact_when_small(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    exact = {
        r.Carrier: r.n
        for r in flights.groupBy("Carrier")
        .agg(F.count_distinct("OriginAirportID", "DestAirportID").alias("n"))
        .collect()
    }
    nulls = flights.where(F.col("OriginAirportID").isNull() | F.col("DestAirportID").isNull()).count()
    assert nulls == 0
    got = {r.Carrier: r.est_routes for r in report_jobs.approx_distinct_routes_by_carrier(spark, medium_dir).collect()}
    assert got.keys() == exact.keys()
    for carrier, n in exact.items():
        if n < 100:
            assert got[carrier] == n
        assert abs(got[carrier] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, medium_dir):
    rows = read_flights(spark, medium_dir).dropDuplicates().where(F.col("ArrDelay").isNotNull())
    values = {}
    for r in rows.groupBy("Carrier").agg(F.sort_array(F.collect_list("ArrDelay")).alias("v")).collect():
        values[r.Carrier] = r.v
    for r in report_jobs.approx_arr_delay_quantiles(spark, medium_dir).collect():
        v = values[r.Carrier]
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            # Some rank of the returned value lies within q*n +- 0.01*n.
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (r.Carrier, q, got)


def test_heavy_hitters_are_exactly_the_routes_above_one_percent(spark, medium_dir):
    raw = read_raw_feed(spark, medium_dir)
    n = raw.count()
    counts = {(r.OriginAirportID, r.DestAirportID): r["count"] for r in raw.groupBy("OriginAirportID", "DestAirportID").count().collect()}
    got = {(r.OriginAirportID, r.DestAirportID): r.est_rows for r in report_jobs.heavy_hitter_routes(spark, medium_dir).collect()}
    for route, c in counts.items():
        if c >= 0.01 * n:
            assert route in got
        if c < 0.009 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.001 * n


def test_stratified_sample_sizes(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    sizes = {r.Carrier: r["count"] for r in flights.groupBy("Carrier").count().collect()}
    sample = report_jobs.stratified_sample_by_carrier(spark, medium_dir)
    got = {r.Carrier: r["count"] for r in sample.groupBy("Carrier").count().collect()}
    for carrier, m in sizes.items():
        assert abs(got.get(carrier, 0) - 0.01 * m) <= 5 * math.sqrt(0.01 * m) + 1
    assert sample.exceptAll(flights).isEmpty()


def test_sampled_means_within_five_standard_errors(spark, data_root):
    large = f"{data_root}/sf0.1"
    flights = read_flights(spark, large).where(F.col("ArrDelay").isNotNull())
    exact = {r.Carrier: (r.m, r.n) for r in flights.groupBy("Carrier").agg(F.avg("ArrDelay").alias("m"), F.count(F.lit(1)).alias("n")).collect()}
    for r in report_jobs.sampled_mean_delay_by_carrier(spark, large).collect():
        m, n = exact[r.Carrier]
        if n < 10_000:
            assert r.std_error == 0 and r.est_mean == m
        else:
            assert r.std_error <= 0.5
            assert abs(r.est_mean - m) <= 5 * r.std_error + 1e-9


def test_flights_per_day_within_three_percent(spark, medium_dir):
    raw = read_raw_feed(spark, medium_dir).where(F.col("Carrier").isNotNull() & F.col("FlightNum").isNotNull())
    exact = {
        r.FlightDate: r.n
        for r in raw.groupBy("FlightDate")
        .agg(F.count_distinct(F.upper(F.trim("Carrier")), "FlightNum", F.coalesce("OriginAirportID", F.lit(-1))).alias("n"))
        .collect()
    }
    for r in report_jobs.approx_flights_per_day_raw(spark, medium_dir).collect():
        assert abs(r.est_flights - exact.get(r.FlightDate, 0)) <= 0.03 * exact.get(r.FlightDate, 0)


def test_random_split_shares(spark, medium_dir):
    split = model_jobs.random_train_test_split(spark, medium_dir)
    n = split.count()
    test_share = split.where("split = 'test'").count() / n
    assert abs(test_share - 0.2) <= 5 / math.sqrt(n) + 0.001
    assert split.where("split NOT IN ('train', 'test')").isEmpty()
