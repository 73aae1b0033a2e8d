"""Model reports, published outputs and streamed scores against brute-force answers.

The corrected job's rows are themselves checked against a NumPy fit elsewhere;
here each report is recomputed from them (or from the tables) with pandas.
"""

from __future__ import annotations

import datetime as dt
import gzip
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skylag.jobs import model_jobs, stream_jobs
from skylag.jobs.sql import reference_sql
from skylag.session import checkpoint_root
from skylag.sources.feeds import FLIGHTS_SCHEMA
from skylag.sources.sinks import data_files, read_csv

KEY = ["FlightDate", "Carrier", "FlightNum", "OriginAirportID"]


@pytest.fixture(scope="module")
def corrected(spark, medium_dir):
    return model_jobs.delay_job_corrected(spark, medium_dir).toPandas()


def _sql(data_dir, name):
    con = duckdb.connect()
    for t in ("flights", "raw_flight_data", "airports", "scheduled_flights"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(reference_sql(name)).fetchdf()


def test_predict_test_delays_match_the_job(spark, medium_dir, corrected):
    pred = model_jobs.predict_test_delays(spark, medium_dir).toPandas()
    merged = pred.merge(corrected, on=KEY, suffixes=("", "_job"))
    assert len(merged) == len(pred) == len(corrected)
    assert np.allclose(merged.pred_dep, merged.pred_dep_job) and np.allclose(merged.pred_arr, merged.pred_arr_job)


def test_per_carrier_reports(spark, medium_dir, corrected):
    c = corrected
    actual_total = c.DepDelay + c.ArrDelay
    late = actual_total > actual_total.mean()
    share = {r.Carrier: r for r in model_jobs.predicted_late_share_by_carrier(spark, medium_dir).collect()}
    for carrier, g in c.groupby("Carrier"):
        r = share[carrier]
        assert r.test_rows == len(g)
        assert r.flagged == int(g.delay_flag.sum())
        assert r.flagged_share == pytest.approx(g.delay_flag.mean())
        assert r.actual_late_share == pytest.approx(late[g.index].mean())
    errors = {r.Carrier: r for r in model_jobs.prediction_error_by_carrier(spark, medium_dir).collect()}
    for carrier, g in c.groupby("Carrier"):
        r = errors[carrier]
        assert r.rmse_dep == pytest.approx(np.sqrt(((g.DepDelay - g.pred_dep) ** 2).mean()))
        assert r.bias_arr == pytest.approx((g.ArrDelay - g.pred_arr).mean(), abs=1e-9)


def test_route_bias(spark, medium_dir, corrected):
    got = {(r.OriginAirportID, r.DestAirportID): r for r in model_jobs.route_prediction_bias(spark, medium_dir).collect()}
    expected = {}
    for route, g in corrected.groupby(["OriginAirportID", "DestAirportID"]):
        if len(g) >= 20:
            expected[route] = g
    assert got.keys() == expected.keys()
    for route, g in expected.items():
        assert got[route].test_rows == len(g)
        assert got[route].bias_arr == pytest.approx((g.ArrDelay - g.pred_arr).mean(), abs=1e-9)


def test_monthly_performance(spark, medium_dir, corrected):
    c = corrected.assign(month=pd.to_datetime(corrected.FlightDate).dt.to_period("M"))
    got = {pd.Timestamp(r.month_start).to_period("M"): r for r in model_jobs.model_performance_report(spark, medium_dir).collect()}
    assert len(got) == c.month.nunique()
    for month, g in c.groupby("month"):
        assert got[month].test_rows == len(g)
        assert got[month].rmse_arr == pytest.approx(np.sqrt(((g.ArrDelay - g.pred_arr) ** 2).mean()))


def test_refresh_metrics_and_export(spark, medium_dir, corrected):
    m = model_jobs.daily_refresh_predictions(spark, medium_dir).first()
    funnel = _sql(medium_dir, "cleaning_funnel_counts").iloc[0]
    assert (m.clean_rows, m.train_rows, m.test_rows) == (funnel.clean_rows, funnel.train_rows, funnel.test_rows)
    assert m.flagged_rows == int(corrected.delay_flag.sum())
    assert m.mean_total == pytest.approx(corrected.pred_total.mean())
    assert m.rmse_dep == pytest.approx(np.sqrt(((corrected.DepDelay - corrected.pred_dep) ** 2).mean()))
    exported = model_jobs.export_predictions_csv(spark, medium_dir).toPandas()
    merged = exported.merge(corrected, on=KEY, suffixes=("", "_job"))
    assert len(merged) == len(exported) == len(corrected)
    assert (merged.delay_flag == merged.delay_flag_job).all()
    assert np.allclose(merged.pred_total, merged.pred_total_job, rtol=0, atol=0)


def test_script_summary(spark, medium_dir):
    s = model_jobs.script_run_summary(spark, medium_dir).first()
    funnel = _sql(medium_dir, "cleaning_funnel_counts").iloc[0]
    assert s.train_rows == funnel.train_rows
    assert s.rmse_dep < 1e-6 and s.rmse_arr < 1e-6
    join = _sql(medium_dir, "as_written_join_summary")
    assert s.mean_total == pytest.approx(join.total_sum.sum() / join.joined_rows.sum(), rel=1e-12)


def test_as_written_file_holds_the_joined_rows_in_little_space(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    rows = [(1 + i % 28, 1 + i % 7, "AB", i, 10 + i % 5, 20 + i % 3, i % 40, i % 2, day) for i in range(1, 601)]
    flights = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    flights.write.parquet(str(tmp_path / "flights.parquet"))
    texts = {c: F.col(c).cast("string") for c in ("DepDelay", "ArrDelay")}
    raw = flights.withColumns(texts | {"LoadedAt": F.lit(dt.datetime(2024, 1, 2))})
    raw.write.parquet(str(tmp_path / "raw_flight_data.parquet"))
    written = Path(checkpoint_root(spark).removeprefix("file:")) / "skylag"
    before = set(written.glob("delay-job-as-written-*"))
    got = model_jobs.delay_job_as_written(spark, str(tmp_path))
    (out,) = set(written.glob("delay-job-as-written-*")) - before
    (name,) = data_files(spark, str(out))
    text = gzip.decompress((out / name).read_bytes())
    assert (out / name).stat().st_size * 10 < len(text)
    back = read_csv(spark, str(out), got.schema)
    assert got.count() == back.count() == text.count(b"\n") - 1 > 5_000
    assert got.exceptAll(back).isEmpty()


def test_streamed_scores_equal_batch_scores(spark, small_dir):
    streamed = stream_jobs.stream_score_raw_flights(spark, small_dir).toPandas()
    coefs = {}
    for r in model_jobs.model_coefficients(spark, small_dir).collect():
        coefs.setdefault(r.label, {})[r.term] = r.coefficient
    index = {r.Carrier: r.carrier_index for r in model_jobs.carrier_index_mapping(spark, small_dir).collect()}
    raw = pd.read_parquet(f"{small_dir}/raw_flight_data.parquet")
    usable = raw[raw.DayofMonth.notna() & raw.DayOfWeek.notna() & raw.FlightNum.notna() & raw.Carrier.isin(list(index))]
    assert len(streamed) == len(usable)
    c = coefs["DepDelay"]
    feats = ["DayofMonth", "DayOfWeek", "FlightNum", "OriginAirportID", "DestAirportID"]
    expected = c["intercept"] + sum(c[f] * streamed[f].astype(float) for f in feats) + c["carrier_index"] * streamed.Carrier.map(index)
    ok = expected.notna()
    assert np.allclose(streamed.pred_dep[ok], expected[ok], atol=1e-6)
    assert streamed.pred_dep[~ok].isna().all()


def test_daily_watermark_counts_never_exceed_the_feed(spark, small_dir):
    got = stream_jobs.stream_daily_counts_with_watermark(spark, small_dir).toPandas()
    raw = pd.read_parquet(f"{small_dir}/raw_flight_data.parquet")
    exact = raw.groupby("FlightDate").size()
    assert got.FlightDate.is_unique
    for row in got.itertuples():
        assert 0 < row.flights <= exact[row.FlightDate]
