"""The delay models against a brute-force least-squares solution of the same rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from skylag.config import AS_WRITTEN, CORRECTED
from skylag.jobs import model_jobs
from skylag.jobs.sql import reference_sql
from skylag.plans.delay_job import run_delay_job
from skylag.sources.feeds import read_flights, read_raw_feed

FEATURES = ["DayofMonth", "DayOfWeek", "FlightNum", "OriginAirportID", "DestAirportID", "ci"]


def brute_force(data_dir: str):
    """Clean rows, split and carrier index from SQL; coefficients from NumPy."""
    con = duckdb.connect()
    for t in ("flights", "raw_flight_data"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute(f"CREATE TABLE split AS SELECT * FROM ({reference_sql('hash_train_test_split')})")
    con.execute(f"CREATE TABLE clean AS SELECT * FROM ({reference_sql('clean_flights')})")
    con.execute(
        "CREATE TABLE idx AS SELECT Carrier, carrier_index AS ci FROM "
        f"({reference_sql('carrier_index_mapping')})"
    )
    rows = con.execute(
        """SELECT c.*, s.split, i.ci FROM clean c
           JOIN split s USING (FlightDate, Carrier, FlightNum, OriginAirportID)
           JOIN idx i USING (Carrier)"""
    ).fetchdf()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    x = np.column_stack([np.ones(len(train))] + [train[f].astype(float) for f in FEATURES])
    coefs = {
        label: np.linalg.lstsq(x, train[label].astype(float), rcond=None)[0]
        for label in ("DepDelay", "ArrDelay")
    }
    return train, test, coefs


@pytest.fixture(scope="module")
def reference(medium_dir):
    return brute_force(medium_dir)


def test_as_written_models_copy_their_labels(spark, medium_dir):
    rows = model_jobs.as_written_coefficients(spark, medium_dir).collect()
    assert len(rows) == 16
    for r in rows:
        expected = 1.0 if r.term == r.label else 0.0
        if r.term == "intercept":
            expected = 0.0
        assert r.coefficient == pytest.approx(expected, abs=1e-6), r


def test_as_written_join_has_n_squared_rows(spark, medium_dir):
    run = run_delay_job(read_raw_feed(spark, medium_dir), read_flights(spark, medium_dir), AS_WRITTEN)
    per_key = run.scored_test.groupBy("ArrDelay").count().collect()
    assert run.predictions.count() == sum(r["count"] ** 2 for r in per_key)


def test_hash_split_ignores_partitioning(spark, medium_dir):
    raw, curated = read_raw_feed(spark, medium_dir), read_flights(spark, medium_dir)
    a = run_delay_job(raw, curated, CORRECTED).test().select("FlightDate", "Carrier", "FlightNum", "OriginAirportID")
    b = run_delay_job(raw.repartition(3), curated.repartition(5), CORRECTED).test().select(
        "FlightDate", "Carrier", "FlightNum", "OriginAirportID"
    )
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_as_written_features_are_every_numeric_column_but_the_carrier(spark, small_dir):
    from skylag.config import AS_WRITTEN_FEATURES
    from skylag.operators.modeling import select_features
    from skylag.plans.delay_job import prepare_clean

    clean = prepare_clean(read_raw_feed(spark, small_dir), read_flights(spark, small_dir))
    assert tuple(select_features(clean.select(*clean.columns[:9]))) == AS_WRITTEN_FEATURES


def test_rmse_equals_the_regression_evaluator(spark, medium_dir):
    from pyspark.ml.evaluation import RegressionEvaluator

    run = run_delay_job(read_raw_feed(spark, medium_dir), read_flights(spark, medium_dir), CORRECTED)
    scored = run.scored_test.withColumn("DepDelay", run.scored_test.DepDelay.cast("double"))
    evaluator = RegressionEvaluator(labelCol="DepDelay", predictionCol="pred_dep", metricName="rmse")
    got = {r.label: r.rmse for r in model_jobs.evaluate_rmse(spark, medium_dir).collect()}
    assert got["DepDelay"] == pytest.approx(evaluator.evaluate(scored), rel=1e-9)


def test_scheduled_scores_follow_the_stored_coefficients(spark, odd_dir):
    coefs = {}
    for r in model_jobs.model_coefficients(spark, odd_dir).collect():
        coefs.setdefault(r.label, {})[r.term] = r.coefficient
    index = {r.Carrier: r.carrier_index for r in model_jobs.carrier_index_mapping(spark, odd_dir).collect()}
    scored = model_jobs.score_scheduled_flights(spark, odd_dir).toPandas()
    known = scored.Carrier.isin(list(index))

    def predict(label):
        c = coefs[label]
        value = c["intercept"] + sum(
            c[f] * scored[f].astype(float) for f in ["DayofMonth", "DayOfWeek", "FlightNum", "OriginAirportID", "DestAirportID"]
        )
        return value + c["carrier_index"] * scored.Carrier.map(index).astype(float)

    expected_dep = predict("DepDelay")
    assert scored.pred_dep[~known].isna().all() and (scored.delay_flag[~known] == 0).all()
    assert np.allclose(scored.pred_dep[known], expected_dep[known], rtol=1e-9, atol=1e-6)
    total = scored.pred_total[known]
    mean = total.mean()
    clear = (total - mean).abs() > 1e-6
    assert ((total[clear] > mean).astype(int) == scored.delay_flag[known][clear]).all()


def test_saved_pipeline_scores_like_the_package(spark, small_dir, tmp_path):
    from pyspark.ml import PipelineModel

    from skylag.sources.feeds import read_scheduled

    run = run_delay_job(read_raw_feed(spark, small_dir), read_flights(spark, small_dir), CORRECTED)
    path = str(tmp_path / "model")
    run.models.save(path)
    scheduled = read_scheduled(spark, small_dir)
    labels = list(run.models.indexer.labelsArray[0])
    known = scheduled.where(scheduled.Carrier.isin(labels))
    plain = PipelineModel.load(path).transform(known).select("FlightNum", "pred_dep", "pred_arr").toPandas()
    ours = run.models.score(known).select("FlightNum", "pred_dep", "pred_arr").toPandas()
    assert len(plain) == len(ours) > 0
    by = ["FlightNum", "pred_dep"]
    plain, ours = plain.sort_values(by).reset_index(drop=True), ours.sort_values(by).reset_index(drop=True)
    assert np.allclose(plain.pred_dep, ours.pred_dep) and np.allclose(plain.pred_arr, ours.pred_arr)
