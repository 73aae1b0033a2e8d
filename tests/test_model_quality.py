"""Reports on the delay models against fits of the same rows with NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from skylag.config import CORRECTED_FEATURES, FLIGHT_KEY, NUMERIC_FEATURES
from skylag.jobs import model_jobs, quality_jobs
from skylag.operators.modeling import EmptyInputError
from skylag.plans import model_quality
from skylag.plans.late_classifier import fit_late_classifier, judge_flags

LABELS = {"dep": "DepDelay", "arr": "ArrDelay"}
FLIGHT = "DayofMonth int, DayOfWeek int, Carrier string, FlightNum int, OriginAirportID long, DestAirportID long, DepDelay int, ArrDelay int, FlightDate date"


@pytest.fixture(scope="module")
def clean(spark, medium_dir) -> pd.DataFrame:
    rows = model_jobs.clean_flights(spark, medium_dir).toPandas()
    split = model_jobs.hash_train_test_split(spark, medium_dir).toPandas()
    rows = rows.merge(split, on=list(FLIGHT_KEY))
    return rows.assign(carrier_index=rows.Carrier.map(index_of(rows.Carrier)))


def index_of(carriers: pd.Series) -> dict:
    counts = carriers.value_counts()
    return {c: i for i, c in enumerate(sorted(counts.index, key=lambda c: (-counts[c], c)))}


def error(train, test, features, label):
    design = lambda rows: np.column_stack([np.ones(len(rows)), rows[list(features)].to_numpy(float)])
    beta = np.linalg.lstsq(design(train), train[label].to_numpy(float), rcond=None)[0]
    return float(np.sqrt(np.mean((test[label] - design(test) @ beta) ** 2)))


def test_ablation_equals_refits(spark, medium_dir, clean):
    train, test = clean[clean.split == "train"], clean[clean.split == "test"]
    found = {r["left_out"]: r for r in quality_jobs.feature_ablation_report(spark, medium_dir).collect()}
    assert set(found) == {"none", *CORRECTED_FEATURES}
    for left_out, row in found.items():
        features = [f for f in CORRECTED_FEATURES if f != left_out]
        for short, label in LABELS.items():
            assert row[f"rmse_{short}"] == pytest.approx(error(train, test, features, label), rel=1e-7)
    rmse = {r["label"]: r["rmse"] for r in model_jobs.evaluate_rmse(spark, medium_dir).collect()}
    assert found["none"]["rmse_dep"] == pytest.approx(rmse["DepDelay"], rel=1e-7)


def test_own_models_equal_refits_and_score(spark, medium_dir, clean):
    by_carrier = {r["Carrier"]: r for r in quality_jobs.carrier_own_models(spark, medium_dir).collect()}
    shared = {r["Carrier"]: r for r in model_jobs.prediction_error_by_carrier(spark, medium_dir).collect()}
    assert sum(r["train_rows"] + r["test_rows"] for r in by_carrier.values()) == len(clean)
    for carrier, rows in clean.groupby("Carrier"):
        train, test, row = rows[rows.split == "train"], rows[rows.split == "test"], by_carrier[carrier]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["own_rmse_arr"] == pytest.approx(error(train, test, NUMERIC_FEATURES, "ArrDelay"), rel=1e-6)
        assert row["shared_rmse_dep"] == pytest.approx(shared[carrier]["rmse_dep"], rel=1e-7)
    flights = spark.createDataFrame(clean[clean.split == "test"].drop(columns=["bucket", "carrier_index"]))
    _, models = model_quality.carrier_own_models(model_jobs.clean_flights(spark, medium_dir))
    scored = model_quality.score_with_own_models(flights, models).toPandas()
    for carrier, rows in scored.groupby("Carrier"):
        assert np.sqrt(np.mean((rows.DepDelay - rows.pred_dep) ** 2)) == pytest.approx(by_carrier[carrier]["own_rmse_dep"], rel=1e-6)


def test_too_few_rows_have_no_own_model(spark):
    rows = [(1 + i, 1 + i % 7, "AA" if i % 9 else "BB", i * i % 97, i % 11, i % 13, i, i % 5, pd.Timestamp("2024-01-01").date()) for i in range(150)]
    report, models = model_quality.carrier_own_models(spark.createDataFrame(rows, FLIGHT).where("Carrier = 'AA' OR DayofMonth < 40"))
    errors = {r["Carrier"]: r["own_rmse_dep"] for r in report.collect()}
    assert errors["BB"] is None and errors["AA"] is not None
    assert {r["Carrier"] for r in models.collect()} == {"AA"}
    with pytest.raises(EmptyInputError):
        model_quality.feature_ablation(spark.createDataFrame(rows[:1], FLIGHT))


def test_staleness_equals_refits(spark, medium_dir, clean):
    month = pd.to_datetime(clean.FlightDate).dt.to_period("M").dt.to_timestamp().dt.date
    found = {(r[0], r[1]): r for r in quality_jobs.model_staleness_report(spark, medium_dir).collect()}
    months = sorted(set(month))
    assert len(found) == len(months) * (len(months) - 1) // 2
    for before, tested in [(months[1], months[1]), (months[3], months[9]), (months[-1], months[-1])]:
        train, test = clean[month < before], clean[month == tested]
        index = index_of(train.Carrier)
        train, test = (rows[rows.Carrier.isin(index)].assign(carrier_index=lambda r: r.Carrier.map(index)) for rows in (train, test))
        row = found[before, tested]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["rmse_dep"] == pytest.approx(error(train, test, CORRECTED_FEATURES, "DepDelay"), rel=1e-6)
    walked = {r["month_start"]: r for r in model_jobs.walk_forward_evaluation(spark, medium_dir).collect()}
    assert all(found[m, m]["rmse_arr"] == pytest.approx(walked[m]["rmse_arr"], rel=1e-6) for m in months[1:])


def test_probabilities_reach_the_likelihood_optimum(spark, medium_dir, clean):
    late = (clean.DepDelay + clean.ArrDelay > (clean.DepDelay + clean.ArrDelay).mean()).astype(int)
    x = clean[list(CORRECTED_FEATURES)].to_numpy(float)
    train = (clean.split == "train").to_numpy()
    x = np.column_stack([np.ones(len(x)), (x - x[train].mean(axis=0)) / x[train].std(axis=0)])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[train] @ beta))
        beta += np.linalg.solve((x[train].T * (p * (1 - p))) @ x[train], x[train].T @ (late[train] - p))
    expected = clean[list(FLIGHT_KEY)].assign(late=late, p=1 / (1 + np.exp(-x @ beta)))[~train]
    found = quality_jobs.late_flight_classifier(spark, medium_dir).toPandas()
    both = found.merge(expected, on=list(FLIGHT_KEY), suffixes=("", "_expected"))
    assert len(both) == len(found) == len(expected)
    assert (both.late == both.late_expected).all()
    np.testing.assert_allclose(both.late_probability, both.p, rtol=1e-4)
    assert (found.predicted_late == (found.late_probability > found.late_probability.mean())).all()


def test_one_class_alone_is_an_error(spark):
    with pytest.raises(ValueError, match="nothing to tell apart"):
        rows = spark.createDataFrame([(1,), (1,)], "late int")
        fit_late_classifier(rows, rows)


def test_flag_counts_and_guarded_ratios(spark, medium_dir, clean):
    row = quality_jobs.evaluate_late_flag(spark, medium_dir).first()
    predicted = model_jobs.delay_job_corrected(spark, medium_dir).toPandas()
    late = predicted.DepDelay + predicted.ArrDelay > (clean.DepDelay + clean.ArrDelay).mean()
    flagged = predicted.delay_flag == 1
    counts = [len(late), (late & flagged).sum(), (late & ~flagged).sum(), (~late & flagged).sum(), (~late & ~flagged).sum()]
    assert list(row)[:5] == counts and sum(counts[1:]) == counts[0]
    assert row["accuracy"] == pytest.approx((late == flagged).mean())
    none = judge_flags(spark.createDataFrame([(1, 1, 0)], "DepDelay int, ArrDelay int, delay_flag int"), 5.0).first()
    assert (none["accuracy"], none["precision"], none["recall"]) == (1.0, None, None)
