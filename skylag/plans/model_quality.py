"""Judging the delay models: which features matter, which carriers want their own, how fast models age.

All three reports solve many least-squares fits from sums gathered in one pass
over the clean flights (see :mod:`skylag.operators.moments`).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, CARRIER, CARRIER_INDEX, CORRECTED_FEATURES, DEP_LABEL, NUMERIC_FEATURES
from skylag.functions.columns import month_start
from skylag.operators.modeling import EmptyInputError, add_split, select_features
from skylag.operators.moments import Moments, add_up, carrier_order, fit, gather_moments, rmse

LABELS = (DEP_LABEL, ARR_LABEL)
OWN_MODELS_SCHEMA = "Carrier string, label string, intercept double, coefficients array<double>"


def _parts(clean: DataFrame, features: Sequence[str]) -> dict[tuple, Moments]:
    """Moments per (carrier, part of the split), with the carrier index of all clean rows as one more column."""
    moments = gather_moments(add_split(clean), (CARRIER, "split"), (*features, *LABELS))
    for part, name in (("train", "training"), ("test", "test")):
        if not any(key[1] == part for key in moments):
            raise EmptyInputError(f"the {name} set has no rows")
    rows = Counter()
    for (carrier, _), m in moments.items():
        rows[carrier] += m.rows
    index = carrier_order(rows)
    return {key: m.with_constant(CARRIER_INDEX, index[key[0]]) for key, m in moments.items()}


def feature_ablation(clean: DataFrame, exclude: Sequence[str] = (CARRIER, *LABELS)) -> DataFrame:
    """Test errors of both models with every feature, and refitted without each one in turn.

    The features are the numeric columns that ``clean`` arrives with, without
    those in ``exclude``, and the carrier index.  Errors are NULL where a fit is not unique.
    """
    numeric = select_features(clean, exclude)
    parts = _parts(clean, numeric)
    train, test = (add_up(m for key, m in parts.items() if key[1] == part) for part in ("train", "test"))
    features = [*numeric, CARRIER_INDEX]
    rows = []
    for left_out in ("none", *features):
        kept = [f for f in features if f != left_out]
        rows.append((left_out, *(rmse(test, fit(train, kept, label), kept, label) for label in LABELS)))
    return clean.sparkSession.createDataFrame(rows, "left_out string, rmse_dep double, rmse_arr double")


def carrier_own_models(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each carrier's own models beside the shared ones, and the own models themselves.

    The report has the test errors of both kinds on the carrier's test rows; the
    models have one row per carrier and label for which a unique fit exists.
    """
    parts = _parts(clean, NUMERIC_FEATURES)
    train = add_up(m for key, m in parts.items() if key[1] == "train")
    shared = {label: fit(train, CORRECTED_FEATURES, label) for label in LABELS}
    report, models = [], []
    for carrier in sorted({key[0] for key in parts}):
        mine, test = parts.get((carrier, "train")), parts.get((carrier, "test"))
        own = {label: fit(mine, NUMERIC_FEATURES, label) for label in LABELS}
        models += [(carrier, label, float(c[0]), c[1:].tolist()) for label, c in own.items() if c is not None]
        errors = [rmse(test, own[label], NUMERIC_FEATURES, label) for label in LABELS]
        errors += [rmse(test, shared[label], CORRECTED_FEATURES, label) for label in LABELS]
        report.append((carrier, mine.rows if mine else 0, test.rows if test else 0, *errors))
    spark = clean.sparkSession
    columns = "own_rmse_dep double, own_rmse_arr double, shared_rmse_dep double, shared_rmse_arr double"
    table = spark.createDataFrame(report, f"Carrier string, train_rows bigint, test_rows bigint, {columns}")
    return table, spark.createDataFrame(models, OWN_MODELS_SCHEMA)


def score_with_own_models(flights: DataFrame, models: DataFrame) -> DataFrame:
    """``flights`` with ``pred_dep`` and ``pred_arr`` of their carriers' own models; NULL where a carrier has none."""
    scored = flights
    values = F.array(*(F.col(c).cast("double") for c in NUMERIC_FEATURES))
    for label, out in ((DEP_LABEL, "pred_dep"), (ARR_LABEL, "pred_arr")):
        own = models.where(F.col("label") == label).select(CARRIER, F.struct("intercept", "coefficients").alias("_own"))
        total = F.aggregate(
            F.zip_with(values, F.col("_own.coefficients"), lambda x, w: x * w), F.col("_own.intercept"), lambda a, b: a + b
        )
        scored = scored.join(own, CARRIER, "left").withColumn(out, total).drop("_own")
    return scored.select(*flights.columns, "pred_dep", "pred_arr")


def model_staleness(clean: DataFrame) -> DataFrame:
    """Errors of models trained on all flights before a month, on that month and on every later one.

    The carrier index is learned from the training rows; test flights of other
    carriers are left out.
    """
    moments = gather_moments(clean.withColumn("month", month_start("FlightDate")), ("month", CARRIER), (*NUMERIC_FEATURES, *LABELS))
    months = sorted({month for month, _ in moments})
    rows = []
    for at, before in enumerate(months[1:], 1):
        counts: Counter = Counter()
        for (month, carrier), m in moments.items():
            if month < before:
                counts[carrier] += m.rows
        index = carrier_order(counts)
        known = {key: m.with_constant(CARRIER_INDEX, index[key[1]]) for key, m in moments.items() if key[1] in index}
        train = add_up(m for key, m in known.items() if key[0] < before)
        fits = {label: fit(train, CORRECTED_FEATURES, label) for label in LABELS}
        for month in months[at:]:
            test = add_up(m for key, m in known.items() if key[0] == month)
            errors = (rmse(test, fits[label], CORRECTED_FEATURES, label) for label in LABELS)
            rows.append((before, month, train.rows, test.rows if test else 0, *errors))
    columns = "trained_before date, test_month date, train_rows bigint, test_rows bigint, rmse_dep double, rmse_arr double"
    return clean.sparkSession.createDataFrame(rows, columns)
