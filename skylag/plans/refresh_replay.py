"""What every daily refresh so far measured, worked out in one pass.

The refresh of a day refits both models on all flights known by the end of that
day.  A flight row becomes clean on the day its first delivery was loaded and
stays clean, and least squares needs only sums of products.  So one distributed
aggregation gathers these sums per load day, carrier and part of the split, and
running totals over the days give every refresh's models and test errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, CARRIER, DEP_LABEL, FLIGHT_COLUMNS, NUMERIC_FEATURES
from skylag.functions.columns import utc_date
from skylag.operators.cleaning import drop_missing, with_delay_minutes
from skylag.operators.modeling import add_split
from skylag.session import hadoop_fs

HISTORY_SCHEMA = "run_date date, clean_rows bigint, train_rows bigint, test_rows bigint, rmse_dep double, rmse_arr double"

_LABELS = (DEP_LABEL, ARR_LABEL)
_FEATURES = len(NUMERIC_FEATURES) + 1
# Smallest eigenvalue of the features' correlations below which no unique fit exists.
_SINGULAR = 1e-12


def clean_since(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Every clean flight row with ``since``, the UTC date on which it was first loaded."""
    cols = list(FLIGHT_COLUMNS)
    loaded = with_delay_minutes(raw).select(*cols, utc_date("LoadedAt").alias("since"), F.lit(False).alias("curated"))
    known = curated.select(*cols, F.lit(None).cast("date").alias("since"), F.lit(True).alias("curated"))
    rows = drop_missing(loaded, cols).unionByName(drop_missing(known, cols))
    rows = rows.groupBy(*cols).agg(F.min("since").alias("since"), F.max("curated").alias("curated"))
    return rows.where(F.col("curated") & F.col("since").isNotNull()).drop("curated")


def _moments(clean: DataFrame) -> DataFrame:
    """Sums of products of 1, the features and the labels per day, carrier and part of the split."""
    values = [F.lit(1.0), *(F.col(c).cast("double") for c in (*NUMERIC_FEATURES, *_LABELS))]
    sums = [F.sum(a * b).alias(f"p_{i}_{j}") for i, a in enumerate(values) for j, b in enumerate(values) if i <= j]
    return add_split(clean).groupBy("since", CARRIER, "split").agg(*sums)


def _with_index(total: np.ndarray, by_carrier: np.ndarray, index: np.ndarray) -> np.ndarray:
    """``total`` with the carrier index as one more value, placed after the features."""
    row = index @ by_carrier
    out = np.insert(np.insert(total, _FEATURES, row, axis=0), _FEATURES, 0, axis=1)
    out[:, _FEATURES] = np.insert(row, _FEATURES, index**2 @ by_carrier[:, 0])
    return out


def _test_errors(train: np.ndarray, test: np.ndarray) -> list[float | None]:
    """Root mean squared test error of each label's model; None where no unique fit exists."""
    k = _FEATURES
    (mean, cov), (test_mean, test_cov) = ((m[0, 1:] / m[0, 0], m[0, 0] * m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:])) for m in (train, test))
    scale = np.sqrt(np.maximum(np.diag(cov)[:k], 0))
    if not scale.all():
        return [None] * len(_LABELS)
    correlation = cov[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULAR:
        return [None] * len(_LABELS)
    errors = []
    for label in range(k, k + len(_LABELS)):
        residual = np.zeros(len(mean))
        residual[:k] = -np.linalg.solve(correlation, cov[:k, label] / scale) / scale
        residual[label] = 1
        spread = residual @ test_cov @ residual / test[0, 0] ** 2
        errors.append(float(np.sqrt(max(spread, 0) + (residual @ (test_mean - mean)) ** 2)))
    return errors


def _runs(days: list, moments: DataFrame) -> Iterator[tuple]:
    # One row per day, carrier and part: the calendar and the airlines bound them.
    table = moments.toArrow()
    size = 1 + len(NUMERIC_FEATURES) + len(_LABELS)
    products = np.zeros((len(table), size, size))
    for i in range(size):
        for j in range(i, size):
            products[:, i, j] = products[:, j, i] = table.column(f"p_{i}_{j}").to_numpy()
    carriers = sorted(set(table.column(CARRIER).to_pylist()))
    position = {c: i for i, c in enumerate(carriers)}
    rows_of: dict = {}
    for row, (day, carrier, split) in enumerate(zip(*(table.column(c).to_pylist() for c in ("since", CARRIER, "split")))):
        rows_of.setdefault(day, []).append((row, position[carrier], int(split == "test")))
    total, by_carrier = np.zeros((2, size, size)), np.zeros((2, len(carriers), size))
    for day in sorted(days):
        for row, carrier, part in rows_of.get(day, ()):
            total[part] += products[row]
            by_carrier[part, carrier] += products[row, 0]
        n_train, n_test = (int(n) for n in total[:, 0, 0])
        if n_train and n_test:
            # Most frequent carrier first, ties by code.
            index = np.empty(len(carriers))
            index[np.argsort(-by_carrier[:, :, 0].sum(axis=0), kind="stable")] = np.arange(len(carriers))
            errors = _test_errors(*(_with_index(t, c, index) for t, c in zip(total, by_carrier)))
            yield (day, n_train + n_test, n_train, n_test, *errors)


def replay_refreshes(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Row counts and test errors of the refresh at the end of each UTC date with loads.

    Dates whose training or test set was still empty have no row.  Both errors
    are NULL where the training features are collinear.
    """
    days = [r[0] for r in raw.select(utc_date("LoadedAt")).distinct().collect() if r[0] is not None]
    runs = list(_runs(days, _moments(clean_since(raw, curated))))
    return raw.sparkSession.createDataFrame(runs, HISTORY_SCHEMA)


def extend_history(runs: DataFrame, path: str) -> DataFrame:
    """Add the runs of new dates to the history at ``path`` and return all of it; earlier entries stay as they are."""
    spark = runs.sparkSession
    fs, folder = hadoop_fs(spark, path)
    if fs.exists(folder):
        runs = runs.join(spark.read.schema(HISTORY_SCHEMA).parquet(path), "run_date", "left_anti")
    runs.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)
