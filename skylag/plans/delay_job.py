"""The delay job: from the two flight feeds to flagged delay predictions.

Steps: reconcile and clean both feeds, learn the carrier dictionary, split the
clean flights 80/20 by a hash of their values, fit one least-squares model for
departure delay and one for arrival delay on the training rows, score the test
rows, add the two predictions and flag each test flight against the mean total.

Two presets exist (see :mod:`skylag.config`).  ``CORRECTED`` is the job its
description intends; ``AS_WRITTEN`` keeps the scheduled job's results: both
labels among the features, the carrier index unused, the two predictions
joined on ``ArrDelay`` (a value held by n test rows gives n² rows) and a flag of
1 for totals below the mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import (
    ARR_LABEL,
    AS_WRITTEN,
    CARRIER_INDEX,
    CORRECTED,
    DEP_LABEL,
    FLIGHT_COLUMNS,
    JobSettings,
)
from skylag.operators.cleaning import clean_flights, typed_flight_rows
from skylag.operators.modeling import (
    EmptyInputError,
    add_split,
    apply_carrier_index,
    coefficient_rows,
    delay_pipeline_model,
    fit_carrier_index,
    fit_linear_model,
    linear_prediction,
    unpack_pipeline_model,
)
from skylag.operators.scoring import add_total, flag_against
from skylag.session import keep, remove_written, write_and_reread

PREDICTION_COLUMNS = ("pred_dep", "pred_arr", "pred_total", "delay_flag")

# Columns of the job as written: the join key first, then the departure
# side's remaining columns, then predictions, total and flag.
AS_WRITTEN_COLUMNS = (
    "ArrDelay",
    "FlightNum",
    "OriginAirportID",
    "DestAirportID",
    "DepDelay",
    "FlightDate",
    "pred_dep",
    "pred_arr",
    "pred_total",
    "delay_flag",
)


@dataclass
class DelayModels:
    """The carrier dictionary and the two fitted regressions."""

    indexer: StringIndexerModel
    dep: LinearRegressionModel
    arr: LinearRegressionModel
    features: tuple[str, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_dep`` and ``pred_arr`` (NULL for unknown carriers or NULL features)."""
        scored = df
        if CARRIER_INDEX in self.features:
            scored = apply_carrier_index(self.indexer, scored)
        scored = scored.withColumns(
            {
                "pred_dep": linear_prediction(self.dep, self.features),
                "pred_arr": linear_prediction(self.arr, self.features),
            }
        )
        if CARRIER_INDEX in self.features:
            scored = scored.drop(CARRIER_INDEX)
        return scored

    def coefficients(self) -> list[tuple[str, str, float]]:
        """(label, term, coefficient) for both models, intercept first."""
        return coefficient_rows(self.dep, self.features, DEP_LABEL) + coefficient_rows(
            self.arr, self.features, ARR_LABEL
        )

    def pipeline_model(self) -> PipelineModel:
        """The dictionary and both models as one ``PipelineModel``.

        Its ``transform`` adds ``carrier_index``, ``features``, ``pred_dep`` and
        ``pred_arr``, so the saved model can also be used without this package.
        """
        return delay_pipeline_model(self.indexer, self.dep, self.arr, self.features)

    def save(self, path: str) -> None:
        """Save both models with their carrier dictionary as one ``PipelineModel``."""
        self.pipeline_model().write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "DelayModels":
        """Models saved by :meth:`save`."""
        indexer, features, dep, arr = unpack_pipeline_model(PipelineModel.load(path))
        return cls(indexer, dep, arr, tuple(features))


@dataclass
class DelayJobRun:
    """What one run of the delay job produced."""

    clean: DataFrame
    split: DataFrame
    models: DelayModels
    scored_test: DataFrame
    predictions: DataFrame
    mean_total: float | None
    settings: JobSettings
    written: str

    def train(self) -> DataFrame:
        """The clean rows the models learned from."""
        return self.split.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        """The held-out clean rows."""
        return self.split.where(F.col("split") == "test")

    def release(self) -> None:
        """Delete the clean table that this run wrote; the run's lazy tables cannot be used afterwards."""
        remove_written(self.clean.sparkSession, self.written)


def _clean_with_split(raw: DataFrame, curated: DataFrame, settings: JobSettings) -> DataFrame:
    return add_split(
        clean_flights(typed_flight_rows(raw), curated),
        FLIGHT_COLUMNS,
        settings.split_seed,
        settings.train_buckets,
    )


def prepare_clean(raw: DataFrame, curated: DataFrame, settings: JobSettings = CORRECTED) -> DataFrame:
    """The clean flight table from both feeds with its ``bucket`` and ``split``, written once for the model steps.

    Every call reads the feeds anew and writes its own folder under the shared
    checkpoint root, so files that landed since an earlier call are seen.
    """
    return _written_clean(raw, curated, settings)[0]


def _written_clean(raw: DataFrame, curated: DataFrame, settings: JobSettings) -> tuple[DataFrame, str]:
    return write_and_reread(_clean_with_split(raw, curated, settings), "clean-flights", partition_by="split")


def fit_delay_models(
    clean: DataFrame, train: DataFrame, features: Sequence[str] = CORRECTED.features
) -> DelayModels:
    """Learn the carrier dictionary on all clean rows and both models on ``train``.

    The training rows are kept in memory while the two models are fitted, so
    the second fit does not recompute them.
    """
    features = tuple(features)
    indexer = fit_carrier_index(clean)
    rows = apply_carrier_index(indexer, train) if CARRIER_INDEX in features else train
    rows = keep(rows.select(*dict.fromkeys([*features, DEP_LABEL, ARR_LABEL])))
    try:
        dep = fit_linear_model(rows, features, DEP_LABEL, prediction="pred_dep")
        arr = fit_linear_model(rows, features, ARR_LABEL, prediction="pred_arr")
    finally:
        rows.unpersist()
    return DelayModels(indexer, dep, arr, features)


def _split_parts(clean: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    train = clean.where(F.col("split") == "train")
    test = clean.where(F.col("split") == "test")
    if train.isEmpty():
        raise EmptyInputError("the training set has no rows")
    if test.isEmpty():
        raise EmptyInputError("the test set has no rows")
    return clean, train, test


def run_delay_job(
    raw: DataFrame,
    curated: DataFrame,
    settings: JobSettings = CORRECTED,
) -> DelayJobRun:
    """Run the whole job on the two feeds and return its parts.

    ``predictions`` is lazy.  For ``CORRECTED`` it has one row per test flight:
    the nine flight columns, ``pred_dep``, ``pred_arr``, ``pred_total`` and
    ``delay_flag`` (1 when the total is above the test mean).  For ``AS_WRITTEN``
    it is the join on ``ArrDelay`` in the columns of ``AS_WRITTEN_COLUMNS``.
    """
    clean, written = _written_clean(raw, curated, settings)
    try:
        split, train, test = _split_parts(clean)
        models = fit_delay_models(clean, train, settings.features)
        scored = models.score(test.select(*FLIGHT_COLUMNS))
        if settings.join_predictions_on_arrival:
            predictions, mean_total = _join_on_arrival(scored, settings.flag_direction)
        else:
            scored_total = add_total(scored, "pred_dep", "pred_arr", "pred_total")
            mean_total = scored_total.agg(F.avg("pred_total")).first()[0]
            predictions = flag_against(
                scored_total, "pred_total", mean_total, settings.flag_direction, "delay_flag"
            )
    except BaseException:
        remove_written(clean.sparkSession, written)
        raise
    return DelayJobRun(clean, split, models, scored, predictions, mean_total, settings, written)


def joined_arrival_mean(scored: DataFrame, left: str = "pred_dep", right: str = "pred_arr") -> float | None:
    """Mean of ``left(L) + right(R)`` over all pairs of rows with equal ``ArrDelay``.

    A key held by n rows contributes n² pairs, so the mean is
    ``Σ n·(Σ left + Σ right) / Σ n²`` over the keys: one aggregation, no join.
    """
    per_key = scored.groupBy(ARR_LABEL).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(left).alias("sl"),
        F.sum(right).alias("sr"),
    )
    totals = per_key.agg(
        F.sum(F.col("n") * (F.col("sl") + F.col("sr"))).alias("num"),
        F.sum(F.col("n") * F.col("n")).alias("den"),
    ).first()
    if not totals["den"]:
        return None
    return totals["num"] / totals["den"]


# Joined rows one task may produce for a single ArrDelay value.  A value held
# by n test rows yields n² rows; above this, both sides of the value are split
# into groups, and every pair of groups is joined on its own.
MAX_PAIRS_PER_TASK = 5_000_000


def join_on_arrival(
    left: DataFrame, right: DataFrame, max_pairs: int = MAX_PAIRS_PER_TASK
) -> DataFrame:
    """Join of ``left`` and ``right`` on ``ArrDelay``, with hot values split.

    ``right`` must hold every key of ``left`` with the same row count (the two
    sides are scorings of the same rows).  A value with n rows has
    ``g = ceil(n / sqrt(max_pairs))`` groups on each side.  A hash of a row's
    values picks its group, and the row is copied once for each group of the
    other side.  So about ``max_pairs`` rows come from each pair of groups, and
    2·n·g copied rows are shuffled for n² joined ones.
    """
    groups = F.ceil(F.count(F.lit(1)) / F.sqrt(F.lit(float(max_pairs)))).cast("int")
    hot = right.groupBy(ARR_LABEL).agg(groups.alias("_groups")).where(F.col("_groups") > 1)
    keys = [ARR_LABEL, "_left", "_right"]
    # Few rows join to very many, so a number of tasks that follows the size of
    # the input would leave most cores idle; a given number is kept.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _in_groups(left, hot, own="_left", other="_right")
        .repartition(tasks, *keys)
        .join(_in_groups(right, hot, own="_right", other="_left").repartition(tasks, *keys), keys)
        .drop("_left", "_right")
    )


def _in_groups(rows: DataFrame, hot: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` with their group ``own``, copied once for each group ``other``."""
    groups = F.coalesce("_groups", F.lit(1))
    return (
        rows.join(hot, ARR_LABEL, "left")
        .withColumn(own, F.pmod(F.xxhash64(*rows.columns), groups).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), groups - 1)))
        .drop("_groups")
    )


def _join_on_arrival(scored: DataFrame, direction: str) -> tuple[DataFrame, float | None]:
    """The job's many-to-many join of the two predictions on ``ArrDelay``.

    Every left row pairs with every right row of equal ``ArrDelay``, so a key
    held by n rows gives n² rows.  Hot keys are split (see
    :func:`join_on_arrival`); the mean is found without computing the join.
    """
    left = scored.select(
        ARR_LABEL, "FlightNum", "OriginAirportID", "DestAirportID", DEP_LABEL, "FlightDate", "pred_dep"
    )
    # Rows of one value share nearly the same prediction; the whole row's hash tells them apart.
    right = scored.select(ARR_LABEL, "pred_arr", F.xxhash64(*scored.columns).alias("_row"))
    joined = join_on_arrival(left, right)
    with_total = add_total(joined, "pred_dep", "pred_arr", "pred_total")
    mean_total = joined_arrival_mean(scored)
    flagged = flag_against(with_total, "pred_total", mean_total, direction, "delay_flag")
    return flagged.select(*AS_WRITTEN_COLUMNS), mean_total


def run_as_written(raw: DataFrame, curated: DataFrame) -> DelayJobRun:
    """The scheduled job exactly as written (hash split instead of an unseeded one)."""
    return run_delay_job(raw, curated, AS_WRITTEN)


def literal_job(raw: DataFrame, curated: DataFrame, weights: tuple[float, float] = (0.8, 0.2)) -> DataFrame:
    """The job literally as shipped, with its unseeded ``randomSplit``.

    Labels are among the features, the carrier index is unused, predictions
    are joined on ``ArrDelay`` and the flag is 1 below the mean.  Every run
    draws a different split, so its rows are not repeatable.
    """
    clean = prepare_clean(raw, curated).select(*FLIGHT_COLUMNS)
    train, test = clean.randomSplit(list(weights))
    test = keep(test)
    if train.isEmpty() or test.isEmpty():
        raise EmptyInputError("the random split left an empty training or test set")
    models = fit_delay_models(clean, train, AS_WRITTEN.features)
    predictions, _ = _join_on_arrival(models.score(test), AS_WRITTEN.flag_direction)
    return predictions
