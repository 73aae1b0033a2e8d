"""Late or on time as a question of its own: a logistic regression on the delay models' features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, CORRECTED_FEATURES, DEP_LABEL
from skylag.operators.modeling import FEATURES_VECTOR, EmptyInputError, apply_carrier_index, fit_carrier_index
from skylag.operators.scoring import flag_against_mean


@dataclass
class LateClassifier:
    """The carrier dictionary and the fitted logistic regression."""

    indexer: StringIndexerModel
    model: LogisticRegressionModel

    def score(self, flights: DataFrame) -> DataFrame:
        """Add ``late_probability``; NULL for an unknown carrier or a missing feature."""
        terms = [F.lit(float(w)) * F.col(c).cast("double") for w, c in zip(self.model.coefficients, CORRECTED_FEATURES)]
        odds = reduce(lambda a, b: a + b, terms, F.lit(float(self.model.intercept)))
        scored = apply_carrier_index(self.indexer, flights)
        return scored.withColumn("late_probability", 1 / (1 + F.exp(-odds))).select(*flights.columns, "late_probability")

    def save(self, path: str) -> None:
        """Save dictionary and model as one ``PipelineModel``, which can be used without this package."""
        assembler = VectorAssembler(inputCols=list(CORRECTED_FEATURES), outputCol=FEATURES_VECTOR, handleInvalid="keep")
        PipelineModel(stages=[self.indexer, assembler, self.model]).write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> LateClassifier:
        """A classifier saved by :meth:`save`."""
        indexer, _, model = PipelineModel.load(path).stages
        return cls(indexer, model)


def with_late(clean: DataFrame) -> DataFrame:
    """Clean flights with ``late``: 1 if departure and arrival delay together are above their mean over ``clean``."""
    total = clean.withColumn("_total", F.col(DEP_LABEL) + F.col(ARR_LABEL))
    return flag_against_mean(total, "_total", "above", "late").drop("_total")


def fit_late_classifier(clean: DataFrame, train: DataFrame) -> LateClassifier:
    """Learn the carrier dictionary on ``clean`` and the chance of ``late`` on ``train``, without penalty."""
    classes = [row["late"] for row in train.select("late").distinct().collect()]
    if not classes:
        raise EmptyInputError("the training set has no rows")
    if len(classes) == 1:
        raise ValueError("all training flights are late, or all on time; there is nothing to tell apart")
    indexer = fit_carrier_index(clean)
    rows = apply_carrier_index(indexer, train).select("late", *CORRECTED_FEATURES)
    assembled = VectorAssembler(inputCols=list(CORRECTED_FEATURES), outputCol=FEATURES_VECTOR).transform(rows)
    # So small a tolerance brings every probability to within a millionth of the optimum's.
    regression = LogisticRegression(labelCol="late", regParam=0.0, maxIter=500, tol=1e-12, family="binomial")
    return LateClassifier(indexer, regression.fit(assembled.select("late", FEATURES_VECTOR)))


def judge_flags(predictions: DataFrame, mean_total: float) -> DataFrame:
    """How often ``delay_flag`` is right: one row of counts and ratios.

    A flight was late if its actual delays add up to more than ``mean_total``.
    A ratio without anything to divide by is NULL.
    """
    late = F.col(DEP_LABEL) + F.col(ARR_LABEL) > F.lit(mean_total)
    flagged = F.col("delay_flag") == 1
    counts = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(late & flagged).alias("late_flagged"),
        F.count_if(late & ~flagged).alias("late_missed"),
        F.count_if(~late & flagged).alias("false_alarms"),
        F.count_if(~late & ~flagged).alias("on_time_passed"),
    )
    hits = F.col("late_flagged")
    return counts.withColumns(
        {
            "accuracy": F.try_divide(hits + F.col("on_time_passed"), F.col("test_rows")),
            "precision": F.try_divide(hits, hits + F.col("false_alarms")),
            "recall": F.try_divide(hits, hits + F.col("late_missed")),
        }
    )
