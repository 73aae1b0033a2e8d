"""Feature preparation, the repeatable split, and the two linear delay models.

Fitting uses ``pyspark.ml``: a ``StringIndexer`` for the carrier dictionary and
``LinearRegression`` with the normal-equation solver, which sums the normal
equations in one distributed pass and solves the small system on the driver.
Scoring does not go through vectors: the fitted coefficients become one
ordinary column expression, so predictions are computed inside whole-stage
code generation and a NULL feature gives a NULL prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.config import (
    CARRIER,
    CARRIER_INDEX,
    CORRECTED_FEATURES,
    FLIGHT_COLUMNS,
    SPLIT_SEED,
    TRAIN_BUCKETS,
)
from skylag.functions.columns import split_bucket

FEATURES_VECTOR = "features"


class EmptyInputError(ValueError):
    """A model step got no rows to learn from or to evaluate on."""


def add_split(
    df: DataFrame,
    columns: Sequence[str] = FLIGHT_COLUMNS,
    seed: str = SPLIT_SEED,
    train_buckets: int = TRAIN_BUCKETS,
) -> DataFrame:
    """Tag each row with its hash ``bucket`` (0-99) and ``split`` ('train'/'test').

    The bucket depends only on the row's values, so the split is the same on
    every run and for any partitioning.
    """
    bucket = split_bucket(*columns, seed=seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_buckets, "train").otherwise("test")
    )


def random_split(df: DataFrame, test_share: float = 0.2, seed: int | None = None) -> DataFrame:
    """Tag each row 'train' or 'test' independently at random, as ``randomSplit`` does.

    Every row lands in exactly one part.  Without a seed every run differs.
    """
    draw = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("split", F.when(draw < test_share, "test").otherwise("train"))


def fit_carrier_index(
    df: DataFrame, carrier: str = CARRIER, out: str = CARRIER_INDEX
) -> StringIndexerModel:
    """Learn the carrier dictionary: most frequent carrier 0, ties by code.

    Unknown or NULL carriers map to the number of known carriers when the model
    is applied, so that scoring can recognise and blank them.
    """
    indexer = StringIndexer(
        inputCol=carrier, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="keep"
    )
    return indexer.fit(df)


def apply_carrier_index(model: StringIndexerModel, df: DataFrame) -> DataFrame:
    """Add the carrier index; NULL where the carrier is NULL or was never seen."""
    out = model.getOutputCol()
    known = len(model.labelsArray[0])
    indexed = model.transform(df)
    return indexed.withColumn(out, F.when(F.col(out) < known, F.col(out)))


def carrier_mapping(model: StringIndexerModel) -> list[tuple[str, float]]:
    """The learned dictionary as (carrier, index) pairs, index order."""
    return [(label, float(i)) for i, label in enumerate(model.labelsArray[0])]


def select_features(df: DataFrame, exclude: Sequence[str] = (CARRIER,)) -> list[str]:
    """Every numeric or boolean column not in ``exclude``, in schema order.

    This is how the job as written chooses its features: whatever columns
    arrive, except the carrier.  Dates and text cannot be features.
    """
    kinds = (T.NumericType, T.BooleanType)
    return [f.name for f in df.schema.fields if f.name not in exclude and isinstance(f.dataType, kinds)]


def feature_array(features: Sequence[str] = CORRECTED_FEATURES) -> Column:
    """The feature values as one array of doubles, in model order."""
    return F.array(*[F.col(c).cast("double") for c in features])


def fit_linear_model(
    train: DataFrame, features: Sequence[str], label: str, prediction: str = "prediction"
) -> LinearRegressionModel:
    """Ordinary least squares with intercept and no penalty.

    The normal-equation solver needs one pass over the training rows.
    """
    columns = list(dict.fromkeys([*features, label]))
    assembled = VectorAssembler(inputCols=list(features), outputCol=FEATURES_VECTOR).transform(
        train.select(*columns)
    )
    lr = LinearRegression(
        featuresCol=FEATURES_VECTOR,
        labelCol=label,
        predictionCol=prediction,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    )
    return lr.fit(assembled)


def linear_prediction(model: LinearRegressionModel, features: Sequence[str]) -> Column:
    """``intercept + coefficients . features`` as a column expression."""
    terms = [F.lit(float(w)) * F.col(c).cast("double") for w, c in zip(model.coefficients, features)]
    return reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))


def coefficient_rows(
    model: LinearRegressionModel, features: Sequence[str], label: str
) -> list[tuple[str, str, float]]:
    """The model's intercept and coefficients as (label, term, coefficient)."""
    rows = [(label, "intercept", float(model.intercept))]
    rows += [(label, f, float(w)) for f, w in zip(features, model.coefficients)]
    return rows


def delay_pipeline_model(
    indexer: StringIndexerModel,
    dep_model: LinearRegressionModel,
    arr_model: LinearRegressionModel,
    features: Sequence[str],
) -> PipelineModel:
    """The fitted steps as one ``PipelineModel`` that can be saved and loaded."""
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=FEATURES_VECTOR, handleInvalid="keep"
    )
    return PipelineModel(stages=[indexer, assembler, dep_model, arr_model])


def unpack_pipeline_model(
    model: PipelineModel,
) -> tuple[StringIndexerModel, list[str], LinearRegressionModel, LinearRegressionModel]:
    """The carrier dictionary, feature order and both regressions of a saved model."""
    indexer, assembler, dep_model, arr_model = model.stages
    return indexer, list(assembler.getInputCols()), dep_model, arr_model


__all__ = [
    "EmptyInputError",
    "add_split",
    "apply_carrier_index",
    "carrier_mapping",
    "coefficient_rows",
    "delay_pipeline_model",
    "feature_array",
    "fit_carrier_index",
    "fit_linear_model",
    "linear_prediction",
    "random_split",
    "unpack_pipeline_model",
]
