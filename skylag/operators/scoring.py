"""Combining the two predictions and flagging flights against the batch mean.

The threshold is the mean over the scored batch, so a flight's flag depends on
which flights are scored with it.  The mean is one number: it is computed by a
distributed aggregate, brought back as a scalar and used as a literal, so the
flagging pass needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_total(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """``out = a + b``; NULL when either is NULL."""
    return df.withColumn(out, F.col(a) + F.col(b))


def column_mean(df: DataFrame, col: str) -> float | None:
    """Mean of the non-NULL values of a column; None when there are none."""
    return df.agg(F.avg(col)).first()[0]


def flag_against(df: DataFrame, col: str, mean: float | None, direction: str, out: str) -> DataFrame:
    """Add ``out`` = 1 when ``col`` is strictly above (or below) ``mean``, else 0.

    Ties and NULLs get 0.
    """
    if direction not in ("above", "below"):
        raise ValueError(f"direction must be 'above' or 'below', not {direction!r}")
    if mean is None:
        return df.withColumn(out, F.lit(0))
    test = F.col(col) > F.lit(mean) if direction == "above" else F.col(col) < F.lit(mean)
    return df.withColumn(out, F.when(test, 1).otherwise(0))


def flag_against_mean(df: DataFrame, col: str, direction: str = "above", out: str = "delay_flag") -> DataFrame:
    """Flag rows against the mean of ``col`` over ``df`` itself."""
    return flag_against(df, col, column_mean(df, col), direction, out)
