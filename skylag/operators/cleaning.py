"""Cleaning and reconciling the two flight feeds.

The raw feed and the curated table describe the same flights.  A flight row is
trusted when both feeds hold it with the same values; the clean table the
models learn from is that reconciled set without rows that miss a value.

Reconciliation is one aggregation over the union of both feeds, grouped by all
nine shared columns, and the same pass answers "in both", "only raw" and "only
curated".  Rows are dealt out by their values before they are grouped: a feed
hardly repeats its rows, so grouping them while they are read would fill the
memory of every reading task and spill to disk without saving any shuffle.
Grouping treats NULL as equal to NULL, as a set intersection does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.config import ARR_LABEL, DEP_LABEL, FLIGHT_COLUMNS
from skylag.functions.columns import delay_minutes

_IN_RAW = "_in_raw"
_IN_CURATED = "_in_curated"


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) in any column; empty text and infinities stay.

    Written as one ``IS NOT NULL`` test per column so the tests reach the
    Parquet scan as pushed filters.
    """
    wanted = set(subset) if subset else set(df.columns)
    tests = []
    for field in df.schema.fields:
        if field.name not in wanted:
            continue
        test = F.col(field.name).isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            test = test & ~F.isnan(F.col(field.name))
        tests.append(test)
    return df.where(reduce(lambda a, b: a & b, tests)) if tests else df


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, text compares exactly)."""
    return df.dropDuplicates(list(subset) if subset else None)


def with_delay_minutes(
    df: DataFrame, dep: str = DEP_LABEL, arr: str = ARR_LABEL, replace: bool = True
) -> DataFrame:
    """Read delay text as whole minutes.

    With ``replace`` the text columns become integers; otherwise the integers
    are added as ``dep_minutes`` and ``arr_minutes`` beside the text.
    """
    if replace:
        return df.withColumns({dep: delay_minutes(dep), arr: delay_minutes(arr)})
    return df.withColumns(
        {"dep_minutes": delay_minutes(dep), "arr_minutes": delay_minutes(arr)}
    )


def filter_valid_strict(df: DataFrame, dep: str = DEP_LABEL, arr: str = ARR_LABEL) -> DataFrame:
    """Rows whose departure and arrival delays both read as integers.

    This is the scheduled job's check.  Its sign tests hold for every
    non-NULL number, so early flights (negative delays) stay.  The integers read
    are added as ``dep_minutes`` and ``arr_minutes``.
    """
    read = with_delay_minutes(df, dep, arr, replace=False)
    return read.where(F.col("dep_minutes").isNotNull() & F.col("arr_minutes").isNotNull())


def loose_validity(d: Column, a: Column) -> Column:
    """The interactive script's validity test, with its own bracketing.

    ``(d is not NULL and d >= 0) or (d < 0 and a is not NULL and a >= 0) or a < 0``
    in three-valued logic, so a NULL outcome drops the row.
    """
    return (d.isNotNull() & (d >= 0)) | ((d < 0) & a.isNotNull() & (a >= 0)) | (a < 0)


def filter_valid_loose(df: DataFrame, dep: str = DEP_LABEL, arr: str = ARR_LABEL) -> DataFrame:
    """Rows that pass :func:`loose_validity` on the delays read as integers."""
    return df.where(loose_validity(delay_minutes(dep), delay_minutes(arr)))


def typed_flight_rows(raw: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS) -> DataFrame:
    """The raw feed on the curated table's columns, delays read as integers.

    Columns are picked by name, so the two feeds may list them in any order.
    """
    return with_delay_minutes(raw).select(*columns)


def tag_sources(
    raw: DataFrame, curated: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Every distinct flight row of either feed, flagged by where it occurs.

    ``raw`` must already hold integer delays (see :func:`typed_flight_rows`).
    The result has the shared columns plus boolean ``in_raw`` and ``in_curated``.
    """
    cols = list(columns)
    left = raw.select(*cols, F.lit(True).alias(_IN_RAW), F.lit(False).alias(_IN_CURATED))
    right = curated.select(*cols, F.lit(False).alias(_IN_RAW), F.lit(True).alias(_IN_CURATED))
    return (
        left.unionByName(right)
        .repartition(*cols)
        .groupBy(*cols)
        .agg(F.max(_IN_RAW).alias("in_raw"), F.max(_IN_CURATED).alias("in_curated"))
    )


def intersect_sources(
    raw: DataFrame, curated: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Distinct flight rows present in both feeds; NULL equals NULL."""
    tagged = tag_sources(raw, curated, columns)
    return tagged.where(F.col("in_raw") & F.col("in_curated")).select(*columns)


def reconciliation_counts(
    raw: DataFrame, curated: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Distinct flight rows in both feeds, only in the raw feed, only curated."""
    tagged = tag_sources(raw, curated, columns)
    both = F.col("in_raw") & F.col("in_curated")
    totals = tagged.agg(
        F.count_if(both).alias("both"),
        F.count_if(F.col("in_raw") & ~F.col("in_curated")).alias("raw_only"),
        F.count_if(~F.col("in_raw") & F.col("in_curated")).alias("curated_only"),
    )
    return totals.select(
        F.expr("stack(3, 'both', both, 'raw_only', raw_only, 'curated_only', curated_only)")
        .alias("status", "rows")
    ).select("status", F.col("rows").cast("bigint").alias("rows"))


def clean_flights(
    raw_typed: DataFrame, curated: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """The clean flight table: reconciled, one row per distinct row, no NULLs.

    A row with a NULL is dropped whatever the other feed holds, so the NULL
    test is applied to each feed before the reconciling shuffle.  Cleaning the
    result again changes nothing.
    """
    cols = list(columns)
    return intersect_sources(drop_missing(raw_typed, cols), drop_missing(curated, cols), cols)


def reconciliation_by_origin(
    raw: DataFrame, curated: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Per origin airport: distinct flight rows in both feeds, only raw, only curated.

    The same single aggregation as :func:`reconciliation_counts`, then summed
    per origin airport, so a disagreement between the feeds can be located.
    """
    tagged = tag_sources(raw, curated, columns)
    return tagged.groupBy("OriginAirportID").agg(
        F.count_if(F.col("in_raw") & F.col("in_curated")).alias("both"),
        F.count_if(F.col("in_raw") & ~F.col("in_curated")).alias("raw_only"),
        F.count_if(~F.col("in_raw") & F.col("in_curated")).alias("curated_only"),
    )
