"""Approximate and sampled answers with stated error.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are mergeable aggregation buffers: every task sketches its own rows and only
the small sketches are shuffled, so a carrier with a large share of the rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, CARRIER
from skylag.functions.columns import trimmed_carrier

# Relative standard deviations of the distinct-count sketches.  A sketch's
# size grows as 1 / rsd², and every map task ships one sketch per group, so
# the report uses the coarsest sketch that keeps its error bound beyond five
# standard deviations: 3% per flight date (2^15 registers, 0.57%).
DAILY_RSD = 0.0075


def approx_distinct_routes_by_carrier(flights: DataFrame) -> DataFrame:
    """Distinct (origin, destination) routes per carrier.

    Routes are bounded by the airport list, so they are counted exactly: every
    task sends each of its routes once.
    """
    routes = flights.select(CARRIER, "OriginAirportID", "DestAirportID").distinct()
    return routes.groupBy(CARRIER).agg(F.count(F.lit(1)).alias("est_routes"))


def approx_arr_delay_quantiles(flights: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier.

    ``accuracy`` bounds the rank error at n / accuracy: 0.1% by default, a tenth
    of the 1% the report allows.  A sketch's size grows with ``accuracy`` and
    every map task ships one per carrier, so it is kept no finer than needed.
    """
    q = F.percentile_approx(ARR_LABEL, [0.5, 0.9, 0.99], accuracy)
    per = (
        flights.dropDuplicates()
        .where(F.col(ARR_LABEL).isNotNull())
        .groupBy(CARRIER)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return per.select(
        CARRIER,
        F.col("n").cast("bigint"),
        F.col("q")[0].cast("int").alias("q50"),
        F.col("q")[1].cast("int").alias("q90"),
        F.col("q")[2].cast("int").alias("q99"),
    )


def heavy_hitter_routes(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all rows, with their row counts.

    Routes are bounded by the airport list, so counting every route is a small
    aggregation; its counts are exact.
    """
    total = raw.count()
    routes = raw.groupBy("OriginAirportID", "DestAirportID").agg(F.count(F.lit(1)).alias("est_rows"))
    return routes.where(F.col("est_rows") >= F.lit(share * total))


# Nested samples of the mean estimate, and the fewest rows one may rest on.
SAMPLE_LEVELS = 8
MIN_SAMPLE = 1_000


def stratified_sample(
    df: DataFrame, strata: str, fraction: float, fractions: dict | None = None, seed: int | None = None
) -> DataFrame:
    """Each row kept independently with its stratum's probability (``fraction`` by default)."""
    draw = F.rand(seed) if seed is not None else F.rand()
    p = F.lit(fraction)
    if fractions:
        lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(lookup[F.col(strata)], p)
    return df.where(draw < p)


def sampled_mean_by_group(
    df: DataFrame,
    group: str,
    value: str,
    min_rows: int = 10_000,
    max_error: float = 0.5,
    seed: int | None = None,
) -> DataFrame:
    """Estimated mean of ``value`` per group from a per-group sample, with its standard error.

    One scan keeps the count, mean and variance of nested samples, each with a
    quarter of the rows of the one before.  A group with at least ``min_rows``
    values takes the smallest sample of :data:`MIN_SAMPLE` rows or more whose
    standard error, with the finite-population correction, is at most
    ``max_error``; the whole group is the last choice and has no error.
    Smaller groups get their exact mean.
    """
    x, draw = F.col(value).cast("double"), F.rand(seed) if seed is not None else F.rand()
    drawn = df.where(F.col(value).isNotNull()).select(group, x.alias("_x"), draw.alias("_draw"))
    stats = [F.count(F.lit(1)).alias("n")]
    for i in range(SAMPLE_LEVELS):
        picked = F.when(F.col("_draw") < 0.25**i, F.col("_x"))
        stats += [F.count(picked).alias(f"k{i}"), F.avg(picked).alias(f"mean{i}"), F.var_samp(picked).alias(f"var{i}")]
    mean, error = F.col("mean0"), F.lit(0.0)
    # From the largest sample to the smallest, so that the smallest fitting one decides.
    for i in range(1, SAMPLE_LEVELS):
        k = F.col(f"k{i}")
        se = F.sqrt(F.col(f"var{i}") / k * (F.lit(1.0) - k / F.col("n")))
        fits = (F.col("n") >= min_rows) & (k >= MIN_SAMPLE) & (se <= max_error)
        mean, error = F.when(fits, F.col(f"mean{i}")).otherwise(mean), F.when(fits, se).otherwise(error)
    return drawn.groupBy(group).agg(*stats).select(group, mean.alias("est_mean"), error.alias("std_error"))


def approx_flights_per_day(raw: DataFrame) -> DataFrame:
    """Raw rows per flight date (exact) and estimated distinct flights (HyperLogLog++)."""
    has_key = F.col("Carrier").isNotNull() & F.col("FlightNum").isNotNull()
    key = F.struct(trimmed_carrier("Carrier"), F.col("FlightNum"), F.col("OriginAirportID"))
    return raw.groupBy("FlightDate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(has_key, key), DAILY_RSD).cast("bigint").alias("est_flights"),
    )
