"""Punctuality reports over the curated flight table.

Every report first keeps one copy of each exactly repeated row, then
aggregates.  Aggregations are partial on the map side, so a carrier or a hub
airport that holds a large share of the rows is pre-summed in every task and
never sends its rows through one reducer.  Exact percentiles go the same way:
delays are whole minutes, so each carrier's distribution is first reduced to
counts per value and the percentile is read from running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, CARRIER, DEP_LABEL
from skylag.functions.columns import month_start

DEST = "DestAirportID"
ORIGIN = "OriginAirportID"


def distinct_rows(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """The flights with exactly repeated rows counted once.

    Callers that removed repeats already (see :mod:`skylag.plans.report_suite`)
    pass ``already_distinct`` and skip the shuffle.
    """
    return flights if already_distinct else flights.dropDuplicates()


def _mean(c: str) -> F.Column:
    return F.avg(F.col(c)).cast("double")


def _rows() -> F.Column:
    return F.count(F.lit(1))


def with_airports(df: DataFrame, airports: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left-join airport columns onto ``df`` by ``key`` = airport_id; Spark picks the join by measured size."""
    return df.join(airports.select(F.col("airport_id").alias(key), *cols), key, "left")


def delay_summary_by_carrier(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Flights, cancellations, mean delays and share of arrivals 15+ minutes late, per carrier."""
    late = F.count_if(F.col(ARR_LABEL) >= 15)
    arr_rows = F.count(ARR_LABEL)
    return distinct_rows(flights, already_distinct).groupBy(CARRIER).agg(
        _rows().alias("flights"),
        F.count_if(F.col(DEP_LABEL).isNull()).alias("cancelled"),
        _mean(DEP_LABEL).alias("mean_dep_delay"),
        _mean(ARR_LABEL).alias("mean_arr_delay"),
        late.alias("late_arrivals"),
        F.when(arr_rows > 0, late / arr_rows).alias("late_share"),
    )


def origin_airport_delay_report(flights: DataFrame, airports: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Departure punctuality per origin airport, with the airport's city and name."""
    per_origin = distinct_rows(flights, already_distinct).groupBy(ORIGIN).agg(
        _rows().alias("departures"),
        _mean(DEP_LABEL).alias("mean_dep_delay"),
        F.max(DEP_LABEL).alias("max_dep_delay"),
        F.count_if(F.col(DEP_LABEL).isNull()).alias("cancelled"),
    )
    named = with_airports(per_origin, airports, ORIGIN, ["city", "name"])
    return named.select(
        ORIGIN, "city", "name", "departures", "mean_dep_delay", "max_dep_delay", "cancelled"
    )


def route_delay_summary(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Volume, mean delays and number of carriers of every directed route."""
    per_carrier = distinct_rows(flights, already_distinct).groupBy(ORIGIN, DEST, CARRIER).agg(
        _rows().alias("n"),
        F.sum(DEP_LABEL).alias("sd"),
        F.count(DEP_LABEL).alias("nd"),
        F.sum(ARR_LABEL).alias("sa"),
        F.count(ARR_LABEL).alias("na"),
    )
    return per_carrier.groupBy(ORIGIN, DEST).agg(
        F.sum("n").alias("flights"),
        (F.sum("sd") / F.sum("nd")).cast("double").alias("mean_dep_delay"),
        (F.sum("sa") / F.sum("na")).cast("double").alias("mean_arr_delay"),
        F.count(CARRIER).alias("carriers"),
    )


def weekday_delay_profile(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Flights and mean delays per day of week."""
    return distinct_rows(flights, already_distinct).groupBy("DayOfWeek").agg(
        _rows().alias("flights"),
        _mean(DEP_LABEL).alias("mean_dep_delay"),
        _mean(ARR_LABEL).alias("mean_arr_delay"),
    )


def daily_delay_series(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Flights, cancellations and mean delays per flight date."""
    return distinct_rows(flights, already_distinct).groupBy("FlightDate").agg(
        _rows().alias("flights"),
        F.count_if(F.col(DEP_LABEL).isNull()).alias("cancelled"),
        _mean(DEP_LABEL).alias("mean_dep_delay"),
        _mean(ARR_LABEL).alias("mean_arr_delay"),
    )


def rolling_7day_carrier_delay(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Each carrier's mean arrival delay over the trailing seven calendar days.

    Rows are first summed per carrier and day, so the window runs over at
    most one row per day of each carrier.
    """
    daily = distinct_rows(flights, already_distinct).groupBy(CARRIER, "FlightDate").agg(
        _rows().alias("n"), F.count(ARR_LABEL).alias("na"), F.sum(ARR_LABEL).alias("sa")
    )
    day = F.unix_date(F.col("FlightDate"))
    week = Window.partitionBy(CARRIER).orderBy(day).rangeBetween(-6, 0)
    arr_rows = F.sum("na").over(week)
    return daily.select(
        CARRIER,
        "FlightDate",
        F.sum("n").over(week).alias("flights_7d"),
        arr_rows.alias("arr_rows_7d"),
        F.when(arr_rows > 0, F.sum("sa").over(week) / arr_rows).cast("double").alias("mean_arr_7d"),
    )


def monthly_carrier_rank(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Carriers ranked by mean arrival delay within each month; least delayed is 1."""
    monthly = (
        distinct_rows(flights, already_distinct)
        .where(F.col(ARR_LABEL).isNotNull())
        .groupBy(month_start("FlightDate").alias("month_start"), CARRIER)
        .agg(_mean(ARR_LABEL).alias("mean_arr_delay"))
    )
    by_month = Window.partitionBy("month_start").orderBy("mean_arr_delay")
    return monthly.withColumn("carrier_rank", F.rank().over(by_month).cast("int"))


def top_delayed_routes(flights: DataFrame, n: int = 20, min_rows: int = 100, already_distinct: bool = False) -> DataFrame:
    """The ``n`` routes with the highest mean arrival delay among routes with enough flights."""
    routes = (
        distinct_rows(flights, already_distinct)
        .where(F.col(ARR_LABEL).isNotNull())
        .groupBy(ORIGIN, DEST)
        .agg(_rows().alias("arr_rows"), _mean(ARR_LABEL).alias("mean_arr_delay"))
        .where(F.col("arr_rows") >= min_rows)
    )
    order = [F.col("mean_arr_delay").desc(), F.col(ORIGIN).asc(), F.col(DEST).asc()]
    top = routes.orderBy(*order).limit(n)
    # The window runs over the n rows the limit kept.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("route_rank"), ORIGIN, DEST, "arr_rows", "mean_arr_delay")


def preview_rows(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns ascending by default).

    A sorted limit is planned as a top-k: every task keeps its own first ``n``
    rows and only those are merged.
    """
    keys = order or df.columns
    return df.orderBy(*[F.col(c).asc() for c in keys]).limit(n)


def value_percentiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact percentiles of an integer column per group.

    For quantile q the result is the smallest value v with at least
    ceil(q × n) values <= v.  Values are first counted per (group, value),
    so only the distinct values of each group are ordered.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(_rows().alias("c"))
    )
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    ranked = counts.select(
        group, value, F.sum("c").over(upto).alias("cum"), F.sum("c").over(whole).alias("n")
    )
    aggs = [F.first("n").alias("n")]
    for name, q in quantiles.items():
        need = F.ceil(F.lit(q) * F.col("n"))
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(*aggs)


def delay_percentiles_by_carrier(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Exact median, 90th and 99th percentile of arrival delay per carrier."""
    pct = value_percentiles(
        distinct_rows(flights, already_distinct), CARRIER, ARR_LABEL, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return pct.select(
        CARRIER,
        F.col("n").cast("bigint").alias("arr_rows"),
        F.col("p50").cast("int"),
        F.col("p90").cast("int"),
        F.col("p99").cast("int"),
    )


def delay_histogram_by_carrier(flights: DataFrame, width: int = 15, already_distinct: bool = False) -> DataFrame:
    """Arrival delays per carrier in buckets of ``width`` minutes."""
    bucket = (F.floor(F.col(ARR_LABEL) / width) * width).cast("int")
    return (
        distinct_rows(flights, already_distinct)
        .where(F.col(ARR_LABEL).isNotNull())
        .groupBy(CARRIER, bucket.alias("bucket_start"))
        .agg(_rows().alias("flights"))
    )


def dep_arr_correlation_by_carrier(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Pearson correlation and least-squares slope of arrival on departure delay, per carrier.

    Delays are whole minutes, so the sums behind both statistics are exact
    integers; they are combined in 38-digit decimals
    (``n·Σxy − Σx·Σy`` and the like) and rounded once, at the end.  The result
    carries no cancellation error and does not depend on how rows were split
    between tasks.
    """
    both = F.col(DEP_LABEL).isNotNull() & F.col(ARR_LABEL).isNotNull()
    wide = "decimal(38,0)"
    x = F.when(both, F.col(DEP_LABEL)).cast(wide)
    y = F.when(both, F.col(ARR_LABEL)).cast(wide)
    sums = distinct_rows(flights, already_distinct).groupBy(CARRIER).agg(
        F.count_if(both).alias("pairs"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
    )
    n = F.col("pairs").cast(wide)
    cxy = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    vx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    vy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    ok = (F.col("pairs") >= 2) & (vx > 0) & (vy > 0)
    return sums.select(
        CARRIER,
        F.col("pairs").cast("bigint").alias("pairs"),
        F.when(ok, cxy / F.sqrt(vx * vy)).alias("correlation"),
        F.when(vx > 0, cxy / vx).alias("slope"),
    )


def carrier_weekday_pivot(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Mean arrival delay per carrier, one column per weekday d1 (Monday) .. d7."""
    days = list(range(1, 8))
    pivoted = (
        distinct_rows(flights, already_distinct)
        .where(F.col("DayOfWeek").between(1, 7))
        .groupBy(CARRIER)
        .pivot("DayOfWeek", days)
        .agg(_mean(ARR_LABEL))
    )
    return pivoted.select(CARRIER, *[F.col(str(d)).cast("double").alias(f"d{d}") for d in days])


def carrier_month_rollup(flights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Flights and mean arrival delay by carrier and month, with subtotals and a total.

    ``level`` is 0 for a carrier and month, 1 for a carrier over all months and
    2 for the grand total.
    """
    rolled = (
        distinct_rows(flights, already_distinct)
        .withColumn("month_start", month_start("FlightDate"))
        .rollup(CARRIER, "month_start")
        .agg(
            F.grouping_id().alias("gid"),
            _rows().alias("flights"),
            _mean(ARR_LABEL).alias("mean_arr_delay"),
        )
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("level"), CARRIER, "month_start", "flights", "mean_arr_delay"
    )


def airport_traffic_by_month(flights: DataFrame, airports: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Departures and arrivals per airport and month, with the airport name."""
    rows = distinct_rows(flights, already_distinct).withColumn("month_start", month_start("FlightDate"))
    ends = rows.select(
        F.explode(
            F.array(
                F.struct(F.col(ORIGIN).alias("airport_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col(DEST).alias("airport_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e"),
        "month_start",
    ).select("e.*", "month_start")
    traffic = (
        ends.where(F.col("airport_id").isNotNull())
        .groupBy("airport_id", "month_start")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    named = with_airports(traffic, airports, "airport_id", ["name"])
    return named.select("airport_id", "month_start", "name", "departures", "arrivals")


def carrier_delay_drift(flights: DataFrame, months: int = 3, already_distinct: bool = False) -> DataFrame:
    """Each carrier's monthly mean arrival delay beside its mean over the previous months.

    ``trailing_mean`` weighs the ``months`` calendar months before the month by
    their arrival counts (NULL when the carrier flew none of them); ``drift`` is
    the month's mean minus it.  Rows are summed per carrier and month first, so
    the window runs over one row per month of each carrier.
    """
    monthly = (
        distinct_rows(flights, already_distinct)
        .where(F.col(ARR_LABEL).isNotNull())
        .groupBy(CARRIER, month_start("FlightDate").alias("month_start"))
        .agg(_rows().alias("arr_rows"), F.sum(ARR_LABEL).alias("arr_sum"))
    )
    month_no = F.year("month_start") * 12 + F.month("month_start")
    before = Window.partitionBy(CARRIER).orderBy(month_no).rangeBetween(-months, -1)
    trailing_rows = F.sum("arr_rows").over(before)
    trailing = F.when(trailing_rows > 0, F.sum("arr_sum").over(before) / trailing_rows).cast("double")
    mean = (F.col("arr_sum") / F.col("arr_rows")).cast("double")
    return monthly.select(
        CARRIER,
        "month_start",
        "arr_rows",
        mean.alias("mean_arr_delay"),
        trailing.alias("trailing_mean"),
        (mean - trailing).alias("drift"),
    )


def delay_outlook(scored: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport and date of scored scheduled flights: departures, those flagged, arrivals, and mean predicted delays.

    Each flight counts once where it leaves and once where it lands, both on its
    ``FlightDate``.  Flights without a prediction count, but not in the means.
    """
    leaving = scored.select(
        F.col("OriginAirportID").alias("airport_id"), "FlightDate", F.lit(True).alias("leaves"), "delay_flag", F.col("pred_dep").alias("dep"), F.lit(None).cast("double").alias("arr")
    )
    landing = scored.select(
        F.col("DestAirportID").alias("airport_id"), "FlightDate", F.lit(False), "delay_flag", F.lit(None).cast("double"), "pred_arr"
    )
    days = leaving.union(landing).groupBy("airport_id", "FlightDate").agg(
        F.count_if("leaves").alias("departures"),
        F.count_if(F.col("leaves") & (F.col("delay_flag") == 1)).alias("flagged_departures"),
        F.avg("dep").alias("mean_pred_dep"),
        F.count_if(~F.col("leaves")).alias("arrivals"),
        F.avg("arr").alias("mean_pred_arr"),
    )
    named = days.join(airports.select("airport_id", "city"), "airport_id", "left")
    return named.select(
        "airport_id", "FlightDate", "city", "departures", "flagged_departures", "mean_pred_dep", "arrivals", "mean_pred_arr"
    )
