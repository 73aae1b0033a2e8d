"""Publishing every punctuality report from one pass of repeat removal.

Run one by one, each report removes exactly repeated flight rows itself, which
is a shuffle of the whole flight table per report.  The suite removes repeats
once, writes that table under the checkpoint root, computes every report from
it and publishes all of them as one atomic version (see
:mod:`skylag.sources.sinks`).  The intermediate table is deleted afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skylag.operators import reports
from skylag.session import remove_written, write_and_reread
from skylag.sources.sinks import mark_published, new_version_id, version_path


# Reports of the flight table alone, and reports that also name airports.
FLIGHT_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "delay_summary_by_carrier": reports.delay_summary_by_carrier,
    "route_delay_summary": reports.route_delay_summary,
    "weekday_delay_profile": reports.weekday_delay_profile,
    "daily_delay_series": reports.daily_delay_series,
    "rolling_7day_carrier_delay": reports.rolling_7day_carrier_delay,
    "monthly_carrier_rank": reports.monthly_carrier_rank,
    "top_delayed_routes": reports.top_delayed_routes,
    "delay_percentiles_by_carrier": reports.delay_percentiles_by_carrier,
    "delay_histogram_by_carrier": reports.delay_histogram_by_carrier,
    "dep_arr_correlation_by_carrier": reports.dep_arr_correlation_by_carrier,
    "carrier_weekday_pivot": reports.carrier_weekday_pivot,
    "carrier_month_rollup": reports.carrier_month_rollup,
    "carrier_delay_drift": reports.carrier_delay_drift,
}
AIRPORT_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "origin_airport_delay_report": reports.origin_airport_delay_report,
    "airport_traffic_by_month": reports.airport_traffic_by_month,
}
REPORTS = [*FLIGHT_REPORTS, *AIRPORT_REPORTS]


def build_report(name: str, flights: DataFrame, airports: DataFrame, already_distinct: bool = False) -> DataFrame:
    """One report by name, from the flights (and the airport list where it names airports)."""
    if name in AIRPORT_REPORTS:
        return AIRPORT_REPORTS[name](flights, airports, already_distinct=already_distinct)
    return FLIGHT_REPORTS[name](flights, already_distinct=already_distinct)


def publish_reports(
    spark: SparkSession,
    flights: DataFrame,
    airports: DataFrame,
    out_root: str,
    names: list[str] | None = None,
) -> str:
    """Compute the named reports (all by default) and publish them as one version.

    Returns the version folder; each report is a Parquet folder inside it.
    """
    once, written = write_and_reread(reports.distinct_rows(flights), "flights-once")
    try:
        version = new_version_id()
        path = version_path(out_root, version)
        for name in names or REPORTS:
            report = build_report(name, once, airports, already_distinct=True)
            report.write.mode("overwrite").parquet(f"{path}/{name}")
        mark_published(spark, out_root, version)
    finally:
        remove_written(spark, written)
    return path
