"""Ready-to-run reports, each a function of (spark, data_dir).

Punctuality reports read the curated flight table (and the airport list where
names are shown); approximate reports trade exactness for sketches or samples
with a stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.config import ARR_LABEL, CARRIER
from skylag.operators import approximate, reports
from skylag.sources.feeds import read_airports, read_flights, read_raw_feed


def delay_summary_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations, mean delays and late-arrival share per carrier."""
    return reports.delay_summary_by_carrier(read_flights(spark, data_dir))


def origin_airport_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure punctuality per origin airport with its city and name."""
    return reports.origin_airport_delay_report(read_flights(spark, data_dir), read_airports(spark, data_dir))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean delays and carriers of every directed route."""
    return reports.route_delay_summary(read_flights(spark, data_dir))


def weekday_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delays per day of week."""
    return reports.weekday_delay_profile(read_flights(spark, data_dir))


def daily_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flights, cancellations and mean delays."""
    return reports.daily_delay_series(read_flights(spark, data_dir))


def rolling_7day_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's trailing seven-day mean arrival delay for every day it flew."""
    return reports.rolling_7day_carrier_delay(read_flights(spark, data_dir))


def monthly_carrier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by mean arrival delay within each month."""
    return reports.monthly_carrier_rank(read_flights(spark, data_dir))


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most delayed routes among routes with at least 100 arrivals."""
    return reports.top_delayed_routes(read_flights(spark, data_dir))


def delay_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of arrival delay per carrier."""
    return reports.delay_percentiles_by_carrier(read_flights(spark, data_dir))


def delay_histogram_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays per carrier in 15-minute buckets."""
    return reports.delay_histogram_by_carrier(read_flights(spark, data_dir))


def dep_arr_correlation_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and slope of arrival on departure delay per carrier."""
    return reports.dep_arr_correlation_by_carrier(read_flights(spark, data_dir))


def carrier_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier with one column per weekday."""
    return reports.carrier_weekday_pivot(read_flights(spark, data_dir))


def carrier_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean arrival delay by carrier and month, with subtotals and a total."""
    return reports.carrier_month_rollup(read_flights(spark, data_dir))


def airport_traffic_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport and month."""
    return reports.airport_traffic_by_month(read_flights(spark, data_dir), read_airports(spark, data_dir))


def carrier_delay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's monthly mean arrival delay against its previous three months."""
    return reports.carrier_delay_drift(read_flights(spark, data_dir))


def approx_distinct_routes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes per carrier."""
    return approximate.approx_distinct_routes_by_carrier(read_flights(spark, data_dir))


def approx_arr_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per carrier."""
    return approximate.approx_arr_delay_quantiles(read_flights(spark, data_dir))


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least one percent of the raw feed's rows."""
    return approximate.heavy_hitter_routes(read_raw_feed(spark, data_dir))


def stratified_sample_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of flights drawn within each carrier."""
    return approximate.stratified_sample(read_flights(spark, data_dir), CARRIER, 0.01)


def sampled_mean_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled mean arrival delay per carrier with its standard error."""
    return approximate.sampled_mean_by_group(read_flights(spark, data_dir), CARRIER, ARR_LABEL)


def approx_flights_per_day_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and estimated distinct flights per flight date."""
    return approximate.approx_flights_per_day(read_raw_feed(spark, data_dir))
