"""Column names and job settings shared by every module.

The flight feeds keep their own mixed-case column names.  They are named once
here so that operators can take them as defaults and callers can override them.
"""

from __future__ import annotations

from dataclasses import dataclass

# The nine columns the curated table and the raw feed share, in table order.
FLIGHT_COLUMNS: tuple[str, ...] = (
    "DayofMonth",
    "DayOfWeek",
    "Carrier",
    "FlightNum",
    "OriginAirportID",
    "DestAirportID",
    "DepDelay",
    "ArrDelay",
    "FlightDate",
)

# The raw feed carries one more column: the load time of each record.
RAW_COLUMNS: tuple[str, ...] = FLIGHT_COLUMNS + ("LoadedAt",)

# The columns of an upcoming scheduled flight (no delays yet).
SCHEDULED_COLUMNS: tuple[str, ...] = (
    "DayofMonth",
    "DayOfWeek",
    "Carrier",
    "FlightNum",
    "OriginAirportID",
    "DestAirportID",
    "FlightDate",
)

# A flight is identified by these four values.
FLIGHT_KEY: tuple[str, ...] = ("FlightDate", "Carrier", "FlightNum", "OriginAirportID")

DEP_LABEL = "DepDelay"
ARR_LABEL = "ArrDelay"
CARRIER = "Carrier"
CARRIER_INDEX = "carrier_index"

# Features of the corrected models, in the order the fitted coefficients use.
NUMERIC_FEATURES: tuple[str, ...] = (
    "DayofMonth",
    "DayOfWeek",
    "FlightNum",
    "OriginAirportID",
    "DestAirportID",
)
CORRECTED_FEATURES: tuple[str, ...] = NUMERIC_FEATURES + (CARRIER_INDEX,)

# The job as written feeds every column but the carrier to both models,
# both labels included.
AS_WRITTEN_FEATURES: tuple[str, ...] = NUMERIC_FEATURES + (DEP_LABEL, ARR_LABEL)

# Seed text of the repeatable train/test split and the share kept for training.
SPLIT_SEED = "42"
TRAIN_BUCKETS = 80


@dataclass(frozen=True)
class JobSettings:
    """How the delay job turns clean flights into flagged predictions.

    ``corrected`` (the default) is the job its description intends: the carrier
    index is a feature, the labels are not, both models score the same row and
    the flag marks flights predicted later than average.  ``as_written`` keeps
    the scheduled job's behaviour: both labels among the features, the carrier
    index unused, predictions joined on ``ArrDelay`` and a flag of 1 for totals
    below the mean.
    """

    features: tuple[str, ...] = CORRECTED_FEATURES
    join_predictions_on_arrival: bool = False
    flag_direction: str = "above"
    split_seed: str = SPLIT_SEED
    train_buckets: int = TRAIN_BUCKETS


CORRECTED = JobSettings()
AS_WRITTEN = JobSettings(
    features=AS_WRITTEN_FEATURES,
    join_predictions_on_arrival=True,
    flag_direction="below",
)
