"""Where the two flight feeds disagree on a flight, and mending raw records from the curated one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, CARRIER, DEP_LABEL, FLIGHT_COLUMNS, FLIGHT_KEY, RAW_COLUMNS
from skylag.functions.columns import delay_is_missing, delay_minutes, trimmed_carrier
from skylag.operators.validation import typed_valid_rows, with_rule_checks

COMPARED_FIELDS = (CARRIER, "DayofMonth", "DayOfWeek", "DestAirportID", DEP_LABEL, ARR_LABEL)
# A rejected record belongs to a flight if at least three of these four agree.
MATCHED_FIELDS = (CARRIER, "FlightNum", "OriginAirportID", "DestAirportID")
FIELD_PAIRS = (MATCHED_FIELDS[:2], MATCHED_FIELDS[2:])


def conflicts_by_field(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Per field, how many raw records differ in it from the curated record of their flight.

    Raw carriers find their flight trimmed and in capitals, but are compared as
    delivered; delays are compared as whole minutes.  NULL equals NULL.  Repeated raw
    records each count, copies in the curated table count once, and raw records without a
    flight are left out.  Every record becomes a mask of the fields that differ,
    so one aggregation gives all six rows.
    """
    flights = curated.dropDuplicates(list(FLIGHT_KEY)).select(
        *FLIGHT_KEY, F.struct(*COMPARED_FIELDS).alias("known")
    )
    sent = raw.withColumns({DEP_LABEL: delay_minutes(DEP_LABEL), ARR_LABEL: delay_minutes(ARR_LABEL)})
    sent = sent.select("FlightDate", "FlightNum", "OriginAirportID", trimmed_carrier(CARRIER).alias(CARRIER), F.struct(*COMPARED_FIELDS).alias("sent"))
    both = sent.join(flights, list(FLIGHT_KEY))
    bits = [
        F.when(F.col(f"sent.{c}").eqNullSafe(F.col(f"known.{c}")), 0).otherwise(1 << i) for i, c in enumerate(COMPARED_FIELDS)
    ]
    mask = both.select(reduce(lambda a, b: a + b, bits).alias("mask"))
    counts = mask.agg(
        F.count(F.lit(1)).alias("compared"),
        *(F.count_if(F.col("mask").bitwiseAND(1 << i) != 0).alias(f"differing{i}") for i in range(len(bits))),
        *(F.count_if(F.col("mask") == 1 << i).alias(f"only{i}") for i in range(len(bits))),
    )
    rows = [
        F.struct(
            F.lit(c).alias("field"), "compared", F.col(f"differing{i}").alias("differing"), F.col(f"only{i}").alias("only_difference")
        )
        for i, c in enumerate(COMPARED_FIELDS)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _sent_or(text: str, minutes: str) -> Column:
    """Delay text as sent if it is missing or an integer, else that of ``minutes``."""
    return F.when(delay_is_missing(text), F.lit(None)).otherwise(F.coalesce(delay_minutes(text), F.col(minutes))).cast("string")


def mend_rejected(rejected: DataFrame, curated: DataFrame, airports: DataFrame) -> DataFrame:
    """Rejected raw records mended from the curated flight they clearly belong to, as typed rows with their ``reason``.

    A record belongs to the flight of its date that agrees in at least three of
    ``MATCHED_FIELDS`` and in more than any other flight.  Such a flight agrees in both
    fields of one of ``FIELD_PAIRS`` at least, so two equality joins find it and no record
    meets all flights of its day.  Copies in the curated table are told apart only among the
    few flights found.  Only records that are valid once mended are returned; repeated
    records each are.  ``rejected`` is read once for each join.
    """
    kinds = rejected.groupBy(*RAW_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("copies"))
    kinds = kinds.select(
        F.struct(*RAW_COLUMNS, "reason", "copies").alias("sent"), "FlightDate", trimmed_carrier(CARRIER).alias(CARRIER), *MATCHED_FIELDS[1:]
    ).alias("k")
    flights = curated.select(*FLIGHT_COLUMNS).alias("f")
    agrees = {c: F.col(f"k.{c}") == F.col(f"f.{c}") for c in ("FlightDate", *MATCHED_FIELDS)}
    fields = reduce(lambda a, b: a + b, (F.when(agrees[c], 1).otherwise(0) for c in MATCHED_FIELDS))
    flight = F.struct(*(F.col(f"f.{c}").alias(c) for c in FLIGHT_COLUMNS))
    found = [
        kinds.join(flights, [agrees["FlightDate"], agrees[a], agrees[b]])
        .select("k.sent", flight.alias("flight"), fields.alias("fields"))
        .where(F.col("fields") >= 3)
        for a, b in FIELD_PAIRS
    ]
    # A flight that agrees in all four fields is found twice.
    agreeing = reduce(DataFrame.unionByName, found).distinct()
    best = agreeing.groupBy("sent").agg(
        F.max(F.struct("fields", "flight")).alias("best"), F.count_if(F.col("fields") == 4).alias("full"), F.count(F.lit(1)).alias("flights")
    )
    clear = best.where((F.col("full") == 1) | ((F.col("full") == 0) & (F.col("flights") == 1)))
    names = ("DayofMonth", "DayOfWeek", *MATCHED_FIELDS)
    mended = clear.select(
        *(F.col(f"best.flight.{c}").alias(c) for c in names),
        *(F.col(f"sent.{c}").alias(c) for c in (DEP_LABEL, ARR_LABEL, "FlightDate", "LoadedAt")),
        F.struct(F.col("sent.reason").alias("reason"), "sent.copies", *(F.col(f"best.flight.{c}").alias(c) for c in (DEP_LABEL, ARR_LABEL))).alias("was"),
    )
    mended = mended.withColumns({c: _sent_or(c, f"was.{c}") for c in (DEP_LABEL, ARR_LABEL)})
    checked = with_rule_checks(mended, airports, keep=("was",))
    valid = typed_valid_rows(checked, keep=("was",))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("was.copies")))
    return valid.withColumn("copy", copies).select(*RAW_COLUMNS, F.col("was.reason").alias("reason"))
