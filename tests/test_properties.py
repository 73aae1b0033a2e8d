"""Property tests: the delay-text rule, the split, and cleaning."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skylag.functions.columns import delay_minutes
from skylag.operators.modeling import add_split
from skylag.plans.delay_job import prepare_clean
from skylag.sources.feeds import read_flights, read_raw_feed

# Characters that make delay text interesting: digits, signs, white space,
# control characters, a dot, an exponent letter and a non-breaking space.
ALPHABET = "0123456789+- \t\n\x0b\f\r\x01\x1f.eA "
WHITE = " \t\n\x0b\f\r"


def reference_minutes(text: str | None) -> int | None:
    """The rule in plain Python: trimmed, an optional sign and ASCII digits, within 32 bits."""
    if text is None:
        return None
    t = text.strip(WHITE)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    value = int(t)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=60))
def test_delay_minutes_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", delay_minutes("t").alias("m")).collect()}
    assert got == {i: reference_minutes(t) for i, t in enumerate(texts)}


def test_digit_strings_near_the_32_bit_limits(spark):
    texts = [str(v) for v in (2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 10**12)] + ["+" + "0" * 30 + "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(delay_minutes("t").alias("m")).collect()]
    assert got == [reference_minutes(t) for t in texts]


def test_split_parts_are_disjoint_and_cover_the_clean_rows(spark, small_dir):
    clean = prepare_clean(read_raw_feed(spark, small_dir), read_flights(spark, small_dir))
    counts = {r.split: r["count"] for r in clean.groupBy("split").count().collect()}
    assert set(counts) == {"train", "test"}
    assert sum(counts.values()) == clean.count()
    again = add_split(clean.select(*clean.columns[:9]))
    assert again.select("bucket").exceptAll(clean.select("bucket")).isEmpty()
    assert clean.where(F.col("bucket").isNull() | ~F.col("bucket").between(0, 99)).isEmpty()


FLIGHT_ROW = st.tuples(
    st.integers(1, 3),  # DayofMonth
    st.sampled_from(["AA", "BB"]),  # Carrier
    st.integers(1, 2),  # FlightNum
    st.one_of(st.none(), st.integers(-5, 5)),  # DepDelay
    st.integers(0, 3),  # load hour: ties are likely
)


@settings(max_examples=20, deadline=None)
@given(st.lists(FLIGHT_ROW, min_size=1, max_size=40))
def test_latest_delivery_is_one_whole_row_with_the_greatest_load_time(spark, rows):
    import datetime as dt

    from skylag.operators.upsert import latest_per_flight
    from skylag.sources.feeds import TYPED_FEED_SCHEMA

    # Made-up deliveries of a handful of flights, with repeated and tied load times.
    day = dt.date(2024, 1, 1)
    data = [
        (d, 1, c, n, 10, 20, dep, 0, day, dt.datetime(2024, 1, 2, h)) for d, c, n, dep, h in rows
    ]
    df = spark.createDataFrame(data, TYPED_FEED_SCHEMA)
    got = {(r.Carrier, r.FlightNum): r for r in latest_per_flight(df).collect()}
    keys = {(c, n) for _, c, n, _, _ in rows}
    assert got.keys() == keys
    for key, r in got.items():
        mine = [x for x in data if (x[2], x[3]) == key]
        latest = max(x[9] for x in mine)
        # The picked row is one of the delivered rows at the latest load time.
        assert r.LoadedAt == latest
        assert tuple(r) in {x for x in mine if x[9] == latest}


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=80),
    st.integers(1, 50),
)
def test_salted_arrival_join_equals_the_plain_join(spark, keys, max_pairs):
    from skylag.plans.delay_job import join_on_arrival

    rows = [(k, i, float(i)) for i, k in enumerate(keys)]
    scored = spark.createDataFrame(rows, "ArrDelay int, FlightNum int, pred double")
    left = scored.select("ArrDelay", "FlightNum", F.col("pred").alias("pred_dep"))
    right = scored.select("ArrDelay", F.col("pred").alias("pred_arr"))
    salted = join_on_arrival(left, right, max_pairs=max_pairs)
    plain = left.join(right, "ArrDelay", "left")
    assert salted.count() == sum(keys.count(k) ** 2 for k in set(keys))
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()
