"""Effects of carriers, airports, weekdays and months on delays."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from skylag.jobs import model_jobs, quality_jobs
from skylag.plans.delay_effects import FACTORS, delay_effects

FLIGHT = "Carrier string, OriginAirportID long, DestAirportID long, DayOfWeek int, FlightDate date, DepDelay double, ArrDelay double"


def factor_values(rows: pd.DataFrame) -> dict[str, pd.Series]:
    months = pd.to_datetime(rows.FlightDate).dt.month
    columns = (rows.Carrier, rows.OriginAirportID, rows.DestAirportID, rows.DayOfWeek, months)
    return {f: c.astype(str) for f, c in zip(FACTORS, columns)}


def test_effects_are_the_least_squares_answer(spark, medium_dir):
    rows = model_jobs.clean_flights(spark, medium_dir).toPandas()
    found = quality_jobs.delay_effects_by_factor(spark, medium_dir).toPandas().set_index(["factor", "value"])
    values = factor_values(rows)
    assert found.index.is_unique and len(found) == sum(v.nunique() for v in values.values())
    for label, effect in (("DepDelay", "dep_effect"), ("ArrDelay", "arr_effect")):
        per_row = {f: found.loc[f][effect].reindex(v).to_numpy() for f, v in values.items()}
        error = rows[label] - rows[label].mean() - sum(per_row.values())
        for factor, v in values.items():
            assert per_row[factor].mean() == pytest.approx(0, abs=1e-8)
            # No value's effect can be moved to make the squared errors smaller.
            assert np.abs(error.groupby(v.to_numpy()).sum()).max() < 1e-5
            assert found.loc[factor]["flights"].to_dict() == v.value_counts().to_dict()


def test_planted_effects_are_found(spark):
    draw = random.Random(3)
    carrier, airport = {"AA": 5.0, "BB": -3.0, "C1": 0.5}, {n: float(n % 7) for n in range(10, 22)}
    rows = []
    for _ in range(2_000):
        c, day = draw.choice("AA BB BB C1".split()), dt.date(2024, 1, 1) + dt.timedelta(draw.randrange(700))
        a, b = draw.sample(sorted(airport), 2)
        rows.append((c, a, b, day.isoweekday(), day, 10 + carrier[c] + airport[a] + day.month, carrier[c] - 2 * airport[b]))
    found = delay_effects(spark.createDataFrame(rows, FLIGHT)).toPandas().set_index(["factor", "value"])
    own = found.loc["carrier"]
    assert own.dep_effect["AA"] - own.dep_effect["BB"] == pytest.approx(8)
    assert own.arr_effect["C1"] - own.arr_effect["BB"] == pytest.approx(3.5)
    assert found.loc["month"].dep_effect["12"] - found.loc["month"].dep_effect["2"] == pytest.approx(10)
    assert found.loc["destination"].arr_effect["14"] - found.loc["destination"].arr_effect["13"] == pytest.approx(12)
    assert np.abs(found.loc["weekday"].dep_effect).max() < 1e-8


def test_one_flight_and_none(spark):
    one = spark.createDataFrame([("AA", 1, 2, 1, dt.date(2024, 1, 1), 7.0, 9.0)], FLIGHT)
    assert [tuple(r)[2:] for r in delay_effects(one).collect()] == [(1, 0.0, 0.0)] * len(FACTORS)
    assert delay_effects(one.where("false")).isEmpty()
