"""How many minutes each carrier, airport, weekday and month adds to delays, all else being equal.

Both delays are modelled as a base plus one effect per factor.  Least squares needs only how
often each two values of different factors meet, and the delays summed over those flights.  One
aggregation gathers these; their number depends on the airports and airlines, not on the flights.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, DEP_LABEL

EFFECTS_SCHEMA = "factor string, value string, flights bigint, dep_effect double, arr_effect double"
FACTORS = ("carrier", "origin", "destination", "weekday", "month")

# Directions in which the flights vary less than this share are left undetermined by them.
_UNDETERMINED = 1e-11


def _meetings(clean: DataFrame) -> pd.DataFrame:
    """Flights and summed delays for every two values of different factors that occur together."""
    values = ("Carrier", "OriginAirportID", "DestAirportID", "DayOfWeek", F.month("FlightDate"))
    levels = clean.select(
        *((F.col(v) if isinstance(v, str) else v).cast("string").alias(f) for f, v in zip(FACTORS, values)),
        F.col(DEP_LABEL).alias("dep"),
        F.col(ARR_LABEL).alias("arr"),
    )
    pairs = [[F.col(f) for f in pair] for pair in combinations(FACTORS, 2)]
    sums = levels.groupingSets(pairs, *FACTORS).agg(F.count("*").alias("flights"), F.sum("dep").alias("dep"), F.sum("arr").alias("arr"))
    return sums.toPandas()


def _solve(together: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Effects whose errors add up to zero over the flights of every value.

    ``together`` counts the flights that two values share; ``sums`` has their delays above the mean.
    """
    scale = 1 / np.sqrt(together.diagonal())
    effects = np.linalg.lstsq(together * np.outer(scale, scale), sums * scale[:, None], rcond=_UNDETERMINED)[0]
    return effects * scale[:, None]


def delay_effects(clean: DataFrame) -> DataFrame:
    """The effect of every value of every factor on both delays, in minutes, with its number of flights.

    ``clean`` must hold no NULL.  Within each factor the effects have mean 0 over the flights.
    Where the flights can't separate two effects (an airport served by one
    carrier that serves no other), one of the equally good answers is returned.  No flights
    give no rows.  The driver solves for all values at once, which suits up to some thousands.
    """
    spark = clean.sparkSession
    met = _meetings(clean)
    if met.empty:
        return spark.createDataFrame([], EFFECTS_SCHEMA)
    columns = ["flights", "dep", "arr"]
    totals = {}
    for factor in FACTORS:
        other = FACTORS[0] if factor != FACTORS[0] else FACTORS[1]
        totals[factor] = met.dropna(subset=[factor, other]).groupby(factor)[columns].sum()
    table = pd.concat(totals, names=["factor", "value"])
    flights = table["flights"].to_numpy(float)

    together = np.diag(flights)
    for pair in combinations(FACTORS, 2):
        rows = met.dropna(subset=list(pair))
        a, b = (table.index.get_indexer(pd.MultiIndex.from_product([[f], rows[f]])) for f in pair)
        together[a, b] = together[b, a] = rows["flights"]

    delays = table[["dep", "arr"]].to_numpy(float)
    mean = delays[: len(totals[FACTORS[0]])].sum(axis=0) / totals[FACTORS[0]]["flights"].sum()
    effects = pd.DataFrame(_solve(together, delays - flights[:, None] * mean), table.index, ["dep", "arr"])
    weighted = effects.mul(flights, axis=0).groupby("factor").sum().div(table["flights"].groupby("factor").sum(), axis=0)
    effects -= weighted.reindex(effects.index, level="factor")
    rows = zip(*zip(*table.index), table["flights"].tolist(), effects["dep"].tolist(), effects["arr"].tolist())
    return spark.createDataFrame(list(rows), EFFECTS_SCHEMA)
