"""Walk-forward evaluation: how the refreshed models would have done month by month.

For each calendar month M after the first, the models are trained on every
clean flight dated before M and tested on the flights dated in M; the carrier
dictionary is learned from the training rows only, and test flights of a
carrier absent from them are left out.

Refitting once per month would read the growing history again and again.
Least squares needs only sums of products, so one distributed aggregation
gathers those sums per (month, carrier).  The per-carrier grouping lets the
carrier index, which changes from month to month, be substituted afterwards.
Prefix sums over months then give every month's normal equations; these small
systems (seven unknowns) are solved on the driver.  A second pass scores every
test flight with its month's coefficients and sums the squared errors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.config import ARR_LABEL, CARRIER, DEP_LABEL, NUMERIC_FEATURES
from skylag.functions.columns import month_start


def _stat_columns(features: Sequence[str], labels: Sequence[str]):
    """Aggregates of one (month, carrier) group: counts and sums of products."""
    values = list(features) + list(labels)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(values):
        aggs.append(F.sum(F.col(a).cast("double")).alias(f"s_{i}"))
    for i, a in enumerate(values):
        for j in range(i, len(values)):
            b = values[j]
            aggs.append(F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"p_{i}_{j}"))
    return aggs


def _solve(n: float, s: np.ndarray, p: np.ndarray, k: int) -> np.ndarray:
    """Intercept and coefficients for each label from raw sums.

    ``s`` holds the sums of the k features then the labels, ``p`` the sums of
    their pairwise products.  The system is centred before solving.
    """
    mean = s / n
    cov = p / n - np.outer(mean, mean)
    xx = cov[:k, :k]
    out = []
    for lab in range(k, len(s)):
        xy = cov[:k, lab]
        beta, *_ = np.linalg.lstsq(xx, xy, rcond=None)
        intercept = mean[lab] - beta @ mean[:k]
        out.append(np.concatenate([[intercept], beta]))
    return np.array(out)


def walk_forward(
    clean: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    labels: Sequence[str] = (DEP_LABEL, ARR_LABEL),
    date_col: str = "FlightDate",
    carrier: str = CARRIER,
) -> DataFrame:
    """One row per month after the first: train_rows, test_rows, rmse per label.

    The models use ``features`` plus the carrier index as the last feature.
    """
    spark = clean.sparkSession
    features = list(features)
    labels = list(labels)
    values = features + labels
    nv = len(values)
    rows = clean.withColumn("month_start", month_start(date_col))
    # Clean carriers are two-character codes, so the calendar bounds these groups, not the number of flights.
    stats = rows.groupBy("month_start", carrier).agg(*_stat_columns(features, labels)).collect()

    months = sorted({r["month_start"] for r in stats})
    carriers = sorted({r[carrier] for r in stats})
    cpos = {c: i for i, c in enumerate(carriers)}
    mpos = {m: i for i, m in enumerate(months)}
    nm, nc = len(months), len(carriers)
    cnt = np.zeros((nm, nc))
    sums = np.zeros((nm, nc, nv))
    prods = np.zeros((nm, nc, nv, nv))
    for r in stats:
        mi, ci = mpos[r["month_start"]], cpos[r[carrier]]
        cnt[mi, ci] = r["n"]
        for i in range(nv):
            sums[mi, ci, i] = r[f"s_{i}"]
            for j in range(i, nv):
                prods[mi, ci, i, j] = prods[mi, ci, j, i] = r[f"p_{i}_{j}"]

    k = len(features) + 1
    plans = []
    index_rows = []
    for m in range(1, nm):
        c_n = cnt[:m].sum(axis=0)
        c_s = sums[:m].sum(axis=0)
        c_p = prods[:m].sum(axis=0)
        seen = [c for c in range(nc) if c_n[c] > 0]
        order = sorted(seen, key=lambda c: (-c_n[c], carriers[c]))
        idx = np.zeros(nc)
        for rank, c in enumerate(order):
            idx[c] = rank
            index_rows.append((months[m], carriers[c], float(rank)))
        n = c_n.sum()
        # Sums over all training rows with the carrier index as feature k-1;
        # the labels follow the features.
        s = np.zeros(k + len(labels))
        p = np.zeros((k + len(labels), k + len(labels)))
        feat = list(range(len(features)))
        lab = list(range(len(features), nv))
        place = feat + [None] + lab  # position of each value in the full system
        tot_s = c_s.sum(axis=0)
        tot_p = c_p.sum(axis=0)
        for a, va in enumerate(place):
            if va is None:
                s[a] = (idx * c_n).sum()
            else:
                s[a] = tot_s[va]
            for b, vb in enumerate(place):
                if va is None and vb is None:
                    p[a, b] = (idx * idx * c_n).sum()
                elif va is None:
                    p[a, b] = (idx * c_s[:, vb]).sum()
                elif vb is None:
                    p[a, b] = (idx * c_s[:, va]).sum()
                else:
                    p[a, b] = tot_p[va, vb]
        coefs = _solve(n, s, p, k)
        plans.append((months[m], int(n), [list(map(float, c)) for c in coefs]))

    if not plans:
        return spark.createDataFrame(
            [], "month_start date, train_rows bigint, test_rows bigint, rmse_dep double, rmse_arr double"
        )
    # Both tables hold one row per month, or per month and carrier.
    coef_df = spark.createDataFrame(
        plans, "month_start date, train_rows bigint, coefs array<array<double>>"
    )
    index_df = spark.createDataFrame(index_rows, f"month_start date, {carrier} string, _cidx double")
    test = rows.join(F.broadcast(index_df), ["month_start", carrier]).join(
        F.broadcast(coef_df.select("month_start", "coefs")), "month_start"
    )
    names = ["rmse_dep", "rmse_arr"]
    errs = []
    for li, label in enumerate(labels):
        beta = F.col("coefs")[li]
        pred = beta[0]
        for fi, f in enumerate(features):
            pred = pred + beta[fi + 1] * F.col(f).cast("double")
        pred = pred + beta[k] * F.col("_cidx")
        errs.append((F.col(label) - pred).alias(f"_err{li}"))
    scored = test.select("month_start", *errs)
    per_month = scored.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("test_rows"),
        *[F.sqrt(F.avg(F.col(f"_err{li}") ** 2)).alias(names[li]) for li in range(len(labels))],
    )
    return (
        coef_df.select("month_start", "train_rows")
        .join(per_month, "month_start", "left")
        .select(
            "month_start",
            "train_rows",
            F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
            *names,
        )
    )
