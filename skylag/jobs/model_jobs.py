"""Ready-to-run jobs around the delay models, each taking (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Jobs that
write output put it in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.config import (
    ARR_LABEL,
    AS_WRITTEN,
    CARRIER,
    CORRECTED,
    CORRECTED_FEATURES,
    DEP_LABEL,
    FLIGHT_COLUMNS,
    TRAIN_BUCKETS,
)
from skylag.functions.columns import split_bucket
from skylag.operators.cleaning import (
    clean_flights as clean_flight_rows,
    drop_duplicates,
    intersect_sources,
    reconciliation_by_origin as reconcile_by_origin,
    reconciliation_counts,
    tag_sources,
    typed_flight_rows,
)
from skylag.operators.modeling import (
    add_split,
    apply_carrier_index,
    carrier_mapping,
    feature_array,
    fit_carrier_index,
    random_split,
)
from skylag.operators.reports import delay_outlook, preview_rows
from skylag.operators.scoring import flag_against
from skylag.plans.delay_job import DelayModels, literal_job, prepare_clean, run_delay_job
from skylag.plans.refresh import (
    append_performance_history,
    current_models,
    feeds_state,
    monthly_performance,
    published_predictions,
    refresh_predictions,
    score_flights,
)
from skylag.plans.refresh_replay import extend_history, replay_refreshes
from skylag.plans.walk_forward import walk_forward
from skylag.session import lasting_path, scratch_path, shuffles_dropped
from skylag.sources.feeds import read_airports, read_flights, read_raw_feed, read_scheduled
from skylag.sources.sinks import read_csv, write_csv

KEY_COLUMNS = ("FlightDate", "Carrier", "FlightNum", "OriginAirportID")


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_raw_feed(spark, data_dir), read_flights(spark, data_dir)


def published_root(spark: SparkSession, data_dir: str) -> str:
    """The lasting folder of models and histories for the feeds in ``data_dir``.

    A feed is known by its folder and its first load time, so a different feed
    put in the same place starts anew.
    """
    first = read_raw_feed(spark, data_dir).agg(F.min(F.unix_micros("LoadedAt"))).first()[0]
    return lasting_path(spark, data_dir.rstrip("/"), str(first))


def last_models(spark: SparkSession, data_dir: str) -> DelayModels:
    """The models of the last refresh of the feeds in ``data_dir``, fitted anew only if the feeds have changed."""
    raw, curated = _feeds(spark, data_dir)
    return current_models(spark, raw, curated, f"{published_root(spark, data_dir)}/refresh")


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flight table the models learn from."""
    raw, curated = _feeds(spark, data_dir)
    return clean_flight_rows(typed_flight_rows(raw), curated)


def intersect_flight_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight rows present in both the raw feed and the curated table."""
    raw, curated = _feeds(spark, data_dir)
    return intersect_sources(typed_flight_rows(raw), curated)


def source_reconciliation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight rows in both feeds, only in the raw feed, only curated."""
    raw, curated = _feeds(spark, data_dir)
    return reconciliation_counts(typed_flight_rows(raw), curated)


def reconciliation_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport, distinct flight rows in both feeds, only raw and only curated."""
    raw, curated = _feeds(spark, data_dir)
    return reconcile_by_origin(typed_flight_rows(raw), curated)


def cleaning_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each cleaning step.

    The reconciled, clean, training and test counts all come from the one
    aggregation that tags each distinct flight row with the feeds holding it.
    """
    raw, curated = _feeds(spark, data_dir)
    cols = list(FLIGHT_COLUMNS)
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in raw.columns])).alias("raw_without_nulls"),
    ).first()
    raw_distinct = drop_duplicates(raw).count()
    curated_rows = curated.count()
    tagged = tag_sources(typed_flight_rows(raw), curated)
    both = F.col("in_raw") & F.col("in_curated")
    clean = both & reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    train = clean & (split_bucket(*cols) < TRAIN_BUCKETS)
    counts = tagged.agg(
        F.count_if(both).alias("both_sources"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(train).alias("train_rows"),
    )
    return counts.select(
        F.lit(raw_counts["raw_rows"]).cast("bigint").alias("raw_rows"),
        F.lit(curated_rows).cast("bigint").alias("curated_rows"),
        F.lit(raw_distinct).cast("bigint").alias("raw_distinct"),
        F.lit(raw_counts["raw_without_nulls"]).cast("bigint").alias("raw_without_nulls"),
        F.col("both_sources").cast("bigint"),
        F.col("clean_rows").cast("bigint"),
        F.col("train_rows").cast("bigint"),
        (F.col("clean_rows") - F.col("train_rows")).cast("bigint").alias("test_rows"),
    )


def hash_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight with its hash bucket and its part of the 80/20 split."""
    raw, curated = _feeds(spark, data_dir)
    return add_split(clean_flight_rows(typed_flight_rows(raw), curated)).select(*KEY_COLUMNS, "bucket", "split")


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight with its part of an unseeded random 80/20 split."""
    raw, curated = _feeds(spark, data_dir)
    return random_split(clean_flight_rows(typed_flight_rows(raw), curated)).select(*KEY_COLUMNS, "split")


def carrier_index_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier dictionary: index by descending count, ties by code, with counts."""
    raw, curated = _feeds(spark, data_dir)
    clean = prepare_clean(raw, curated)
    model = fit_carrier_index(clean)
    # One row per known carrier: the dictionary itself, small by construction.
    mapping = spark.createDataFrame(carrier_mapping(model), "Carrier string, carrier_index double")
    counts = clean.groupBy(CARRIER).agg(F.count(F.lit(1)).alias("rows"))
    return mapping.join(counts, CARRIER).select(CARRIER, "carrier_index", "rows")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean flight's numeric feature vector in the corrected models' order."""
    raw, curated = _feeds(spark, data_dir)
    clean = prepare_clean(raw, curated)
    indexed = apply_carrier_index(fit_carrier_index(clean), clean)
    return indexed.select(*KEY_COLUMNS, DEP_LABEL, ARR_LABEL, feature_array(CORRECTED_FEATURES).alias("features"))


def _coefficients(spark: SparkSession, data_dir: str, settings) -> DataFrame:
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, settings)
    return spark.createDataFrame(run.models.coefficients(), "label string, term string, coefficient double")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the corrected departure and arrival models."""
    return _coefficients(spark, data_dir, CORRECTED)


def as_written_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of both models with both labels among the features."""
    return _coefficients(spark, data_dir, AS_WRITTEN)


def predict_test_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted departure and arrival delay of every held-out flight."""
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, CORRECTED)
    return run.scored_test.select(*KEY_COLUMNS, DEP_LABEL, ARR_LABEL, "pred_dep", "pred_arr")


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of both corrected models beside the RMSE of predicting the test mean."""
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, CORRECTED)
    s = run.scored_test
    row = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col(DEP_LABEL) - F.col("pred_dep")) ** 2)).alias("rd"),
        F.sqrt(F.var_pop(DEP_LABEL)).alias("bd"),
        F.sqrt(F.avg((F.col(ARR_LABEL) - F.col("pred_arr")) ** 2)).alias("ra"),
        F.sqrt(F.var_pop(ARR_LABEL)).alias("ba"),
    )
    return row.select(
        F.explode(
            F.array(
                F.struct(F.lit(DEP_LABEL).alias("label"), F.col("n").alias("test_rows"),
                         F.col("rd").alias("rmse"), F.col("bd").alias("baseline_rmse")),
                F.struct(F.lit(ARR_LABEL).alias("label"), F.col("n").alias("test_rows"),
                         F.col("ra").alias("rmse"), F.col("ba").alias("baseline_rmse")),
            )
        ).alias("r")
    ).select("r.*")


def delay_job_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected job: publish flagged predictions of held-out flights, read back."""
    raw, curated = _feeds(spark, data_dir)
    out_root = scratch_path(spark, "delay-job")
    refresh_predictions(spark, raw, curated, out_root, CORRECTED)
    return published_predictions(spark, out_root)


def delay_job_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled job as written, its joined rows written to one headed, gzip-compressed CSV file."""
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, AS_WRITTEN)
    out = scratch_path(spark, "delay-job-as-written")
    # A joined row repeats most of the row before it, so the file is a small part of its text.
    with shuffles_dropped(spark):
        write_csv(run.predictions, out, single_file=True, compression="gzip")
    # All cores join the stored test rows again sooner than one task reads the compressed file.
    return run.predictions


def delay_job_literal_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job as shipped: unseeded random split, labels among the features, join on ArrDelay."""
    raw, curated = _feeds(spark, data_dir)
    return literal_job(raw, curated)


def script_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures the interactive script prints, as one row."""
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, AS_WRITTEN)
    train_rows = run.train().count()
    scored = run.scored_test
    per_key = scored.groupBy(ARR_LABEL).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(DEP_LABEL).alias("sd")
    )
    pairs = per_key.agg(
        (F.sum(F.col("n") * (F.col("sd") + F.col("n") * F.col(ARR_LABEL)))
         / F.sum(F.col("n") * F.col("n"))).alias("mean_total")
    )
    errors = scored.agg(
        F.sqrt(F.avg((F.col(DEP_LABEL) - F.col("pred_dep")) ** 2)).alias("rmse_dep"),
        F.sqrt(F.avg((F.col(ARR_LABEL) - F.col("pred_arr")) ** 2)).alias("rmse_arr"),
    ).first()
    mean_total = pairs.first()["mean_total"]
    return spark.createDataFrame(
        [(train_rows, errors["rmse_dep"], errors["rmse_arr"], mean_total)],
        "train_rows bigint, rmse_dep double, rmse_arr double, mean_total double",
    )


def as_written_join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ArrDelay value: test rows n, joined rows n², and the sum of joined totals.

    As written, each model reproduces its own label, so a joined row's total is
    the left row's departure delay plus the shared arrival delay; the n² rows of
    a value sum to ``n × (Σ DepDelay + n × ArrDelay)``, computed without the join.
    """
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, AS_WRITTEN)
    per_key = run.scored_test.groupBy(ARR_LABEL).agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(DEP_LABEL).alias("sum_dep")
    )
    n = F.col("test_rows")
    return per_key.select(
        ARR_LABEL,
        n.alias("test_rows"),
        (n * n).alias("joined_rows"),
        (n.cast("double") * (F.col("sum_dep") + n.cast("double") * F.col(ARR_LABEL))).alias("total_sum"),
    )


def preview_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty clean flights ordered by all nine columns."""
    raw, curated = _feeds(spark, data_dir)
    clean = clean_flight_rows(typed_flight_rows(raw), curated)
    return preview_rows(clean, 20, list(FLIGHT_COLUMNS))


def flag_actual_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's total actual delay flagged above and below the table mean."""
    raw, curated = _feeds(spark, data_dir)
    clean = prepare_clean(raw, curated)
    totals = clean.select(*KEY_COLUMNS, (F.col(DEP_LABEL) + F.col(ARR_LABEL)).alias("total"))
    mean_total = totals.agg(F.avg("total")).first()[0]
    above = flag_against(totals, "total", mean_total, "above", "flag_above")
    return flag_against(above, "total", mean_total, "below", "flag_below")


def predicted_late_share_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each carrier's held-out flights flagged late, beside the actual share."""
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, CORRECTED)
    rows = run.predictions.withColumn("actual_total", F.col(DEP_LABEL) + F.col(ARR_LABEL))
    mean_actual = rows.agg(F.avg("actual_total")).first()[0]
    rows = flag_against(rows, "actual_total", mean_actual, "above", "actual_late")
    return rows.groupBy(CARRIER).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("delay_flag") == 1).alias("flagged"),
        (F.count_if(F.col("delay_flag") == 1) / F.count(F.lit(1))).alias("flagged_share"),
        (F.count_if(F.col("actual_late") == 1) / F.count(F.lit(1))).alias("actual_late_share"),
    )


def prediction_error_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and mean signed error of both corrected models per carrier."""
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, CORRECTED)
    dep_err = F.col(DEP_LABEL) - F.col("pred_dep")
    arr_err = F.col(ARR_LABEL) - F.col("pred_arr")
    return run.scored_test.groupBy(CARRIER).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(dep_err * dep_err)).alias("rmse_dep"),
        F.sqrt(F.avg(arr_err * arr_err)).alias("rmse_arr"),
        F.avg(dep_err).alias("bias_dep"),
        F.avg(arr_err).alias("bias_arr"),
    )


def route_prediction_bias(spark: SparkSession, data_dir: str, min_rows: int = 20) -> DataFrame:
    """Routes the corrected models misjudge: mean signed test error per route.

    Only routes with at least ``min_rows`` test flights are reported; a positive
    bias means the route's flights were later than predicted.
    """
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, CORRECTED)
    dep_err = F.col(DEP_LABEL) - F.col("pred_dep")
    arr_err = F.col(ARR_LABEL) - F.col("pred_arr")
    per_route = run.scored_test.groupBy("OriginAirportID", "DestAirportID").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(dep_err).alias("bias_dep"),
        F.avg(arr_err).alias("bias_arr"),
        F.sqrt(F.avg(arr_err * arr_err)).alias("rmse_arr"),
    )
    return per_route.where(F.col("test_rows") >= min_rows)


def model_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows and both RMSEs per flight month, appended to a history table."""
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, CORRECTED)
    report = monthly_performance(run.scored_test)
    append_performance_history(report, f"{published_root(spark, data_dir)}/performance-history")
    return report


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month test errors of models trained on all earlier clean flights."""
    raw, curated = _feeds(spark, data_dir)
    return walk_forward(prepare_clean(raw, curated))


def daily_refresh_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily refresh on the feeds as they stand; returns its run metrics."""
    raw, curated = _feeds(spark, data_dir)
    out_root = f"{published_root(spark, data_dir)}/refresh"
    result = refresh_predictions(spark, raw, curated, out_root, feeds=feeds_state(raw, curated))
    return result.metrics


def refresh_history_report(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Row counts and test errors of every daily refresh so far, kept in the folder ``history`` (default: the feed's lasting one)."""
    raw, curated = _feeds(spark, data_dir)
    return extend_history(replay_refreshes(raw, curated), history or f"{published_root(spark, data_dir)}/refresh-history")


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected predictions written as one headed CSV file, then read back with inferred types."""
    raw, curated = _feeds(spark, data_dir)
    run = run_delay_job(raw, curated, CORRECTED)
    out = scratch_path(spark, "predictions-csv")
    # Predictions are a few sums over stored test rows, so the writer task makes them itself.
    write_csv(run.predictions, out, single_file=True, shuffle=False)
    back = read_csv(spark, out)
    expected = run.predictions.schema
    if [f.dataType for f in back.schema.fields] != [f.dataType for f in expected.fields]:
        # Inference can misread a column (digit-only carrier codes as numbers);
        # the declared schema then reads the same file without loss.
        back = read_csv(spark, out, expected)
    return back


def score_scheduled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score upcoming flights with the models saved by the last refresh."""
    return score_flights(last_models(spark, data_dir), read_scheduled(spark, data_dir))


def schedule_delay_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected delays per airport and day of the coming schedule, from the models of the last refresh."""
    return delay_outlook(score_scheduled_flights(spark, data_dir), read_airports(spark, data_dir))
