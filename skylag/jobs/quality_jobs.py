"""Ready-to-run jobs that judge the delay models, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.config import FLIGHT_KEY
from skylag.operators.cleaning import clean_flights, typed_flight_rows
from skylag.operators.modeling import EmptyInputError
from skylag.operators.scoring import flag_against_mean
from skylag.plans import model_quality
from skylag.plans.delay_effects import delay_effects
from skylag.plans.delay_job import prepare_clean, run_delay_job
from skylag.plans.late_classifier import LateClassifier, fit_late_classifier, judge_flags, with_late
from skylag.session import scratch_path
from skylag.sources.feeds import read_flights, read_raw_feed


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flights as a plan, for reports that read them once."""
    return clean_flights(typed_flight_rows(read_raw_feed(spark, data_dir)), read_flights(spark, data_dir))


def late_flight_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out flight's chance of being late, by a saved and reloaded logistic regression."""
    clean = with_late(prepare_clean(read_raw_feed(spark, data_dir), read_flights(spark, data_dir)))
    test = clean.where(F.col("split") == "test")
    if test.isEmpty():
        raise EmptyInputError("the test set has no rows")
    path = scratch_path(spark, "late-classifier")
    fit_late_classifier(clean, clean.where(F.col("split") == "train")).save(path)
    scored = LateClassifier.load(path).score(test)
    return flag_against_mean(scored, "late_probability", "above", "predicted_late").select(
        *FLIGHT_KEY, "late", "late_probability", "predicted_late"
    )


def evaluate_late_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the delay job's late flag is right on held-out flights."""
    run = run_delay_job(read_raw_feed(spark, data_dir), read_flights(spark, data_dir))
    mean_total = run.clean.agg(F.avg(F.col("DepDelay") + F.col("ArrDelay"))).first()[0]
    return judge_flags(run.predictions, mean_total)


def feature_ablation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of both delay models refitted without each feature in turn."""
    return model_quality.feature_ablation(_clean(spark, data_dir))


def carrier_own_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of each carrier's own delay models beside the shared ones; the own models are saved."""
    report, models = model_quality.carrier_own_models(_clean(spark, data_dir))
    models.coalesce(1).write.parquet(scratch_path(spark, "carrier-models"))
    return report


def model_staleness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the models trained before each month on that month and on every later one."""
    return model_quality.model_staleness(_clean(spark, data_dir))


def delay_effects_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of delay that each carrier, airport, weekday and month adds, all else being equal."""
    return delay_effects(_clean(spark, data_dir))
