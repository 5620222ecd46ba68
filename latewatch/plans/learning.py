"""Queries that fit and apply models. Predictive models are evaluated on a time-based holdout."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.models.expected_delay import ExpectedDelayModel
from latewatch.models.forecast import forecast_errors, forecast_week
from latewatch.models.incidents import IncidentClassifier
from latewatch.models.mixture import fit_delay_regimes
from latewatch.models.odds import odds_ratios
from latewatch.models.station_profiles import anomaly_profiles, cluster_profiles
from latewatch.operators.context import Context
from latewatch.reports.accuracy import compute_precision_recall
from latewatch.sources.events import read_valid_events
from latewatch.sources.tables import read_table
from latewatch.workspace import checkpoint

logger = logging.getLogger(__name__)

# By default the models are tested on March 2024, and the forecast on its last week.
TRAINING_CUT_OFF = date(2024, 3, 1)
FORECAST_WEEK = date(2024, 3, 25)


def anomaly_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate anomaly odds ratios for rush hour, rain, snow and event days."""
    return odds_ratios(read_table(spark, data_dir, "stored_events"))


def incident_classifier(
    spark: SparkSession, data_dir: str, *, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train an incident classifier on events before ``cut_off`` and classify the rest."""
    train_df, test_df = _split_train_test_by_time(spark, data_dir, cut_off)
    classified = IncidentClassifier(train_df).classify(test_df)
    classified = classified.select("seq", "injected", "probability", "predicted")
    metrics = compute_precision_recall(
        classified.withColumnRenamed("predicted", "is_anomaly")
    ).first()
    logger.info(
        "From %s: precision %.3f, recall %.3f",
        cut_off,
        metrics.precision,
        metrics.recall,
    )
    return classified


def expected_delay_model(
    spark: SparkSession, data_dir: str, *, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Predict expected and excess delay for events on or after ``cut_off``.

    The model is trained on the non-injected events before ``cut_off``.
    """
    train_df, test_df = _split_train_test_by_time(spark, data_dir, cut_off)
    is_normal = ~F.col("injected")
    predictions = ExpectedDelayModel(train_df.filter(is_normal)).predict(test_df)
    mae = predictions.filter(is_normal).agg(F.avg(F.abs("excess_delay"))).first()[0]
    logger.info(
        "From %s: mean absolute error of %s minutes on ordinary events", cut_off, mae
    )
    return predictions.select("seq", "delay_min", "expected_delay", "excess_delay")


def route_delay_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised mixture model of normal and disrupted delay regimes for each route."""
    return fit_delay_regimes(read_valid_events(spark, data_dir))


def station_profile_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster stations by the time-of-day distribution of their anomalies."""
    stored_events = read_table(spark, data_dir, "stored_events")
    profiles = anomaly_profiles(stored_events, read_table(spark, data_dir, "stations"))
    return cluster_profiles(profiles, clusters)


def route_anomaly_forecast(
    spark: SparkSession, data_dir: str, *, first_day: date = FORECAST_WEEK
) -> DataFrame:
    """Return forecast and actual daily anomaly counts per route for the week from ``first_day``."""
    tables = ("stored_events", "route_stops", "calendar_days")
    forecasts = forecast_week(
        *(read_table(spark, data_dir, name) for name in tables), first_day
    )
    forecasts = checkpoint(forecasts)
    errors = forecast_errors(forecasts).first()
    logger.info(
        "Squared error of the forecast: %s; of repeating last week: %s", *errors
    )
    return forecasts


def _split_train_test_by_time(
    spark: SparkSession, data_dir: str, cut_off: date
) -> tuple[DataFrame, DataFrame]:
    """Enrich valid events and split them into train (before ``cut_off``) and test sets."""
    events = Context.load(spark, data_dir).add_to(read_valid_events(spark, data_dir))
    is_train = F.col("ts") < F.lit(cut_off).cast("timestamp_ntz")
    return events.filter(is_train), events.filter(~is_train)
