"""Diagnostics for detector disagreement and frozen rolling baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.detectors.grouped import score_by_batch
from latewatch.detectors.rolling import DEFAULT_RULE, score_rolling
from latewatch.detectors.rule import RollingRule
from latewatch.operators.segments import overall_agg, cumulative_agg, split_large_keys
from latewatch.workspace import checkpoint, spooled


def compare_detectors(events: DataFrame, rule: RollingRule = DEFAULT_RULE) -> DataFrame:
    """Per route, count events flagged by the rolling detector, the batch one, both or neither."""
    columns = ["seq", "route", "delay_min"]
    rolling_scored = score_rolling(events.select(*columns), rule)
    scored = score_by_batch(
        rolling_scored.select(*columns, F.col("is_anomaly").alias("by_rolling"))
    )
    rolling_flag = F.col("by_rolling")
    batch_flag = F.col("is_anomaly")
    return scored.groupBy("route").agg(
        F.count("*").alias("events"),
        F.count_if(rolling_flag & batch_flag).alias("both_flagged"),
        F.count_if(rolling_flag & ~batch_flag).alias("rolling_only"),
        F.count_if(~rolling_flag & batch_flag).alias("batch_only"),
        F.count_if(~rolling_flag & ~batch_flag).alias("neither"),
    )


def frozen_runs(
    events: DataFrame, rule: RollingRule = DEFAULT_RULE, min_events: int = 5
) -> DataFrame:
    """Return runs of at least ``min_events`` consecutive anomalies on a route.

    Flagged delays never enter the baseline, so after a sustained level shift it stops updating and
    every event is flagged. A run ``is_open`` if it includes the route's latest event.
    """
    scored = score_rolling(events.select("seq", "route", "delay_min"), rule)
    with spooled(scored.drop("baseline_n", "zscore")) as scored:
        return checkpoint(_anomaly_runs(scored).filter(F.col("events") >= min_events))


def _anomaly_runs(scored: DataFrame) -> DataFrame:
    with_run_keys = split_large_keys(scored, ["route"], ["seq"]).accumulate(
        last_normal=cumulative_agg(F.max, F.when(~F.col("is_anomaly"), F.col("seq"))),
        last_of_route=overall_agg(F.max, "seq"),
    )
    runs = (
        with_run_keys.filter("is_anomaly")
        .groupBy("route", "last_normal")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("events"),
            F.avg("delay_min").alias("avg_delay"),
            F.max("baseline_mean").alias("baseline_mean"),
            (F.max("seq") == F.max("last_of_route")).alias("is_open"),
        )
    )
    return runs.drop("last_normal")
