"""Queries that score historical delay events, tune the detectors and run detector diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from latewatch.detectors.clipped import clipped_baselines
from latewatch.detectors.diagnostics import compare_detectors, frozen_runs
from latewatch.detectors.grouped import GROUP_THRESHOLD, score_by_group, score_robustly
from latewatch.detectors.rolling import score_rolling, stored_zscore
from latewatch.detectors.rule import THRESHOLD, RollingRule
from latewatch.detectors.tuning import Backtest
from latewatch.plans import shared_sql as sql
from latewatch.sources.events import read_valid_events


def rolling_zscore(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each delay against its route's last 500 non-anomalous delays, in arrival order."""
    events = read_valid_events(spark, data_dir).select("seq", "route", "delay_min")
    scored = score_rolling(events, RollingRule(threshold))
    return scored.select(*events.columns, "baseline_n", stored_zscore(), "is_anomaly")


ROLLING_ZSCORE_SQL = f"""
SELECT seq, route, delay_min, baseline_n, round(zscore, 6) AS zscore, is_anomaly
FROM {sql.rolling_scores_sql(sql.VALID_EVENTS)}
"""


def stop_rolling_zscore(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute rolling z-scores with a per-stop baseline to account for consistently slow stops."""
    events = read_valid_events(spark, data_dir).select(
        "seq", "route", "station", "delay_min"
    )
    scored = score_rolling(events, RollingRule(threshold), keys=["route", "station"])
    return scored.select(*events.columns, stored_zscore(), "is_anomaly")


STOP_ROLLING_ZSCORE_SQL = f"""
SELECT seq, route, station, delay_min, round(zscore, 6) AS zscore, is_anomaly
FROM {sql.rolling_scores_sql(sql.VALID_EVENTS, keys="route, station")}
"""


def group_zscore(
    spark: SparkSession, data_dir: str, *, threshold: float = GROUP_THRESHOLD
) -> DataFrame:
    """Score each delay against its route's overall mean and standard deviation."""
    scored = score_by_group(read_valid_events(spark, data_dir), threshold=threshold)
    return scored.select("seq", "route", "delay_min", stored_zscore(), "is_anomaly")


GROUP_ZSCORE_SQL = f"""
SELECT seq, route, delay_min, round(zscore, 6) AS zscore, is_anomaly
FROM {sql.group_scores_sql(sql.VALID_EVENTS, "route")}
"""


def robust_zscore(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each delay against its route's median and median absolute deviation (MAD)."""
    scored = score_robustly(read_valid_events(spark, data_dir), threshold)
    return scored.select(
        "seq",
        "route",
        "delay_min",
        "route_median",
        "route_mad",
        stored_zscore(),
        "is_anomaly",
    )


ROBUST_ZSCORE_SQL = f"""
WITH centred AS (
    SELECT *, median(delay_min) OVER (PARTITION BY route) AS route_median FROM {sql.VALID_EVENTS}
), scored AS (
    SELECT *, median(abs(delay_min - route_median)) OVER (PARTITION BY route) AS route_mad,
        CASE WHEN route_mad > 0 THEN (delay_min - route_median) / (1.4826 * route_mad) ELSE 0 END
            AS score
    FROM centred
)
SELECT seq, route, delay_min, route_median, route_mad, round(score, 6) AS zscore,
    score > 3 AS is_anomaly
FROM scored
"""


def clipped_route_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's baseline delay by iterative sigma clipping until no outliers remain."""
    return clipped_baselines(read_valid_events(spark, data_dir))


CLIPPED_ROUTE_BASELINES_SQL = f"""
WITH RECURSIVE delays AS MATERIALIZED (
    SELECT route, delay_min FROM {sql.VALID_EVENTS}
), limits AS (
    SELECT DISTINCT route, 0 AS rounds, 'inf'::DOUBLE AS highest FROM delays
    UNION ALL
    SELECT route, rounds + 1, avg(delay_min) + 3 * stddev_pop(delay_min) + 1e-10 AS next_highest
    FROM limits JOIN delays USING (route)
    WHERE delay_min <= highest
    GROUP BY route, rounds
    HAVING count(*) >= 30 AND max(delay_min) > next_highest
), judged AS (
    SELECT route, rounds, CASE WHEN delay_min <= highest THEN delay_min END AS normal
    FROM delays
    JOIN (SELECT route, max(rounds) AS rounds, min(highest) AS highest FROM limits GROUP BY route)
        USING (route)
)
SELECT route, count(*) AS events, count(normal) AS kept, rounds, avg(normal) AS baseline_mean,
    stddev_pop(normal) AS baseline_std, max(normal) AS max_normal
FROM judged GROUP BY route, rounds
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling detector's precision and recall at thresholds 2.0, 2.5 and 3.0."""
    rules = [RollingRule(threshold) for threshold in (2.0, 2.5, 3.0)]
    accuracy = Backtest(read_valid_events(spark, data_dir)).accuracy(rules)
    return accuracy.drop("window_size", "min_samples")


THRESHOLD_SWEEP_SQL = f"""
SELECT threshold, {sql.CONFUSION_COUNTS}, {sql.PRECISION_RECALL}
FROM {sql.rolling_scores_sql(sql.VALID_EVENTS, rules="(2.0, 500, 30), (2.5, 500, 30), (3.0, 500, 30)")}
GROUP BY threshold
"""

_SIZES = [
    (window, min_samples) for window in (50, 500, 2000) for min_samples in (10, 30)
]


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling detector's precision and recall by window size and ``min_samples``."""
    rules = [RollingRule(THRESHOLD, *sizes) for sizes in _SIZES]
    return (
        Backtest(read_valid_events(spark, data_dir)).accuracy(rules).drop("threshold")
    )


WINDOW_SIZE_SWEEP_SQL = f"""
SELECT window_size, min_samples, {sql.CONFUSION_COUNTS}, {sql.PRECISION_RECALL}
FROM {sql.rolling_scores_sql(sql.VALID_EVENTS, rules=", ".join(str((3.0, *s)) for s in _SIZES))}
GROUP BY window_size, min_samples
"""


def threshold_search(
    spark: SparkSession, data_dir: str, *, precision: float = 0.9
) -> DataFrame:
    """Search [2, 6] for the lowest threshold that reaches ``precision``, in six bisection steps."""
    return Backtest(read_valid_events(spark, data_dir)).search_threshold(precision)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agreements and disagreements between the rolling and per-batch detectors by route."""
    return compare_detectors(read_valid_events(spark, data_dir))


DETECTOR_AGREEMENT_SQL = f"""
SELECT rolling.route, count(*) AS events,
    count(*) FILTER (rolling.is_anomaly AND batch.is_anomaly) AS both_flagged,
    count(*) FILTER (rolling.is_anomaly AND NOT batch.is_anomaly) AS rolling_only,
    count(*) FILTER (NOT rolling.is_anomaly AND batch.is_anomaly) AS batch_only,
    count(*) FILTER (NOT rolling.is_anomaly AND NOT batch.is_anomaly) AS neither
FROM {sql.rolling_scores_sql(sql.VALID_EVENTS)} AS rolling
JOIN {sql.group_scores_sql(sql.VALID_EVENTS, "route, floor(seq / 5000)")} AS batch USING (seq)
GROUP BY rolling.route
"""


def frozen_baseline_runs(
    spark: SparkSession, data_dir: str, *, min_events: int = 5
) -> DataFrame:
    """Find level shifts where all of a route's events are flagged, freezing its baseline."""
    return frozen_runs(read_valid_events(spark, data_dir), min_events=min_events)


FROZEN_BASELINE_RUNS_SQL = f"""
SELECT route, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS events,
    avg(delay_min) AS avg_delay, max(baseline_mean) AS baseline_mean,
    max(seq) = max(final_seq) AS is_open
FROM (
    SELECT *, count(*) FILTER (NOT is_anomaly) OVER (PARTITION BY route ORDER BY seq) AS run,
        max(seq) OVER (PARTITION BY route) AS final_seq
    FROM {sql.rolling_scores_sql(sql.VALID_EVENTS)}
)
WHERE is_anomaly
GROUP BY route, run
HAVING count(*) >= 5
"""
