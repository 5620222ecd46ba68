"""Estimate each route's baseline delay by iterative sigma clipping."""

import math
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.detectors.rule import THRESHOLD
from latewatch.operators.bins import Bins, bin_moments, fit_to_bins
from latewatch.operators.lookup import Lookup
from latewatch.schemas import DOUBLE, INT, LONG, STRING, make_schema
from latewatch.workspace import checkpoint

_CLIP_STATE_SCHEMA = make_schema(
    route=STRING,
    events=LONG,
    kept=LONG,
    rounds=INT,
    baseline_mean=DOUBLE,
    baseline_std=DOUBLE,
    max_normal=DOUBLE,
    ceiling=DOUBLE,
)

# Prevents rounding error from clipping a delay that lies exactly on the limit.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-12


def clipped_baselines(
    events: DataFrame, threshold: float = THRESHOLD, min_samples: int = 30
) -> DataFrame:
    """Per route, iteratively drop delays over ``threshold`` standard deviations above the mean.

    The statistics are recomputed from the remaining delays in each round. Clipping stops when it
    would remove nothing or fewer than ``min_samples`` delays remain. The result has the number of
    rounds that removed delays and summary statistics of the remaining delays.

    Events are aggregated into a bounded set of narrow bins per route, and clipping runs on the bins.
    This is exact as long as each limit falls between bins, which it nearly always does for delays
    in tenths of a minute. If a limit falls inside a bin, the route is rebinned from the events at or
    below that limit and clipping continues.
    """
    clip = partial(_clip_bins, threshold=threshold, min_samples=min_samples)
    delays = events.select("route", "delay_min")
    remaining = delays.withColumns({"events": F.lit(0).cast(LONG), "rounds": F.lit(0)})
    finished = []
    while True:
        bins = bin_moments(remaining, ["route", "events", "rounds"], "delay_min")
        clip_state = checkpoint(fit_to_bins(bins, "route", clip, _CLIP_STATE_SCHEMA))
        finished.append(clip_state.filter(F.col("ceiling").isNull()).drop("ceiling"))
        pending_routes = clip_state.select(
            "route", "events", "rounds", "ceiling"
        ).dropna()
        if pending_routes.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        remaining = Lookup(pending_routes, "route").join(delays, "inner")
        remaining = remaining.filter(F.col("delay_min") <= F.col("ceiling"))


def _clip_bins(bins: Bins, threshold: float, min_samples: int) -> tuple:
    """Sigma-clip one route. If a limit falls inside a bin, stop and return it as ``ceiling``."""
    route, event_count, rounds = (
        bins[name][0] for name in ("route", "events", "rounds")
    )
    n, mean, variance, low, high = (
        bins[name] for name in ("n", "mean", "variance", "low", "high")
    )
    stop, ceiling = len(n), None
    while ceiling is None:
        kept_count = int(n[:stop].sum())
        if low[0] == high[stop - 1]:
            baseline_mean, baseline_std = low[0], 0.0
            break
        baseline_mean = n[:stop] @ mean[:stop] / kept_count
        baseline_std = math.sqrt(
            n[:stop]
            @ (variance[:stop] + (mean[:stop] - baseline_mean) ** 2)
            / kept_count
        )
        limit = max(
            baseline_mean + threshold * baseline_std * _LIMIT_TOLERANCE_FACTOR, low[0]
        )
        if kept_count < min_samples or not high[stop - 1] > limit:
            break
        rounds += 1
        stop = np.searchsorted(high, limit, side="right")
        if low[stop] <= limit:
            ceiling = limit
    return (
        route,
        event_count or n.sum(),
        kept_count,
        rounds,
        baseline_mean,
        baseline_std,
        high[stop - 1],
        ceiling,
    )
