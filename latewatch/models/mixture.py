"""Unsupervised Gaussian mixture model of each route's normal and disrupted delay regimes."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.operators.bins import Bins, bin_moments, fit_to_bins
from latewatch.operators.lookup import Lookup
from latewatch.schemas import DOUBLE, LONG, STRING, make_schema

# In minutes. Without a lower bound, a component could collapse onto one frequent delay value.
MIN_STDDEV = 0.1

# Fitting stops when an iteration improves the mean log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-7

# Prevents a negligible component from getting a mixture weight of exactly 0.
_MIN_COMPONENT_WEIGHT = 1e-15

_MIXTURE_SCHEMA = make_schema(
    route=STRING,
    events=LONG,
    normal_mean=DOUBLE,
    normal_std=DOUBLE,
    disrupted_mean=DOUBLE,
    disrupted_std=DOUBLE,
    disrupted_share=DOUBLE,
)


def fit_delay_regimes(events_df: DataFrame, min_events: int = 100) -> DataFrame:
    """Fit a two-component Gaussian mixture per route with enough events and non-constant delays.

    Expectation-maximisation is initialised by splitting the delays at the route mean. It runs on
    a bounded set of narrow bins, so iterations do not rescan the events. The reported
    ``log_likelihood`` is then computed on the raw events.
    """
    delays_df = events_df.select("route", "delay_min")
    has_variance = F.min("delay_min") < F.max("delay_min")
    eligible_mean = F.when(
        has_variance & (F.count("*") >= min_events), F.avg("delay_min")
    ).alias("centre")
    route_means = Lookup(
        delays_df.groupBy("route").agg(eligible_mean).dropna(), "route"
    )
    bins = bin_moments(
        route_means.join(delays_df, "inner"), ["route"], "delay_min", F.col("centre")
    )
    route_params = Lookup(
        fit_to_bins(bins, "route", _fit_bins, _MIXTURE_SCHEMA), "route"
    )

    weight = F.col("disrupted_share")
    normal = _log_density("normal", 1 - weight)
    disrupted = _log_density("disrupted", weight)
    log_density = F.greatest(normal, disrupted) + F.log1p(
        F.exp(-F.abs(normal - disrupted))
    )
    log_likelihood = F.avg(log_density).alias("log_likelihood")
    likelihood_df = (
        route_params.join(delays_df, "inner").groupBy("route").agg(log_likelihood)
    )
    return route_params.join(likelihood_df).select(
        *_MIXTURE_SCHEMA.names, "log_likelihood"
    )


def _log_density(regime: str, weight: Column) -> Column:
    stddev = F.col(f"{regime}_std")
    zscore = (F.col("delay_min") - F.col(f"{regime}_mean")) / stddev
    return F.log(weight / stddev / math.sqrt(math.tau)) - zscore * zscore / 2


def _fit_bins(bins: Bins) -> tuple:
    counts = bins["n"]
    bin_means = bins["mean"]
    bin_variances = bins["variance"]
    bin_weights = counts / counts.sum()
    is_above_mean = bins["bin"] > 0
    responsibilities = np.array([~is_above_mean, is_above_mean], dtype=float)
    log_likelihood = -math.inf
    while True:
        mass = responsibilities * bin_weights + np.finfo(float).tiny
        component_mass = mass.sum(axis=1, keepdims=True)
        means = (mass / component_mass * bin_means).sum(axis=1, keepdims=True)
        squared_errors = bin_variances + (bin_means - means) ** 2
        stddevs = np.sqrt(
            (mass / component_mass * squared_errors).sum(axis=1, keepdims=True)
        )
        stddevs = np.maximum(stddevs, MIN_STDDEV)
        mixture_weights = component_mass.clip(
            _MIN_COMPONENT_WEIGHT, 1 - _MIN_COMPONENT_WEIGHT
        )

        log_joint = np.log(mixture_weights / stddevs) - squared_errors / stddevs**2 / 2
        log_density = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_density)
        prev_log_likelihood = log_likelihood
        log_likelihood = bin_weights @ log_density
        if not log_likelihood - prev_log_likelihood > _CONVERGENCE_TOLERANCE:
            break

    normal, disrupted = sorted(zip(means.flat, stddevs.flat, mixture_weights.flat))
    return bins["route"][0], counts.sum(), *normal[:2], *disrupted
