"""Rolling z-score anomaly detection for one ordered sequence of values within a task.

Each value is scored against the most recent preceding values that were *not* flagged, so every
anomaly flag depends on the earlier ones. Once the flags are known, however, the scores can be
computed from prefix sums. Each block therefore uses fixed-point iteration: estimate the flags,
compute the scores in one vectorized pass, and update the flags until they converge. Each iteration
corrects at least the first incorrect flag, and a few iterations are usually enough.

Values are interpreted by their decimal representation, and scores are rounded from the exact
result. A score therefore depends only on the value and its baseline, and is bit-for-bit identical
however the data is split into batches, segments or runs. Short decimals are summed as int64, and
all other values use double-double arithmetic (pairs of floats). Only rows whose rounding is still
ambiguous, about 1 in 100,000, fall back to arbitrary-precision integers.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np

from latewatch.detectors.pairs import Pair

# Default z-score above which a delay is flagged as an anomaly.
THRESHOLD = 3.0

# Values per block: large enough to amortize NumPy call overhead, small enough to converge quickly.
_BLOCK_SIZE = 4096

# Squares of integers below this limit are exactly representable in floating point.
_EXACT_SQUARE_LIMIT = 2**26

# Values are clipped to this magnitude when estimating flags, so that squaring cannot overflow.
_APPROX_VALUE_LIMIT = 1e50


@dataclass(frozen=True)
class RollingRule:
    """Flag values more than ``threshold`` population standard deviations above the baseline mean.

    The baseline is the last ``window`` unflagged values. The score is 0 if the baseline has fewer
    than ``min_samples`` values or zero variance.
    """

    threshold: float = THRESHOLD
    window: int = 500
    min_samples: int = 30

    def __post_init__(self):
        if not 1 <= self.min_samples <= self.window:
            raise ValueError("min_samples must lie between 1 and window")
        if not self.threshold >= 0:
            raise ValueError("threshold must not be negative")


class Scores(NamedTuple):
    """Baseline size, baseline mean, z-score and anomaly flag for each value."""

    baseline_n: np.ndarray
    baseline_mean: np.ndarray
    zscore: np.ndarray
    is_anomaly: np.ndarray

    @classmethod
    def blank(cls, size: int) -> "Scores":
        return cls(*(np.zeros(size, dtype) for dtype in (np.int32, float, float, bool)))

    def put(self, indices: np.ndarray | slice, scores: "Scores") -> None:
        for column, values in zip(self, scores):
            column[indices] = values


def apply_rule(
    rule: RollingRule, baseline: np.ndarray, values: np.ndarray
) -> tuple[Scores, np.ndarray]:
    """Score finite values starting from ``baseline``; return the scores and updated baseline."""
    scores = Scores.blank(len(values))
    for start in range(0, len(values), _BLOCK_SIZE):
        block = slice(start, start + _BLOCK_SIZE)
        result = _score_block(rule, baseline, values[block])
        scores.put(block, result)
        baseline = np.concatenate([baseline, values[block][~result.is_anomaly]])[
            -rule.window :
        ]
    return scores, baseline


class _Trial(NamedTuple):
    """Inputs for one scoring iteration.

    ``arrivals[i]`` is scored against the baseline ``kept[oldest[i] + 1 : newest[i] + 1]``.
    """

    kept: np.ndarray | Pair
    arrivals: np.ndarray | Pair
    oldest: np.ndarray
    newest: np.ndarray


def _score_block(rule: RollingRule, baseline: np.ndarray, block: np.ndarray) -> Scores:
    # Prepend a zero so that the prefix sum at index k covers the first k unflagged values.
    values = np.concatenate([[0.0], baseline, block])
    limit = _EXACT_SQUARE_LIMIT // (2 * rule.window)
    for scale in (10, 100):
        scaled = np.rint(values.clip(-limit / scale, limit / scale) * scale).astype(
            np.int64
        )
        if (scaled / scale == values).all():
            flags = _guess_initial_flags(rule, scaled, len(block))
            return _refine_flags(
                rule, scaled, flags, partial(_score_with_sums, scale=scale)
            )

    clipped = values.clip(-_APPROX_VALUE_LIMIT, _APPROX_VALUE_LIMIT)
    with np.errstate(all="ignore"):
        flags = _guess_initial_flags(rule, clipped, len(block))
        flags = _refine_flags(rule, clipped, flags, _score_with_sums).is_anomaly
        return _refine_flags(rule, Pair.as_written(values), flags, _score_with_pairs)


def _guess_initial_flags(
    rule: RollingRule, values: np.ndarray, count: int
) -> np.ndarray:
    history = values[1:-count]
    new_values = values[-count:]
    sample = history if len(history) >= rule.min_samples else new_values
    return new_values > sample.mean() + rule.threshold * sample.std()


def _refine_flags(
    rule: RollingRule, values: np.ndarray | Pair, flags: np.ndarray, score_fn: Callable
) -> Scores:
    """Rescore the last ``len(flags)`` values until their anomaly flags converge."""
    start = len(values) - len(flags)
    in_baseline = np.ones(len(values), dtype=bool)
    while True:
        in_baseline[start:] = ~flags
        window_ends = in_baseline[start - 1 : -1].cumsum() + (start - 2)
        size = np.minimum(window_ends, rule.window)
        trial = _Trial(
            values[in_baseline], values[start:], window_ends - size, window_ends
        )
        mean, zscore = score_fn(rule, trial)
        new_flags = zscore > rule.threshold
        if np.array_equal(new_flags, flags):
            return Scores(size, mean, zscore, new_flags)
        flags = new_flags


def _score_with_sums(
    rule: RollingRule, trial: _Trial, scale: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each new value's baseline mean and z-score from prefix sums.

    The results are exact if the original values multiplied by ``scale`` are integers.
    """
    baseline, new_values, starts, ends = trial
    sums = baseline.cumsum()
    square_sums = (baseline * baseline).cumsum()
    size = ends - starts
    total = sums[ends] - sums[starts]
    scaled_var = size * (square_sums[ends] - square_sums[starts]) - total * total
    scorable = (size >= rule.min_samples) & (scaled_var > 0)
    scaled_dev = np.where(scorable, size * new_values - total, 0)
    mean = total / (np.maximum(size, 1).astype(baseline.dtype) * scale)
    return mean, _divide_by_sqrt(scaled_dev, np.where(scorable, scaled_var, 1))


def _score_with_pairs(
    rule: RollingRule, trial: _Trial
) -> tuple[np.ndarray, np.ndarray]:
    """Compute baseline means and z-scores for any finite values using double-double arithmetic.

    The results match ``_score_with_sums`` run on arbitrary-precision integers.
    """
    values, new_values, starts, ends = trial
    size = Pair(np.maximum(ends - starts, 1.0))
    baseline = values.high
    total, total_error = values.sums(starts, ends)
    square_sums, square_sums_error = (values * values).sums(starts, ends)
    scaled_var = size * square_sums - total * total
    scaled_dev = size * new_values - total
    mean = total / size
    z_squared = scaled_dev * scaled_dev / scaled_var

    change_counts = np.append(0, baseline[1:] != baseline[:-1]).cumsum()
    varies = change_counts[ends] > change_counts[np.minimum(starts + 1, ends)]
    scorable = varies & (size.high >= rule.min_samples)
    means = np.where(varies, mean.high, baseline[ends] + 0.0)
    zscores = np.where(
        scorable, np.copysign(np.sqrt(z_squared.high), scaled_dev.high), 0.0
    )

    var_error = size.high * square_sums_error + 2 * np.abs(total.high) * total_error
    relative_error = np.abs(2 * total_error / scaled_dev.high) + np.abs(
        var_error / scaled_var.high
    )
    is_certain = ~scorable | z_squared.is_rounded(
        z_squared.high * (relative_error + 2.0**-90)
    )
    ambiguous = np.flatnonzero(
        varies & ~(is_certain & mean.is_rounded(total_error / size.high))
    )
    for rows in np.split(
        ambiguous, np.flatnonzero(np.diff(ambiguous) > rule.window) + 1
    ):
        if len(rows):
            start, end = starts[rows[0]], ends[rows[-1]] + 1
            ints, scale = _scale_to_integers(
                np.append(baseline[start:end], new_values.high[rows])
            )
            bounds = starts[rows] - start, ends[rows] - start
            exact_trial = _Trial(*np.split(ints, [end - start]), *bounds)
            means[rows], zscores[rows] = _score_with_sums(rule, exact_trial, scale)
    return means, zscores


def _scale_to_integers(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Scale values, read as decimals, to integers by a power of ten; return them and the scale."""
    distinct, index = np.unique(values, return_inverse=True)
    decimals = [Decimal(repr(value)) for value in distinct.tolist()]
    places = max(0, *(-number.as_tuple().exponent for number in decimals))
    scaled = np.array([int(number.scaleb(places)) for number in decimals], dtype=object)
    return scaled[index], 10**places


def _divide_by_sqrt(deviation: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Compute ``deviation / sqrt(variance)`` with bit-identical results at any input scale."""
    if deviation.dtype == object:
        magnitude = np.array(
            [_sqrt_ratio(a * a, b) for a, b in zip(deviation, variance)]
        )
    else:
        magnitude = np.sqrt(deviation * deviation / variance)
    return np.where(deviation < 0, -magnitude, magnitude)


def _sqrt_ratio(dividend: int, divisor: int) -> float:
    try:
        return math.sqrt(dividend / divisor)
    except OverflowError:
        return float(Decimal(dividend // divisor).sqrt())
