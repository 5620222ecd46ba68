"""Tests for the rolling z-score rule on a single sequence of values."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latewatch.detectors.rule import RollingRule, apply_rule
from tests.support import STEADY_DELAYS, make_noisy_delays, reference_rolling_scores

RULES = st.builds(
    RollingRule,
    threshold=st.sampled_from([0.0, 1.0, 2.5, 3.0]),
    window=st.integers(4, 12),
    min_samples=st.integers(1, 4),
)
VALUES = st.lists(
    st.one_of(
        st.integers(0, 3).map(float),
        st.integers(-50, 600).map(lambda tenths: tenths / 10),
        st.sampled_from([1 / 3, 1e-9, 4.25, 1e12]),
    ),
    min_size=2,
    max_size=80,
)


def score(values, rule=RollingRule()):
    return apply_rule(rule, np.empty(0), np.array(values, dtype=float))[0]


@pytest.mark.parametrize(
    ("history", "arrivals", "scores", "verdicts"),
    [
        pytest.param(
            STEADY_DELAYS[:29],
            [45],
            [0],
            [False],
            id="nothing is scored while warming up",
        ),
        pytest.param(
            STEADY_DELAYS, [6], [3], [False], id="the threshold itself is not exceeded"
        ),
        pytest.param(STEADY_DELAYS, [6.5], [3.5], [True], id="above the threshold"),
        pytest.param(
            STEADY_DELAYS,
            [45, 45, 4],
            [42, 42, 1],
            [True, True, False],
            id="spikes stay out",
        ),
        pytest.param(
            STEADY_DELAYS, [-7], [-10], [False], id="early is never anomalous"
        ),
        pytest.param(
            [3] * 30, [60, 60], [0, 30**0.5], [False, True], id="constant baseline"
        ),
        pytest.param(
            [0.1] * 600, [0.2], [0], [False], id="equal tenths have no spread"
        ),
        pytest.param(
            [0.1, 0.3] * 15, [0.5], [3], [False], id="a tie in tenths is a tie"
        ),
        pytest.param(
            STEADY_DELAYS, [1e200, 4], [1e200, 1], [True, False], id="an absurd spike"
        ),
    ],
)
def test_worked_examples(history, arrivals, scores, verdicts):
    result = score(history + arrivals)
    assert result.zscore[len(history) :] == pytest.approx(scores)
    assert result.is_anomaly[len(history) :].tolist() == verdicts


def test_full_baseline_evicts_oldest_value():
    result = score([2, 4, 2, 4, 4, 4, 4, 100], RollingRule(window=4, min_samples=2))
    assert result.baseline_n.tolist() == [0, 1, 2, 3, 4, 4, 4, 4]
    assert result.zscore == pytest.approx([0, 0, -1, 2**0.5, 1, 3**-0.5, 3**-0.5, 0])


def test_evicted_outlier_does_not_affect_later_scores():
    normal_delays = make_noisy_delays(700, incidents=0)
    rule = RollingRule(threshold=99)
    assert (
        score([-1e15, *normal_delays], rule).zscore[-1]
        == score(normal_delays, rule).zscore[-1]
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(VALUES, RULES)
def test_matches_reference_implementation(values, rule):
    baseline_sizes, scores, anomaly_flags = zip(*reference_rolling_scores(values, rule))
    result = score(values, rule)
    assert tuple(result.baseline_n) == baseline_sizes
    assert tuple(result.zscore) == scores
    assert tuple(result.is_anomaly) == anomaly_flags


@settings(deadline=None, database=None, derandomize=True)
@given(VALUES, RULES, st.data())
def test_incremental_scoring_exactly_matches_single_pass(values, rule, data):
    split_index = data.draw(st.integers(1, len(values) - 1))
    head, baseline = apply_rule(rule, np.empty(0), np.array(values[:split_index]))
    tail, _ = apply_rule(rule, baseline, np.array(values[split_index:]))
    for head_field, tail_field, expected_field in zip(head, tail, score(values, rule)):
        assert [*head_field, *tail_field] == expected_field.tolist()


def test_multi_block_sequence_matches_reference():
    values = (
        make_noisy_delays(5_000)
        + make_noisy_delays(2_000, level=34)
        + make_noisy_delays(5_000, seed=1)
    )
    _, scores, anomaly_flags = zip(*reference_rolling_scores(values, RollingRule()))
    assert tuple(score(values).zscore) == scores
    assert tuple(score(values).is_anomaly) == anomaly_flags


@pytest.mark.parametrize(
    "measure",
    [
        pytest.param(lambda x: x, id="full precision"),
        pytest.param(lambda x: np.rint(60 * x) / 60, id="seconds"),
        pytest.param(
            lambda x: x.astype(np.float32).astype(float), id="single precision"
        ),
        pytest.param(lambda x: 1e9 + x / 1e6, id="a tiny spread"),
        pytest.param(lambda x: np.where(x > 30, 9999, x.round(1)), id="outliers"),
        pytest.param(lambda x: np.where(x > 30, -x, 1 / 3), id="nearly constant"),
    ],
)
def test_any_finite_delays_are_scored_exactly(measure):
    values = measure(np.random.default_rng(0).lognormal(1, 0.8, 5_000)).tolist()
    _, scores, anomaly_flags = zip(*reference_rolling_scores(values, RollingRule()))
    result = score(values)
    assert (tuple(result.zscore), tuple(result.is_anomaly)) == (scores, anomaly_flags)


@pytest.mark.parametrize(
    "bad", [{"window": 10}, {"min_samples": 0}, {"threshold": float("nan")}]
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        RollingRule(**bad)
