"""Resolve the exact entry (initial) baseline of each segment of a split key.

That baseline depends on every earlier anomaly flag of the key, which seems to rule out scoring
segments in parallel. But the rolling rule quickly becomes independent of its initial state, so
fixed-point iteration works. All segments are first replayed from an estimated baseline; the values
they admit give a better estimate for later segments; and only segments whose estimate changed are
replayed again. At convergence, each segment starts from exactly the final baseline of the previous
one, which matches the sequential result. This usually takes two passes regardless of key size, and
every pass resolves at least one more segment.

The initial state does matter during a sustained level shift: the true baseline stays frozen, while
an estimate made inside the shift treats it as normal. This shows up as a correction that changes
many of a segment's flags, and the key's later segments are then all restarted from the last
confirmed baseline. That handles the shift in one pass instead of one pass per segment.
"""

import itertools
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, ByteType, StructType

from latewatch.detectors.rule import RollingRule, apply_rule
from latewatch.operators.lookup import Lookup
from latewatch.operators.segments import SEGMENT_COL, Segmented
from latewatch.operators.sequences import map_segments
from latewatch.schemas import BOOLEAN, DOUBLE, LONG, make_schema
from latewatch.settings import SEGMENT_ROWS
from latewatch.workspace import checkpoint

logger = logging.getLogger(__name__)

# Restart later segments if a correction changes a segment's flagged ratio by more than this.
_RESTART_FLAGGED_RATIO = 0.01

_UNLABELLED = -1
_PACKED_SCHEMA = make_schema(values=ArrayType(DOUBLE), labels=ArrayType(ByteType()))
_OUTCOME_SCHEMA = make_schema(
    admitted=ArrayType(DOUBLE), flagged_share=DOUBLE, tp=LONG, fp=LONG, fn=LONG
)
_STATE_SCHEMA = make_schema(
    baseline=ArrayType(DOUBLE), is_certain=BOOLEAN, restart=BOOLEAN
)
_SEGMENT_GROUP_COL = "_leg"


def pack(segments: Segmented, value: str, label: str | None = None) -> Segmented:
    """Pack each segment into one row of ordered ``values`` and ``labels`` for cheap replay."""
    group_cols = [*segments.keys, SEGMENT_COL]
    order_cols = list(segments.order)

    def pack_segments(table: pa.Table, segment_indices: list[np.ndarray]) -> pa.Table:
        packed = pa.concat_tables(
            table.select(group_cols).slice(indices[0], 1) for indices in segment_indices
        )
        for name in _PACKED_SCHEMA.names:
            column = table[name].to_numpy()
            packed = packed.append_column(
                name, pa.array([column[indices] for indices in segment_indices])
            )
        return packed.combine_chunks()

    labels = F.col(label) if label else F.lit(None)
    projected = segments.rows.select(
        *group_cols,
        *order_cols,
        F.col(value).cast("double").alias("values"),
        F.coalesce(labels.cast("int"), F.lit(_UNLABELLED))
        .cast("tinyint")
        .alias("labels"),
    )
    schema = StructType([*projected.select(*group_cols).schema, *_PACKED_SCHEMA])
    packed = map_segments(segments.with_rows(projected), pack_segments, schema)
    return segments.with_rows(checkpoint(packed))


def resolve_entry_baselines(
    packed: Segmented, rules: Sequence[RollingRule], baselines: DataFrame | None = None
) -> DataFrame:
    """Return the exact ``entry`` baseline and confusion counts per packed segment and ``rule_no``.

    ``baselines`` provides the initial ``baseline`` of each key's first segment; the default is empty.
    """
    keys = list(packed.keys)
    outcomes = _replay_segments(
        _initial_trials(packed, len(rules), baselines), keys, rules
    )
    if not packed.is_split:
        return outcomes

    join_keys = [*keys, SEGMENT_COL]
    for pass_count in itertools.count(1):
        propagated = checkpoint(_propagate_baselines(outcomes, keys, rules))
        up_to_date = propagated.where(~F.col("is_stale")).drop("is_stale")
        stale = propagated.where("is_stale")
        if stale.isEmpty():
            logger.info("Baselines of split keys settled after %d passes", pass_count)
            return up_to_date
        # After the first pass few segments are stale, and only those should be shuffled.
        to_replay = packed.rows
        if pass_count > 1:
            to_replay = Lookup(stale.select(*join_keys).distinct(), *join_keys).join(
                to_replay, "inner"
            )
        trials_agg = F.collect_list(
            F.struct("rule_no", "entry", "flagged_share")
        ).alias("trials")
        trials = to_replay.join(
            stale.groupBy(*join_keys).agg(trials_agg).hint("shuffle_hash"), join_keys
        )
        outcomes = up_to_date.unionByName(_replay_segments(trials, keys, rules))


def _initial_trials(
    packed: Segmented, rule_count: int, baselines: DataFrame | None
) -> DataFrame:
    """Create one trial per segment and rule, using the key's initial baseline as the estimate."""
    keys = list(packed.keys)
    join_keys = [*packed.keys, SEGMENT_COL]
    trials, entry = packed.rows, F.array().cast(ArrayType(DOUBLE))
    if baselines is not None:
        # Join by segment: joining on the key alone could put all of a key's values in one partition.
        segment_baselines = packed.rows.select(*join_keys).join(
            baselines.select(*keys, "baseline"), keys
        )
        trials, entry = trials.join(segment_baselines, join_keys, "left"), F.coalesce(
            "baseline", entry
        )
    null_share = F.lit(None).cast(DOUBLE).alias("flagged_share")
    rule_ids = (F.lit(index).alias("rule_no") for index in range(rule_count))
    trial_structs = (
        F.struct(rule_id, entry.alias("entry"), null_share) for rule_id in rule_ids
    )
    return trials.withColumn("trials", F.array(*trial_structs))


def _replay_segments(
    segments: DataFrame, keys: list[str], rules: Sequence[RollingRule]
) -> DataFrame:
    """Replay each segment from each trial's ``entry``, serializing the segment to Python once."""

    def run_trials(
        trials: pa.Scalar, values: pa.Scalar, labels: pa.Scalar
    ) -> list[tuple]:
        arrays = values.values.to_numpy(), labels.values.to_numpy()
        return [
            _evaluate_segment(rules[t["rule_no"]], np.array(t["entry"]), *arrays)
            for t in trials.as_py()
        ]

    @F.arrow_udf(ArrayType(_OUTCOME_SCHEMA))
    def run_trials_udf(
        trials: pa.Array, values: pa.Array, labels: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(run_trials, trials, values, labels),
            to_arrow_type(ArrayType(_OUTCOME_SCHEMA)),
        )

    replayed = (
        segments.withColumn("_new", run_trials_udf("trials", "values", "labels"))
        .select(*keys, SEGMENT_COL, F.inline(F.arrays_zip("trials", "_new")))
        .select(*keys, SEGMENT_COL, "trials.*", "_new")
    )
    share_delta = F.abs(F.col("_new.flagged_share") - F.col("flagged_share"))
    needs_restart = F.coalesce(
        share_delta > _RESTART_FLAGGED_RATIO, F.lit(False)
    ).alias("was_upset")
    return replayed.select(
        *keys, "rule_no", SEGMENT_COL, "entry", "_new.*", needs_restart
    )


def _evaluate_segment(
    rule: RollingRule, baseline: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> tuple:
    scores, _ = apply_rule(rule, baseline, values)
    flagged = scores.is_anomaly
    return (
        values[~flagged][-rule.window :],
        flagged.mean(),
        np.count_nonzero(labels[flagged] == 1),
        np.count_nonzero(labels[flagged] == 0),
        np.count_nonzero(labels[~flagged] == 1),
    )


def _propagate_baselines(
    outcomes: DataFrame, keys: list[str], rules: Sequence[RollingRule]
) -> DataFrame:
    """Recompute each segment's ``entry`` from earlier segments, setting ``is_stale`` if it changed.

    A key's segments are processed in groups whose baselines total about one segment's row count.
    Only one summary row per group is shuffled by key, to compute the initial state of each group.
    """
    key_cols = [*keys, "rule_no"]
    propagator = _BaselinePropagator([rule.window for rule in rules])
    group_size = max(
        SEGMENT_ROWS.get(outcomes.sparkSession) // max(propagator.windows), 2
    )
    outcomes = checkpoint(outcomes).withColumn("is_stale", F.lit(False))
    is_unsplit = F.col(SEGMENT_COL) == 0
    segments = outcomes.where(~is_unsplit).withColumn(
        _SEGMENT_GROUP_COL, F.floor(F.col(SEGMENT_COL) / group_size)
    )
    groups = segments.groupBy(*key_cols, _SEGMENT_GROUP_COL)
    summary_schema = StructType([*segments.schema, *_STATE_SCHEMA])
    summaries = groups.applyInPandas(
        lambda group: propagator.summarise(group), summary_schema
    )
    initial_states = summaries.groupBy(*key_cols).applyInPandas(
        lambda pdf: propagator.open(pdf), summary_schema
    )
    initial_states = initial_states.select(
        *key_cols, _SEGMENT_GROUP_COL, *_STATE_SCHEMA.names
    ).groupBy(*key_cols, _SEGMENT_GROUP_COL)
    propagated = groups.cogroup(initial_states).applyInPandas(
        lambda group, initial_state: propagator.follow(group, initial_state),
        segments.schema,
    )
    return propagated.drop(_SEGMENT_GROUP_COL).unionByName(outcomes.where(is_unsplit))


class _BaselineState(NamedTuple):
    """The baseline propagated to a key's next segment. It is confirmed up to the first stale entry.

    After that it is estimated from the values the stale segments admitted, unless the last confirmed
    segment triggered a ``restart``. Then those outcomes are ignored, and all later segments start
    from its final baseline.
    """

    baseline: np.ndarray
    is_certain: bool = True
    restart: bool = False


@dataclass(frozen=True)
class _BaselinePropagator:
    """A three-phase prefix scan over segment groups. ``windows`` holds each rule's window size."""

    windows: Sequence[int]

    def summarise(self, group: pd.DataFrame) -> pd.DataFrame:
        """Reduce a segment group to one row, with its final state assuming its entry is correct."""
        group = group.sort_values(SEGMENT_COL)
        final_state = self._walk_leg(group, _BaselineState(group["entry"].iat[0]))[-1]
        admitted = np.concatenate(group["admitted"].tolist())[-self._window(group) :]
        return _with_states(group.head(1).assign(admitted=[admitted]), [final_state])

    def open(self, summaries: pd.DataFrame) -> pd.DataFrame:
        """Replace the final state of each of a key's segment groups with its initial state."""
        summaries = summaries.sort_values(_SEGMENT_GROUP_COL)
        initial_state = _BaselineState(summaries["entry"].iat[0])
        return _with_states(
            summaries,
            self._walk(summaries, initial_state, _extract_states(summaries))[:-1],
        )

    def follow(self, group: pd.DataFrame, initial_state: pd.DataFrame) -> pd.DataFrame:
        """Assign each segment in the group its propagated entry baseline and ``is_stale`` flag."""
        group = group.sort_values(SEGMENT_COL)
        entries = [
            state.baseline
            for state in self._walk_leg(group, *_extract_states(initial_state))[:-1]
        ]
        is_stale = [not np.array_equal(*pair) for pair in zip(entries, group["entry"])]
        return group.assign(entry=entries, is_stale=is_stale)

    def _walk_leg(
        self, group: pd.DataFrame, initial_state: _BaselineState
    ) -> list[_BaselineState]:
        window = self._window(group)
        final_baselines = (
            np.concatenate(pair)[-window:]
            for pair in zip(group["entry"], group["admitted"])
        )
        final_states = [
            _BaselineState(baseline, restart=restart)
            for baseline, restart in zip(final_baselines, group["was_upset"])
        ]
        return self._walk(group, initial_state, final_states)

    def _walk(
        self,
        rows: pd.DataFrame,
        initial_state: _BaselineState,
        final_states: list[_BaselineState],
    ) -> list[_BaselineState]:
        """Return the state before each row and after the last one.

        ``final_states`` are valid only for rows whose entry baseline is correct.
        """
        states = [initial_state]
        window = self._window(rows)
        for entry, admitted, final_state in zip(
            rows["entry"], rows["admitted"], final_states
        ):
            baseline, is_certain, restart = states[-1]
            if is_certain and np.array_equal(baseline, entry):
                states.append(final_state)
            else:
                estimate = (
                    baseline
                    if restart
                    else np.concatenate([baseline, admitted])[-window:]
                )
                states.append(_BaselineState(estimate, False, restart))
        return states

    def _window(self, rows: pd.DataFrame) -> int:
        return self.windows[rows["rule_no"].iat[0]]


def _extract_states(rows: pd.DataFrame) -> list[_BaselineState]:
    return list(
        map(_BaselineState._make, rows[_STATE_SCHEMA.names].itertuples(index=False))
    )


def _with_states(rows: pd.DataFrame, states: list[_BaselineState]) -> pd.DataFrame:
    return rows.assign(**dict(zip(_STATE_SCHEMA.names, map(list, zip(*states)))))
