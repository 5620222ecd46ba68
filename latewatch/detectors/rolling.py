"""The main detector: a rolling z-score of each delay against its route's recent normal delays."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from latewatch.detectors.handover import pack, resolve_entry_baselines
from latewatch.detectors.rule import RollingRule, Scores, apply_rule
from latewatch.functions.numbers import fast_round
from latewatch.operators.segments import SEGMENT_COL, Segmented, split_large_keys
from latewatch.operators.sequences import map_segments
from latewatch.schemas import BOOLEAN, DOUBLE, INT, make_schema

DEFAULT_RULE = RollingRule()

SCORES_SCHEMA = make_schema(
    baseline_n=INT, baseline_mean=DOUBLE, zscore=DOUBLE, is_anomaly=BOOLEAN
)
NEXT_BASELINE_SCHEMA = make_schema(next_baseline=ArrayType(DOUBLE))
_ENTRY_BASELINE_COL = "_entry"


def stored_zscore() -> Column:
    """Round ``zscore`` to six decimals for storage. Anomaly flags use the unrounded score."""
    return fast_round("zscore", 6).alias("zscore")


def score_rolling(
    events: DataFrame,
    rule: RollingRule = DEFAULT_RULE,
    keys: Sequence[str] = ("route",),
    order: Sequence[str] = ("seq",),
    value: str = "delay_min",
    baselines: DataFrame | None = None,
    row_count: float = math.inf,
) -> DataFrame:
    """Add ``baseline_n``, ``baseline_mean``, ``zscore`` and ``is_anomaly`` to valid events.

    Each key has its own baseline, and its rows are processed in ascending ``order``, which must be
    unique within the key. Keys must not be null, and values must be finite. All columns pass through
    Python workers, so select the ones you need first.

    To resume an earlier run, pass ``baselines`` with the keys and their ``baseline`` arrays. The
    result then also has ``next_baseline``, which is set on the last row of every segment.

    The rows are shuffled once. Large keys are scored in parallel segments, with exactly the result
    of a single sequential pass; resolving their entry baselines takes a second shuffle of only the
    required columns. Pass ``row_count``, if known, to skip large-key detection on small inputs.
    """
    segments = split_large_keys(events, keys, order, row_count)
    entry_baselines = _entry_baselines(segments, rule, value, baselines)
    if entry_baselines is not None:
        # A baseline row has null order columns, so it sorts first in its segment. Event rows get an
        # empty array, because Spark takes quadratic time to convert null arrays to Arrow.
        rows = segments.rows.withColumn(_ENTRY_BASELINE_COL, F.array())
        segments = segments.with_rows(
            rows.unionByName(entry_baselines, allowMissingColumns=True)
        )

    added_fields = (
        SCORES_SCHEMA if baselines is None else [*SCORES_SCHEMA, *NEXT_BASELINE_SCHEMA]
    )
    schema = StructType([*events.schema, *added_fields])
    score_fn = partial(_score_segments, rule=rule, value=value, columns=schema.names)
    return map_segments(segments, score_fn, schema)


def _entry_baselines(
    segments: Segmented, rule: RollingRule, value: str, baselines: DataFrame | None
) -> DataFrame | None:
    """Return each segment's entry baseline, or None if all segments start empty."""
    keys = segments.keys
    entry_baselines = None
    if baselines is not None:
        entry_baselines = baselines.select(
            *keys,
            F.lit(0).alias(SEGMENT_COL),
            F.col("baseline").alias(_ENTRY_BASELINE_COL)
        )
    if segments.is_split:
        split_segments = segments.with_rows(
            segments.rows.filter(F.col(SEGMENT_COL) > 0)
        )
        resolved = resolve_entry_baselines(
            pack(split_segments, value), [rule], baselines
        )
        resolved = resolved.select(
            *keys, SEGMENT_COL, F.col("entry").alias(_ENTRY_BASELINE_COL)
        )
        entry_baselines = (
            resolved
            if entry_baselines is None
            else entry_baselines.unionByName(resolved)
        )
    return entry_baselines


def _score_segments(
    rows: pa.Table,
    segments: list[np.ndarray],
    rule: RollingRule,
    value: str,
    columns: list[str],
) -> pa.Table:
    values = rows[value].to_numpy().astype(float)
    scores = Scores.blank(len(rows))
    next_baselines = np.full(len(rows), None)
    for indices in segments:
        baseline = np.empty(0)
        if np.isnan(values[indices[0]]):
            baseline = rows[_ENTRY_BASELINE_COL][indices[0]].values.to_numpy()
            indices = indices[1:]
        if len(indices):
            segment_scores, next_baselines[indices[-1]] = apply_rule(
                rule, baseline, values[indices]
            )
            scores.put(indices, segment_scores)

    for name, column in scores._asdict().items():
        rows = rows.append_column(name, pa.array(column))
    if "next_baseline" in columns:
        rows = rows.append_column(
            "next_baseline", pa.array(next_baselines, pa.list_(pa.float64()))
        )
    return rows.select(columns).filter(rows[value].is_valid())
