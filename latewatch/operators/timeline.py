"""As-of joins and sessionisation using a single sort instead of a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import micros
from latewatch.operators.segments import (
    SEGMENT_COL,
    preceding_agg,
    cumulative_agg,
    split_large_keys,
)


def with_next_occurrence(
    df: DataFrame,
    keys: Sequence[str],
    is_occurrence: Column,
    tie_break: Column,
    name: str,
) -> DataFrame:
    """Perform a forward as-of join within one DataFrame.

    Returns the rows that are not occurrences, each with the earliest strictly later ``ts`` of an
    occurrence with the same key, or null. ``tie_break`` is a numeric column that distinguishes
    rows with the same key and timestamp, so they can still be split across tasks.
    """
    sort_cols = {
        "_age": -micros("ts"),
        "_is_occurrence": is_occurrence,
        "_tie": tie_break,
    }
    occurred_at = F.when(F.col("_is_occurrence"), F.col("ts"))
    return (
        split_large_keys(df.withColumns(sort_cols), keys, list(sort_cols))
        .accumulate(**{name: preceding_agg(F.min, occurred_at)})
        .filter(~F.col("_is_occurrence"))
        .drop(SEGMENT_COL, *sort_cols)
    )


def with_session_start(
    intervals_df: DataFrame, keys: Sequence[str], max_gap: Column, name: str
) -> DataFrame:
    """Add the session start time to each interval from ``started`` to ``ended``.

    Intervals with the same key share a session if they overlap or are at most ``max_gap`` apart,
    directly or transitively.
    """
    segments = split_large_keys(intervals_df, keys, ["started"])
    max_end_df = segments.accumulate(_reached=preceding_agg(F.max, "ended"))
    is_same_session = F.col("started") - F.col("_reached") <= max_gap
    session_start = F.when(is_same_session, None).otherwise(F.col("started"))
    labelled_df = segments.with_rows(max_end_df).accumulate(
        **{name: cumulative_agg(F.max, session_start)}
    )
    return labelled_df.drop(SEGMENT_COL, "_reached")
