"""Exact quantiles that, unlike ``percentile``, avoid collecting a group's values in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import clamp
from latewatch.operators.segments import overall_agg, cumulative_agg, split_large_keys
from latewatch.workspace import checkpoint

# The first pass of ``exact_percentiles`` has a relative rank error of at most 1 / this value.
_BRACKET_ACCURACY = 2_000


def histogram_quantile(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value: str,
    probability: Column | float,
    row_count: float = math.inf,
) -> DataFrame:
    """Compute each key's ``quantile`` from a histogram of finite values and their ``count``.

    The result is linearly interpolated at position ``probability * (n - 1)`` of the sorted values.
    ``row_count`` is the number of histogram rows, if known.
    """
    cumulative_df = split_large_keys(histogram_df, keys, [value], row_count).accumulate(
        _seen=cumulative_agg(F.sum, "count"), _total=overall_agg(F.sum, "count")
    )
    position = (F.col("_total") - 1) * probability
    bounds_df = cumulative_df.groupBy(*keys).agg(
        F.min(F.when(F.col("_seen") > F.floor(position), F.col(value))).alias("_below"),
        F.min(F.when(F.col("_seen") > F.ceil(position), F.col(value))).alias("_above"),
        F.max(position - F.floor(position)).alias("_share"),
    )
    lower = F.col("_below")
    upper = F.col("_above")
    fraction = F.col("_share")
    quantile = F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
    return bounds_df.select(*keys, quantile.alias("quantile"))


def exact_percentiles(
    df: DataFrame, value: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Return one row with the count (``measured``) and named percentiles of a finite column.

    A sketch with a guaranteed rank error first bounds each percentile. Values are then clamped to
    those bounds, which preserves the percentile and lets partial aggregation combine nearly all
    rows before the shuffle.
    """
    margin = 4 / _BRACKET_ACCURACY
    bound_probs = [
        min(max(p + offset, 0.0), 1.0)
        for p in percentiles.values()
        for offset in (-margin, margin)
    ]
    num_values, bounds = df.agg(
        F.count(value), F.percentile_approx(value, bound_probs, _BRACKET_ACCURACY)
    ).first()

    def clamp_to_bounds(index: int) -> Column:
        if num_values < _BRACKET_ACCURACY:
            return F.col(value)
        return clamp(value, bounds[2 * index], bounds[2 * index + 1])

    candidates = (
        F.struct(
            F.lit(name).alias("name"),
            F.lit(float(p)).alias("p"),
            clamp_to_bounds(i).alias("value"),
        )
        for i, (name, p) in enumerate(percentiles.items())
    )
    histogram_df = (
        df.select(F.inline(F.array(*candidates))).groupBy("name", "p", "value").count()
    )
    histogram_df = checkpoint(histogram_df)
    quantiles_df = histogram_quantile(
        histogram_df, ["name"], "value", F.col("p"), histogram_df.count()
    )
    return quantiles_df.agg(
        F.lit(num_values).cast("long").alias("measured"),
        *(
            F.max(F.when(F.col("name") == name, F.col("quantile"))).alias(name)
            for name in percentiles
        ),
    )
