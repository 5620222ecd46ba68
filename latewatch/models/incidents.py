"""Supervised incident classifier trained on labelled events."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import condition_indicators, sums
from latewatch.functions.numbers import clamp
from latewatch.models.logistic import LogisticFit, fit_logistic
from latewatch.models.route_norms import RouteNorms
from latewatch.workspace import checkpoint

# ``excess`` is the delay's robust z-score within its route, clamped to this range and discretised.
_EXCESS_RANGE = (0.0, 12.0)
_STEPS_PER_SPREAD = 10

# The log-odds are piecewise linear in ``excess``, with knots at these points.
_SPLINE_KNOTS = (0, 2, 3, 4, 6)

# Minimal L2 regularisation, to keep the coefficients finite under perfect separation.
_PENALTY = 1e-4


class IncidentClassifier:
    """Logistic regression on the route-normalised delay and the condition indicators.

    Events must be valid and enriched with context. Training ignores null ``injected`` labels.
    """

    def __init__(self, training_df: DataFrame):
        labelled_df = training_df.filter(all_not_null("injected"))
        self._norms = RouteNorms(labelled_df)
        counts_df = checkpoint(
            self._describe(labelled_df)
            .groupBy("excess", *condition_indicators())
            .agg(
                F.count("*").alias("events"), F.count_if("injected").alias("incidents")
            )
        )
        num_events, num_incidents = counts_df.agg(*sums("events", "incidents")).first()
        if 0 < num_incidents < num_events:
            self.fit = fit_logistic(counts_df, _features(), "incidents", _PENALTY)
        else:
            self.fit = LogisticFit(
                math.log((num_incidents + 0.5) / (num_events - num_incidents + 1)), {}
            )

    def classify(self, events_df: DataFrame) -> DataFrame:
        """Add the incident ``probability`` and the boolean ``predicted`` label."""
        probability = self.fit.probability(_features()).alias("probability")
        scored_df = self._describe(events_df).select(*events_df.columns, probability)
        return scored_df.withColumn("predicted", F.col("probability") >= 0.5)

    def _describe(self, events_df: DataFrame) -> DataFrame:
        excess = clamp(
            (F.col("delay_min") - F.col("usual")) / F.col("spread"), *_EXCESS_RANGE
        )
        rounded = F.rint(excess * _STEPS_PER_SPREAD) / _STEPS_PER_SPREAD
        return self._norms.add_to(events_df).withColumns(
            {"excess": rounded, **condition_indicators()}
        )


def _features() -> dict[str, Column]:
    spline_terms = {
        f"above_{knot}": F.greatest(F.col("excess") - knot, F.lit(0.0))
        for knot in _SPLINE_KNOTS
    }
    return {**spline_terms, **{name: F.col(name) for name in condition_indicators()}}
