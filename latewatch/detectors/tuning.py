"""Tune the rolling detector's parameters against labelled events.

The parameters determine which delays enter the baseline, so each candidate needs its own pass over
the events; re-filtering a single set of scores would give incorrect results. Events are shuffled
and packed once, and tasks return only counts.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.detectors.handover import pack, resolve_entry_baselines
from latewatch.detectors.rolling import DEFAULT_RULE
from latewatch.detectors.rule import RollingRule
from latewatch.functions.measures import with_precision_recall
from latewatch.operators.segments import split_large_keys
from latewatch.schemas import BOOLEAN, DOUBLE, INT, LONG, make_schema
from latewatch.sources.tables import create_local_df

_SEARCH_STEP_SCHEMA = make_schema(
    round_no=INT,
    threshold=DOUBLE,
    tp=LONG,
    fp=LONG,
    fn=LONG,
    precision=DOUBLE,
    recall=DOUBLE,
    meets_target=BOOLEAN,
)


class Backtest:
    """Evaluates candidate rules against valid, labelled events.

    Unlabelled rows contribute to the baselines but are excluded from the metrics.
    """

    def __init__(
        self,
        events: DataFrame,
        keys: Sequence[str] = ("route",),
        label: str = "injected",
    ):
        self._spark = events.sparkSession
        self._packed = pack(split_large_keys(events, keys, ["seq"]), "delay_min", label)

    def accuracy(self, rules: Sequence[RollingRule]) -> DataFrame:
        """Return one row per rule with its parameters, confusion counts, precision and recall."""
        rule_metrics = (
            F.struct(
                F.lit(float(rule.threshold)).alias("threshold"),
                F.lit(rule.window).alias("window_size"),
                F.lit(rule.min_samples).alias("min_samples"),
                *(
                    F.sum(F.when(F.col("rule_no") == rule_no, F.col(name))).alias(name)
                    for name in ("tp", "fp", "fn")
                ),
            )
            for rule_no, rule in enumerate(rules)
        )
        totals = resolve_entry_baselines(self._packed, rules).agg(
            F.array(*rule_metrics).alias("lines")
        )
        return with_precision_recall(totals.select(F.inline("lines")).fillna(0))

    def search_threshold(
        self,
        precision: float = 0.9,
        low: float = 2.0,
        high: float = 6.0,
        steps: int = 6,
        rule: RollingRule = DEFAULT_RULE,
    ) -> DataFrame:
        """Binary search for a low threshold that meets ``precision``; return one row per step."""
        results = []
        for step in range(1, steps + 1):
            threshold = (low + high) / 2
            accuracy = self.accuracy([replace(rule, threshold=threshold)])
            metrics = accuracy.drop("window_size", "min_samples").first()
            meets_target = metrics.precision >= precision
            results.append((step, *metrics, meets_target))
            low, high = (low, threshold) if meets_target else (threshold, high)
        return create_local_df(self._spark, results, _SEARCH_STEP_SCHEMA)
