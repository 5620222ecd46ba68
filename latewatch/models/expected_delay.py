"""Model the expected baseline delay at a stop under given conditions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.measures import condition_indicators
from latewatch.models.route_norms import RouteNorms
from latewatch.operators.lookup import Lookup
from latewatch.workspace import checkpoint

# Effects in fitting order, as (grouping keys, prior weight). The prior weight is the event count
# at which the observed effect is shrunk by half.
_EFFECTS = (
    (("conditions",), 5),
    (("route",), 2),
    (("station",), 10),
    (("route", "conditions"), 200),
)

# Delays more than this many spreads from the route's typical delay are excluded as outliers.
_OUTLIER_LIMIT_SPREADS = 4


class ExpectedDelayModel:
    """An additive model: a network-wide mean plus condition, route and station effects.

    Each effect is the mean residual after the preceding effects, shrunk towards 0 for small
    samples, so unseen keys have no effect. Outliers are excluded so that a period of unlabelled
    disruption does not bias a route's baseline.

    Events must be valid and enriched with context. They are aggregated once by stop and
    conditions, and the effects are fitted to those aggregates.
    """

    def __init__(self, ordinary: DataFrame):
        deviation = F.abs(F.col("delay_min") - F.col("usual"))
        aggregates = checkpoint(
            _with_conditions(RouteNorms(ordinary).add_to(ordinary))
            .filter(deviation <= F.col("spread") * _OUTLIER_LIMIT_SPREADS)
            .groupBy("route", "station", "conditions")
            .agg(F.count("*").alias("events"), F.sum("delay_min").alias("minutes"))
        )
        self.level = (
            aggregates.agg(F.try_divide(F.sum("minutes"), F.sum("events"))).first()[0]
            or 0.0
        )
        self.effects: list[Lookup] = []
        residual_sum = F.sum(
            F.col("minutes") - F.col("events") * F.col("expected_delay")
        )
        for keys, prior_weight in _EFFECTS:
            effect = (residual_sum / (F.sum("events") + prior_weight)).alias("effect")
            self.effects.append(
                Lookup(self._expect(aggregates).groupBy(*keys).agg(effect), *keys)
            )

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``expected_delay`` and its residual, ``excess_delay``."""
        expected = self._expect(_with_conditions(events)).drop("conditions")
        return expected.withColumn(
            "excess_delay", F.col("delay_min") - F.col("expected_delay")
        )

    def _expect(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("expected_delay", F.lit(self.level))
        adjusted = F.col("expected_delay") + F.coalesce("effect", F.lit(0.0))
        for effect in self.effects:
            df = effect.join(df).withColumn("expected_delay", adjusted).drop("effect")
        return df


def _with_conditions(events: DataFrame) -> DataFrame:
    """Encode the rush hour, weather and event day indicators as a ``conditions`` bitmask."""
    bits = (
        indicator * 2**bit
        for bit, indicator in enumerate(condition_indicators().values())
    )
    return events.withColumn("conditions", sum(bits))
