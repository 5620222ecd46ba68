"""Per-route statistics used to normalise delays for the supervised models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.detectors.grouped import MAD_TO_DEVIATION, route_medians
from latewatch.operators.lookup import Lookup

# In minutes. Avoids division by zero for a route that nearly always reports the same delay.
_MIN_SPREAD = 0.25


class RouteNorms:
    """Per-route median delay and scaled MAD of the training events, both robust to incidents."""

    def __init__(self, training_df: DataFrame):
        self._routes = Lookup(route_medians(training_df), "route")
        median_exprs = (
            F.percentile_approx(name, 0.5) for name in ("route_median", "route_mad")
        )
        self._typical_median, self._typical_mad = self._routes.table.agg(
            *median_exprs
        ).first()

    def add_to(self, events_df: DataFrame) -> DataFrame:
        """Add ``usual`` and ``spread``. Unseen routes fall back to the medians across routes."""
        median = F.coalesce("route_median", F.lit(self._typical_median or 0.0))
        scaled_mad = (
            F.coalesce("route_mad", F.lit(self._typical_mad or 0.0)) * MAD_TO_DEVIATION
        )
        return self._routes.join(events_df).select(
            *events_df.columns,
            median.alias("usual"),
            F.greatest(scaled_mad, F.lit(_MIN_SPREAD)).alias("spread"),
        )
