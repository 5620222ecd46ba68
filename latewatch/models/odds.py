"""Adjusted odds ratios of an anomaly for each condition, controlling for the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import condition_indicators, event_counts, sums
from latewatch.models.logistic import fit_logistic
from latewatch.workspace import checkpoint


def odds_ratios(scored_df: DataFrame) -> DataFrame:
    """Fit an unpenalised logistic regression and return one row per condition plus the intercept.

    Raw rates would confound the conditions, for instance if it often snows on event days. The
    odds ratios are null if all events have the same ``is_anomaly`` value.
    """
    indicators = condition_indicators()
    counts_df = checkpoint(
        scored_df.filter(all_not_null("ts", "is_anomaly"))
        .groupBy(*(indicator.alias(name) for name, indicator in indicators.items()))
        .agg(*event_counts())
        .withColumn("intercept", F.lit(1))
    )
    num_events, num_anomalies = counts_df.agg(*sums("events", "anomalies")).first()
    coefficients = {}
    if 0 < num_anomalies < num_events:
        model = fit_logistic(
            counts_df, {name: F.col(name) for name in indicators}, "anomalies"
        )
        coefficients = {"intercept": model.intercept, **model.coefficients}

    term_structs = (
        F.struct(
            F.lit(term).alias("term"),
            *(
                F.sum(F.col(name) * F.col(term)).alias(name)
                for name in ("events", "anomalies")
            ),
            F.exp(F.lit(coefficients.get(term))).alias("odds_ratio"),
        )
        for term in ("intercept", *indicators)
    )
    terms_df = counts_df.agg(F.array(*term_structs).alias("terms")).select(
        F.inline("terms")
    )
    return terms_df.fillna(0, ["events", "anomalies"])
