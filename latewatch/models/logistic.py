"""Logistic regression on counts pre-aggregated by feature combination."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.workspace import checkpoint


@dataclass(frozen=True)
class LogisticFit:
    intercept: float
    coefficients: Mapping[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (features[name] * weight for name, weight in self.coefficients.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_logistic(
    counts_df: DataFrame,
    features: Mapping[str, Column],
    positives_col: str,
    reg_param: float = 0.0,
) -> LogisticFit:
    """Fit a binomial GLM to groups with ``events`` trials and ``positives_col`` successes each.

    The counts are sufficient statistics, so the result matches a fit on the raw rows without
    rescanning the events on each iteration. ``counts_df`` must not be empty.
    """
    training_df = counts_df.select(
        array_to_vector(F.array(*(x.cast("double") for x in features.values()))).alias(
            "features"
        ),
        (F.col(positives_col) / F.col("events")).alias("label"),
        F.col("events").cast("double").alias("weight"),
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=reg_param, tol=1e-6
    )
    model = regression.fit(checkpoint(training_df))
    return LogisticFit(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
