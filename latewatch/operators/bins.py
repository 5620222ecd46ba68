"""Histogram summaries whose size is bounded regardless of row count."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bins have the minimum width at the origin and grow by 0.01% per bin, so values within
# +/-1,440 minutes (one day) fall into fewer than 60,000 bins.
_MIN_BIN_WIDTH = 0.01
_BIN_GROWTH_RATE = 1e-4

Bins = dict[str, np.ndarray]


def bin_moments(
    df: DataFrame, keys: Sequence[str], value: str, origin: Column | float = 0.0
) -> DataFrame:
    """Bin finite values per key and compute ``n``, ``mean``, ``variance``, ``low`` and ``high``.

    The moments are exact, so they can be combined exactly across bins. No bin contains values
    both above and below ``origin``.
    """
    offset = F.col(value) - origin
    bin_index = F.signum(offset) * F.ceil(
        F.log1p(F.abs(offset) * (_BIN_GROWTH_RATE / _MIN_BIN_WIDTH)) / _BIN_GROWTH_RATE
    )
    return df.groupBy(*keys, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )


def fit_to_bins(
    bins_df: DataFrame, key: str, fit_func: Callable[[Bins], tuple], schema: StructType
) -> DataFrame:
    """Return one row per ``key`` by applying ``fit_func`` to its columns, sorted by ``bin``."""
    arrow_schema = to_arrow_schema(schema)

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("bin")
        result = fit_func({name: table[name].to_numpy() for name in table.column_names})
        return pa.table([[value] for value in result], schema=arrow_schema)

    # The data is small but expensive to fit, so stop Spark from coalescing it into one partition.
    repartitioned_df = bins_df.repartition(
        bins_df.sparkSession.sparkContext.defaultParallelism, key
    )
    return repartitioned_df.groupBy(key).applyInArrow(fit_group, schema)
