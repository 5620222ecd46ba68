"""General-purpose helpers for building query plans."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into the filter, which would re-evaluate it
    for every condition. Wrapping the expressions in a generator prevents this.
    """
    fields = (value.alias(name) for name, value in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))
