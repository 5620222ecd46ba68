"""Finite-value checks, and percentages and means with half-up decimal rounding.

Reports round half away from zero in decimal: 23 of 80 is 28.8 percent, and the mean of 3.1 and
3.2 is 3.2. Floating point rounds such cases incorrectly, and its sums depend on row order, so
this module uses integer arithmetic.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from latewatch.functions.columns import as_column
from latewatch.schemas import DOUBLE, LONG, make_schema

_EXACT_PLACES = 9
_MAX_EXACT_MAGNITUDE = 1e9
_INTEGER_DECIMAL_TYPE = "decimal(20,0)"

MEAN_TERMS_SCHEMA = make_schema(n=LONG, exact=DecimalType(30, 0), outsized=DOUBLE)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN; return null for null.

    The comparison excludes NaN because Spark orders it above infinity.
    """
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range ``[low, high]``. The value must not be null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def fast_round(value: Column | str, places: int) -> Column:
    """Round a computed value half away from zero, avoiding the decimal conversion in ``round``.

    The result can differ from ``round`` only for values within floating-point error of a tie.
    """
    value, scale = as_column(value), 10.0**places
    rounded = F.rint(value * (scale + 2 * math.ulp(scale))) / scale + 0.0
    return F.when(F.abs(value) < 2**50 / scale, rounded).otherwise(value)


def floor_divide(value: Column | str, divisor: int) -> Column:
    """Compute ``floor(value / divisor)`` for a bigint without floating-point precision loss."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def _divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero. Return null unless the divisor is positive."""
    adjusted = dividend * 2 + F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.when(divisor > 0, F.call_function("div", adjusted, divisor * 2))


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``100 * count / total`` to one decimal place, or null if ``total`` is 0."""
    return _divide_rounded(as_column(count) * 1000, as_column(total)) / 10


def mean_term(value: Column | str) -> Column:
    """Build one row's partial aggregate for a mean of finite values.

    Values use fixed point with nine decimal places. Those too large for it stay in floating point.
    """
    value = as_column(value)
    in_range = F.abs(value) < _MAX_EXACT_MAGNITUDE
    return F.struct(
        is_finite(value).cast("long").alias("n"),
        F.when(
            in_range,
            F.rint(value * 10**_EXACT_PLACES).cast("long").cast(_INTEGER_DECIMAL_TYPE),
        ).alias("exact"),
        F.when(~in_range, finite_or_null(value)).alias("outsized"),
    )


def sum_mean_terms(terms: Column | str) -> Column:
    """Return an aggregate that sums ``mean_term`` values or merges their partial sums."""
    terms = as_column(terms)
    return F.struct(
        *(
            F.sum(terms[f.name]).cast(f.dataType).alias(f.name)
            for f in MEAN_TERMS_SCHEMA
        )
    )


def mean(terms: Column | str) -> Column:
    """Return the unrounded mean from summed terms, or null if there were no finite values."""
    terms = as_column(terms)
    exact_sum = (
        F.coalesce(terms["exact"].cast("double"), F.lit(0.0)) / 10**_EXACT_PLACES
    )
    return F.try_divide(
        exact_sum + F.coalesce(terms["outsized"], F.lit(0.0)), terms["n"]
    )


def rounded_mean(terms: Column | str, places: int) -> Column:
    """Return the mean from summed terms to ``places`` decimals, or null if no value was finite."""
    terms = as_column(terms)
    divisor = terms["n"].cast(_INTEGER_DECIMAL_TYPE) * 10 ** (_EXACT_PLACES - places)
    exact_mean = _divide_rounded(terms["exact"], divisor) / 10**places
    return F.when(terms["outsized"].isNull(), exact_mean).otherwise(
        F.round(mean(terms), places)
    )
