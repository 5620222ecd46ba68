"""Date and time arithmetic on wall-clock timestamps.

Events use local time without a time zone, and every day has 24 hours. ``date_format``,
``date_trunc`` and ``timestampdiff`` convert such values through the session time zone, which shifts
timestamps around daylight saving transitions. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latewatch.functions.columns import as_column
from latewatch.functions.numbers import floor_divide

# Hours of the day that count as the morning and evening peaks.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day(ts: Column | str) -> Column:
    return as_column(ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing ``ts``."""
    return F.trunc(day(ts), "week")


def is_rush_hour(ts: Column | str) -> Column:
    return F.hour(ts).isin(*RUSH_HOURS)


def hour_number(ts: Column | str) -> Column:
    """Return whole wall-clock hours since the epoch, so consecutive hours differ by one."""
    return F.unix_date(day(ts)).cast("long") * 24 + F.hour(ts)


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert an ``hour_number`` value to the timestamp at the start of that hour."""
    return F.expr(_EPOCH) + as_column(epoch_hour) * F.expr("INTERVAL 1 HOUR")


def micros(ts: Column | str) -> Column:
    """Return wall-clock microseconds since the epoch."""
    return F.call_function(
        "div", as_column(ts) - F.expr(_EPOCH), F.expr("INTERVAL 1 MICROSECOND")
    )


def time_slot(ts: Column | str, length_minutes: int) -> Column:
    """Return the index of the tumbling window containing ``ts``."""
    return floor_divide(micros(ts), length_minutes * MICROS_PER_MINUTE)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (micros(end) - micros(start)) / MICROS_PER_SECOND


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes for timestamp arithmetic and comparisons."""
    return F.make_dt_interval(mins=F.lit(count))


def parse_datetime_strict(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast text to a date or timestamp if it fully matches ``pattern`` and is valid, else null.

    Spark's built-in cast also accepts padding, missing components, time zones and the year 0.
    """
    text = as_column(text)
    return F.when(text.rlike(rf"^(?!0000){pattern}\z"), text.try_cast(data_type))
