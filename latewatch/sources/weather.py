"""Build an hourly weather lookup from saved weather archive responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.columns import all_not_null
from latewatch.schemas import HOURLY_WEATHER

# WMO present-weather codes for snow and rain. Rain includes drizzle and thunderstorms.
SNOW_CODES = (71, 73, 75, 77, 85, 86)
RAIN_CODES = (51, 53, 55, 61, 63, 65, 80, 81, 82, 95)

UNKNOWN_WEATHER = "unknown"


def classify_weather(
    snowfall: str = "snowfall",
    precipitation: str = "precipitation",
    code: str = "weather_code",
) -> Column:
    """Classify weather as ``snow``, ``rain`` or ``clear``, in that order of precedence.

    Null and NaN measurements are treated as zero.
    """

    def is_positive(amount_col: str) -> Column:
        return F.nanvl(amount_col, F.lit(0.0)) > 0

    return (
        F.when(is_positive(snowfall) | F.col(code).isin(*SNOW_CODES), "snow")
        .when(is_positive(precipitation) | F.col(code).isin(*RAIN_CODES), "rain")
        .otherwise("clear")
    )


def explode_hourly_weather(responses: DataFrame) -> DataFrame:
    """Explode each response's parallel arrays, truncated to the shortest, into classified rows."""
    arrays = [F.col("hourly")[name].alias(name) for name in HOURLY_WEATHER.names]
    min_length = F.least(*(F.array_size(array) for array in arrays))
    hours = F.posexplode(F.slice(F.arrays_zip(*arrays), 1, min_length)).alias(
        "pos", "hour"
    )
    return (
        responses.select("response_id", hours)
        .select("response_id", "pos", "hour.*")
        .withColumnRenamed("time", "time_text")
        .withColumn("weather", classify_weather())
    )


def weather_by_hour(responses: DataFrame) -> DataFrame:
    """Return the ``weather`` from the latest revision of each ``hour_key`` (YYYY-MM-DDTHH)."""
    return (
        explode_hourly_weather(responses)
        .filter(all_not_null("time_text"))
        .groupBy(F.substring("time_text", 1, len("YYYY-MM-DDTHH")).alias("hour_key"))
        .agg(F.max_by("weather", F.struct("response_id", "pos")).alias("weather"))
    )
