"""Helpers for keying documents without their text and applying keep/drop decisions to full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.skew import broadcast_join_if_small
from latewatch.workspace import checkpoint


def row_key(id_column: str = "doc_id", content: Column | str = "text") -> Column:
    """Build a compact, non-null key from a row's ``id`` and a ``digest`` of its content.

    The digest is only needed to distinguish rows with null or duplicate ids.
    """
    key = F.struct(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(content).alias("digest")
    )
    return key.alias("row_key")


def id_sort_key(*leading_cols: Column) -> Column:
    """Build a struct holding ``row_key`` that sorts by ``leading_cols``, then id, nulls last."""
    return F.struct(
        *leading_cols, F.col("row_key.id").isNull().alias("has_no_id"), "row_key"
    )


def wrap_in_struct(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def filter_and_deduplicate(
    df: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the rows marked ``kept``, with all their columns, deduplicated by key.

    ``decisions`` has one row per ``row_key``, and ``repeats`` is the number of rows with that key.
    Only dropped or duplicated keys are joined to ``df``, and only duplicate rows are aggregated.
    """
    affected_keys = decisions.filter(~F.col("kept") | (F.col("repeats") > 1))
    affected_keys = checkpoint(affected_keys.select("row_key", "kept"))
    joined = broadcast_join_if_small(
        wrap_in_struct(df, key), affected_keys, "row_key", "left"
    )
    result = joined.filter(F.col("kept").isNull()).select("row")
    if not affected_keys.filter("kept").isEmpty():
        duplicates = joined.filter("kept").groupBy("row_key")
        deduplicated = duplicates.agg(F.min_by("row", F.to_json("row")).alias("row"))
        result = result.union(deduplicated.select("row"))
    return result.select("row.*")
