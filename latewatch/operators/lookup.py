"""Many-to-one joins that broadcast or salt the lookup table based on its measured size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from latewatch.settings import BROADCAST_BYTES
from latewatch.workspace import checkpoint

_BYTES_PER_FIELD = 16
_NUM_SALT_BUCKETS = 32


class Lookup:
    """A checkpointed lookup table with one or a few rows per key.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid a shuffle. Larger tables use a salted
    join, so the rows of a skewed key are still distributed across many tasks.
    """

    def __init__(self, lookup_df: DataFrame, *keys: str):
        self.keys = list(keys)
        self.table = checkpoint(lookup_df)
        self.is_small = fits_broadcast(self.table)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup columns onto a batch or streaming ``df``. Null join keys never match."""
        if self.is_small:
            joined_df = df.join(F.broadcast(self.table), self.keys, how)
        else:
            salts = F.sequence(F.lit(0).cast("long"), F.lit(_NUM_SALT_BUCKETS - 1))
            replicated_df = self.table.withColumn("_salt", F.explode(salts))
            salted_df = df.withColumn(
                "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
            )
            joined_df = salted_df.join(
                replicated_df.hint("merge"), [*self.keys, "_salt"], how
            )
        value_cols = [name for name in self.table.columns if name not in self.keys]
        return joined_df.select(*df.columns, *value_cols)


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits in ``BROADCAST_BYTES``. This scans it, so it should be cheap to read."""
    size_bytes = (
        df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )
    return size_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    data_bytes = F.lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes += F.octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes += sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            value,
            data_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    return F.coalesce(data_bytes, F.lit(0)) + _BYTES_PER_FIELD
