"""Arrow and NumPy helpers for text operators that run on executors."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_SLICE_BYTES = 2 * 1024 * 1024
_BYTES_PER_ROW = 1024


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` maps to ``codes[bounds[i] : bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def nondeterministic_arrow_udf(
    func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that the optimiser won't inline into filters and projections."""
    return F.arrow_udf(func, return_type).asNondeterministic()


def broadcast(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object along with its code, so executors don't need the package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(obj)))


@dataclass(frozen=True)
class _PickledByValue:
    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    bounds = np.append(0, np.cumsum(is_word))[offsets - offsets[0]]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), bounds)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return 64-bit hashes that are stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(values, hash_key=f"{seed:016d}", categorize=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    return pd.util.hash_array(values.astype(np.uint64))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield array slices of a few megabytes to bound memory usage. Texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting a few megabytes at a time."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def iter_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of a few megabytes, estimating row size from ``payload_field``."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row.get(payload_field) or b"") + _BYTES_PER_ROW
        if buffered_bytes >= _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
