"""Build each document's set of word shingles, ordered by ascending document frequency.

Documents are hash-partitioned into slabs of bounded size. Each slab pre-aggregates its shingle
counts and shuffles them as binary packets to buckets of bounded size. Each bucket sums the counts
and returns the shingles that occur more than once. A bucket receives at most one entry per slab for
a shingle, so frequent shingles do not cause skew.

Shingles are 64-bit hashes, counted in 2 ** 32 cells per bucket. A cell collision overestimates the
frequency of both shingles, which affects their sort order but not the overlap between sets.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from latewatch.llm.arrays import hash_strings, mix64, iter_slices, split_words
from latewatch.llm.rows import row_key
from latewatch.llm.skew import num_salt_buckets

SLAB_BYTES = 8 * 1024 * 1024
BITMAP_WORDS = 8

_BYTES_PER_ROW = 128
_CELL_BITS = 32
_HASH_BITS_IN_TOKEN = 56
_RANKS_PER_DOUBLING = 3
_PACKET_SCHEMA = pa.schema(
    {
        "slab": pa.int64(),
        "bucket": pa.int64(),
        "cells": pa.binary(),
        "values": pa.binary(),
    }
)
_SHINGLE_SET_SCHEMA = (
    "row_key struct<id: bigint, digest: bigint>, repeats bigint, size bigint, "
    "fingerprint binary, tokens array<bigint>, bitmap array<bigint>"
)


def build_shingle_sets(
    docs: DataFrame,
    width: int,
    min_shared_ratio: Fraction,
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Return one row per ``row_key`` with its row count (``repeats``) and shingle set ``size``.

    ``tokens`` lists the shingles shared with other documents, in ascending order; a token's high
    bits encode the shingle's frequency rank. Each token toggles one bit of ``bitmap``, and
    identical sets have the same ``fingerprint``. All three are null unless the fraction of shared
    shingles is at least ``min_shared_ratio``.
    """
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _BYTES_PER_ROW
    )
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    num_slabs = max(
        num_salt_buckets(docs.sparkSession), math.ceil(total_bytes / slab_bytes)
    )
    texts = (
        docs.select(row_key(), F.col("text").cast("string"))
        .withColumn("slab", F.pmod(F.xxhash64("row_key"), F.lit(num_slabs)))
        .repartition("slab")
        .groupBy("slab", "row_key", "text")
        .agg(F.count("*").alias("repeats"))
    )
    counter = _ShingleFrequencyCounter(width, num_slabs, min_shared_ratio)
    packet_schema = from_arrow_schema(_PACKET_SCHEMA)
    counts = texts.toDF(*texts.columns).groupBy("slab")
    counts = counts.applyInArrow(lambda slab: counter.count(slab), packet_schema)
    ranks = counts.groupBy("bucket").applyInArrow(_rank_bucket, packet_schema)
    cogrouped = texts.groupBy("slab").cogroup(ranks.groupBy("slab"))
    return cogrouped.applyInArrow(
        lambda slab, rank_packets: counter.order(slab, rank_packets),
        _SHINGLE_SET_SCHEMA,
    )


def shingle_hashes(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Yield sorted, distinct shingle hashes per text. Texts under ``width`` words form one shingle."""
    for batch in iter_slices(texts.combine_chunks()):
        words = split_words(pc.ascii_lower(batch))
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        ngram_hashes = [word_hashes]
        for offset in range(1, width):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[offset:])
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            length = max(min(width, end - start), 1)
            shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    width: int
    buckets: int
    least_shared: Fraction

    def count(self, slab: pa.Table) -> pa.Table:
        """Count the slab's shingles per cell and return one packet of counts per bucket."""
        hashes = np.concatenate(list(shingle_hashes(slab["text"], self.width)))
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        buckets, starts = np.unique(cells >> _CELL_BITS, return_index=True)
        offsets = np.append(starts, len(cells))
        packed = (
            _pack(values.astype(np.uint32), offsets) for values in (cells, counts)
        )
        slab_ids = pa.repeat(slab["slab"][0], len(buckets))
        return pa.table([slab_ids, buckets, *packed], schema=_PACKET_SCHEMA)

    def order(self, slab: pa.Table, rank_packets: pa.Table) -> pa.Table:
        """Build the slab's shingle sets, ordered by the frequency ranks of their shared cells."""
        rank_packets = rank_packets.sort_by("bucket")
        cells, lengths = _unpack(rank_packets["cells"], np.uint32)
        cells = (
            np.repeat(rank_packets["bucket"].to_numpy(), lengths) << _CELL_BITS | cells
        )
        cells = np.append(cells, np.iinfo(np.int64).max)
        ranks = (
            _unpack(rank_packets["values"], np.uint8)[0].astype(np.int64)
            << _HASH_BITS_IN_TOKEN
        )

        sizes, fingerprints, tokens = [], [], []
        for hashes in shingle_hashes(slab["text"], self.width):
            doc_cells = self._cells(hashes)
            positions = cells.searchsorted(doc_cells)
            shared = np.flatnonzero(cells[positions] == doc_cells)
            sizes.append(len(hashes))
            if len(shared) and len(shared) >= self.least_shared * len(hashes):
                low_bits = (
                    hashes[shared] % np.uint64(2**_HASH_BITS_IN_TOKEN)
                ).astype(np.int64)
                tokens.append(np.sort(ranks[positions[shared]] | low_bits))
                fingerprints.append(
                    hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                )
            else:
                tokens.append(None)
                fingerprints.append(None)
        return pa.table(
            {
                "row_key": slab["row_key"].cast(
                    pa.struct({"id": "int64", "digest": "int64"})
                ),
                "repeats": slab["repeats"],
                "size": pa.array(sizes, pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "bitmap": pa.array(map(_parity_bitmap, tokens), pa.list_(pa.int64())),
            }
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes // np.uint64(2 ** (64 - _CELL_BITS) // self.buckets + 1)).astype(
            np.int64
        )


def _parity_bitmap(tokens: np.ndarray | None) -> np.ndarray | None:
    if tokens is None:
        return None
    num_bits = 64 * BITMAP_WORDS
    return np.packbits(np.bincount(tokens % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )


def _rank_bucket(packets: pa.Table) -> pa.Table:
    """Return each packet's cells with a total count above one, along with their frequency ranks."""
    cells, lengths = _unpack(packets["cells"], np.uint32)
    inverse = np.unique(cells, return_inverse=True)[1]
    frequency = np.bincount(inverse, _unpack(packets["values"], np.uint32)[0])[inverse]
    shared = np.flatnonzero(frequency > 1)
    ranks = (np.log2(frequency[shared]) * _RANKS_PER_DOUBLING).astype(np.uint8)
    offsets = shared.searchsorted(np.append(0, np.cumsum(lengths)))
    packed = _pack(cells[shared], offsets), _pack(ranks, offsets)
    table = pa.table(
        [packets["slab"], packets["bucket"], *packed], schema=_PACKET_SCHEMA
    )
    return table.filter(pc.greater(pc.binary_length(table["cells"]), 0))


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a zero-copy array of binary packets."""
    buffers = map(pa.py_buffer, ((offsets * values.itemsize).astype(np.int32), values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all packets and the number of values in each."""
    lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), lengths
