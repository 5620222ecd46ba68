"""Read files of any size as byte streams on executors, using Spark's built-in file sources.

The binary source loads a file as a single value. The text source instead returns it in chunks,
split on a separator that this module restores. Hadoop's pass-through codec disables input splits
and decompression, so a single task reads all of the file's bytes, in order and unchanged.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.arrays import iter_rows

# Occurs about once every 64 KiB in compressed data.
_SEPARATOR = b"\r\n"
_PASS_THROUGH = "org.apache.hadoop.io.compress.PassthroughCodec"

# Config keys for the codec's file extension, in plain Hadoop and in Spark's shaded Hadoop client.
_SUFFIX_SETTINGS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def read_file_chunks(
    spark: SparkSession, path: str, suffixes: Sequence[str]
) -> DataFrame:
    """Read the files under ``path`` as chunks for ``iter_file_streams``. Don't shuffle in between.

    A file whose extension is not in ``suffixes`` is read as a single chunk and must be under 2 GB.
    """

    def load_chunks(
        file_format: str, column: str, predicate: Column, options: dict[str, str]
    ) -> DataFrame:
        files_df = spark.read.load(
            path, file_format, recursiveFileLookup=True, **options
        ).filter(predicate)
        chunk = F.col(column).cast("binary").alias("piece")
        return files_df.select("_metadata.file_path", "_metadata.file_size", chunk)

    extension = F.regexp_extract("_metadata.file_name", r"\.[^.]*$", 0)
    chunks_df = load_chunks("binaryFile", "content", ~extension.isin(*suffixes), {})
    for suffix in suffixes:
        options = {
            "lineSep": _SEPARATOR.decode(),
            "io.compression.codecs": _PASS_THROUGH,
        }
        options |= dict.fromkeys(_SUFFIX_SETTINGS, suffix)
        chunks_df = chunks_df.union(
            load_chunks("text", "value", extension == suffix, options)
        )
    return chunks_df


def iter_file_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader]]:
    """Yield each file's path and byte stream. Advancing to the next file discards unread bytes."""
    for (path, size), rows in groupby(
        iter_rows(batches), itemgetter("file_path", "file_size")
    ):
        yield path, io.BufferedReader(
            _ChunkStream(map(itemgetter("piece"), rows), size)
        )


class _ChunkStream(io.RawIOBase):
    """A byte stream over a file's chunks, with the separators restored.

    The file's ``size`` determines whether the last chunk had a trailing separator.
    """

    def __init__(self, chunks: Iterator[bytes], size: int):
        self._pieces = chunks
        self._left = size
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        if (chunk := next(self._pieces, None)) is None:
            return 0
        chunk = (chunk + _SEPARATOR)[: self._left]
        self._left, self._current = self._left - len(chunk), io.BytesIO(chunk)
        return self._current.readinto(buffer)
