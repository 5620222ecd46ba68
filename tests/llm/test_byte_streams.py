"""Test that chunked reads reproduce files byte for byte, using synthetic file contents."""

import random

import pyarrow as pa

from latewatch.llm.byte_streams import read_file_chunks, iter_file_streams
from tests.support import assert_same_rows

RANDOM_BYTES = random.Random(0).randbytes(2_000_000)


def test_reads_files_without_splitting_decompressing_or_decoding(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    contents = [
        RANDOM_BYTES,
        b"\r\n",
        b"\r",
        b"a\r\r\n\r\n\n",
        b"\r\na\r\n\r\n",
        b"\xff\0\r\n\xc3",
    ]
    files = {
        f"{i}{suffix}": content
        for i, content in enumerate(contents)
        for suffix in (".raw", ".raw.gz", ".other", "")
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    def reassemble_files(batches):
        for path, stream in iter_file_streams(batches):
            yield pa.record_batch(
                {"name": [path.rsplit("/")[-1]], "content": [stream.read()]}
            )

    chunks_df = read_file_chunks(spark, str(tmp_path), (".raw", ".gz"))
    assert_same_rows(
        chunks_df.mapInArrow(reassemble_files, "name string, content binary"),
        list(files.items()),
    )


def test_reads_large_file_in_small_chunks(spark, tmp_path):
    (tmp_path / "noise.gz").write_bytes(RANDOM_BYTES)
    chunks_df = read_file_chunks(spark, str(tmp_path), (".gz",))
    assert (
        chunks_df.selectExpr("max(octet_length(piece))").first()[0]
        < len(RANDOM_BYTES) / 4
    )
