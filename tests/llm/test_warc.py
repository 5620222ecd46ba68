"""Tests for WARC round trips and the handling of deliberately corrupted records."""

import gzip
import io
import random

import pytest

from latewatch.llm import warc_format
from latewatch.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import PAGES, make_random_words, rows, with_conflicting_columns
from tests.support import assert_same_rows

LONG_TEXT = "車 ".join(make_random_words(100_000))
WARC_LIKE_PAYLOAD = "\0\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n0\r\n\r\n"


@pytest.mark.parametrize("layout", [ArchiveLayout(), ArchiveLayout(700, 33, 200)])
def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path, layout):
    cases = [
        (1, "http://a.test/\xe9", LONG_TEXT, "revisit", 3),
        (3, "http://a.test/3", LONG_TEXT, "response", None),
        (3, "http://a.test/3", LONG_TEXT, "response", None),
        (None, "http://a.test/", LONG_TEXT, "revisit", 3),
        (4, None, WARC_LIKE_PAYLOAD, "response", None),
        (5, "", None, "revisit", 6),
        (6, "x\r\nWARC-Type: y", "", "response", None),
    ]
    write_archives(
        with_conflicting_columns(rows(spark, PAGES, cases)), f"{tmp_path}/warc", layout
    )
    captures_df = resolve_revisits(
        read_archives(spark, f"{tmp_path}/warc").cache(), "payload"
    )
    escaped_urls = {"x\r\nWARC-Type: y": "x%0D%0AWARC-Type:%20y"}
    assert_same_rows(
        captures_df.select(
            "page_id", "url", "payload", "record_type", "refers_to", "problem"
        ),
        [
            (
                page_id,
                escaped_urls.get(url, url),
                (html or "").encode(),
                *record_fields,
                None,
            )
            for page_id, url, html, *record_fields in set(cases)
        ],
    )
    file_contents = [path.read_bytes() for path in (tmp_path / "warc").glob("part-*")]
    streams = (
        io.BufferedReader(io.BytesIO(gzip.decompress(content)))
        for content in file_contents
    )
    records_by_file = [list(warc_format.parse_records(stream)) for stream in streams]
    assert max(map(len, records_by_file)) <= layout.file_records
    assert (
        max(len(block) for _, block in sum(records_by_file, [])) == layout.segment_bytes
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = rows(
        spark, PAGES, [(n, "http://a.test/", "x" * (n // 2)) for n in (2, 3, 4, 5)]
    )
    write_archives(pages_df, f"{tmp_path}/warc", min_revisit_bytes=2)
    revisits_df = read_archives(spark, f"{tmp_path}/warc").filter(
        "record_type = 'revisit'"
    )
    assert_same_rows(revisits_df.select("page_id"), [(4,)])


def make_segmented_records(record_id, block, total_length=None, digest=None):
    """Split a response block into twelve WARC segment records."""
    first_headers = {"WARC-Record-ID": record_id, "WARC-Payload-Digest": digest}
    first_headers["Content-Type"] = "application/http"
    continuation_headers = {"WARC-Segment-Origin-ID": record_id}
    last_headers = continuation_headers | {
        "WARC-Segment-Total-Length": total_length or len(block)
    }
    offsets = [len(block) * i // 12 for i in range(13)]
    return [
        warc_format.format_record(
            headers | {"WARC-Segment-Number": n}, block[offsets[n - 1] : offsets[n]]
        )
        for n, headers in enumerate(
            [first_headers, *[continuation_headers] * 10, last_headers], 1
        )
    ]


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    block = warc_format.build_chunked_response(b"payload" * 9, 5)
    records = [
        *make_segmented_records("whole", block) * 2,
        *make_segmented_records("headless", block)[1:],
        *make_segmented_records("endless", block)[:-1],
        *make_segmented_records("gap", block)[::11],
        *make_segmented_records("long", block, total_length=1),
        *make_segmented_records("cut", block[:-9]),
        *make_segmented_records("altered", block, digest="sha1:" + "A" * 32),
        *make_segmented_records("forked", block),
        *make_segmented_records("forked", block.upper()),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(gzip.decompress(b"".join(records[:50])))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(records[50:]) + records[0][:30])
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("whole", b"payload" * 9, None),
            *(
                (record_id, None, "missing_segment")
                for record_id in ("headless", "endless", "gap")
            ),
            ("long", None, "wrong_length"),
            ("cut", None, "bad_framing"),
            ("altered", None, "wrong_digest"),
            ("forked", None, "conflicting_segments"),
            (None, None, "damaged_file"),
        ],
    )


def test_payload_excludes_chunk_extensions_and_trailers():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
    body = b"2;note=1\r\nab\r\nA\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    assert warc_format.extract_response_payload(headers + body) == b"ab0123456789"
    assert (
        warc_format.extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body
    )
