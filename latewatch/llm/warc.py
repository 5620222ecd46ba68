"""Write pages to WARC archives and read them back, reassembling segmented records.

A long response is stored as an initial record and continuation records, which may be in any file.
The reader groups them by origin record id, sorts them by segment number and validates the total
length. Chunked transfer encoding is decoded last, because chunks can span segment boundaries.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from latewatch.llm import warc_format
from latewatch.llm.arrays import iter_batches, iter_rows
from latewatch.llm.byte_streams import read_file_chunks, iter_file_streams
from latewatch.llm.rows import filter_and_deduplicate, row_key
from latewatch.llm.skew import salted_join, with_group_totals
from latewatch.workspace import checkpoint

# The standard profile URI for a revisit whose payload is identical to an earlier response's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"

# Archive file extensions: the standard ones, plus the one used by Spark's text writer.
_SUFFIXES = (".warc", ".gz", ".txt")

_METADATA_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "content_type": pa.string(),
    "payload_digest": pa.string(),
    "refers_to_record": pa.string(),
    "file": pa.string(),
}
_CAPTURE_SCHEMA = pa.schema(
    {**_METADATA_FIELDS, "payload": pa.binary(), "problem": pa.string()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin_id": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
        "description": pa.struct(_METADATA_FIELDS),
    }
)
_GZIP_MEMBER_SCHEMA = pa.schema({"value": pa.binary()})


@dataclass(frozen=True)
class ArchiveLayout:
    """Limits on bytes per record block, bytes per HTTP chunk and records per file."""

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4096
    file_records: int = 4096


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page to WARC files in a new ``output_dir``, one gzip member per record.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    and the others become revisits. Null ids sort first. The header for a null id or URL is omitted,
    and control characters and spaces in URLs are percent-encoded. Rows with the same id, URL and
    HTML are written once. Payloads are never truncated, other columns are ignored, and empty input
    produces an empty archive.

    Spark commits the files, so task retries leave no duplicates. Files keep Spark's part names.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.col("url").cast("string")
    pages = pages.select(F.col("page_id").cast("long"), url, html.alias("html"))
    key = row_key("page_id", F.struct(F.isnull("url"), "url", "html"))
    is_short = F.octet_length("html") < min_revisit_bytes
    payload_key = F.struct(F.unhex(F.sha2("html", 256)), F.when(is_short, key))
    index = pages.groupBy(
        key,
        "url",
        payload_key.alias("payload_key"),
        F.unhex(F.sha1("html")).alias("sha1"),
    ).agg(F.count("*").alias("repeats"))
    index = with_group_totals(
        checkpoint(index),
        ["payload_key"],
        "row_key",
        response=(F.max, F.struct("row_key", "url")),
    )
    index = checkpoint(
        index.withColumn("kept", F.col("row_key") == F.col("response.row_key"))
    )

    responses = filter_and_deduplicate(pages, key, index).select(
        key, "url", F.col("html").cast("binary")
    )
    revisits = index.where(~F.col("kept")).select("row_key", "url", "sha1", "response")
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for page in iter_rows(batches)
            for member in _build_records(page, warc_date, layout)
        )
        return iter_batches(
            ({"value": _strip_trailing_zero(m)} for m in members),
            _GZIP_MEMBER_SCHEMA,
            "value",
        )

    members = responses.unionByName(revisits, allowMissingColumns=True)
    members = members.mapInArrow(serialise, from_arrow_schema(_GZIP_MEMBER_SCHEMA))
    writer = members.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", layout.file_records).text(
        output_dir, "none", lineSep="\0"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, returning one row per logical record.

    ``payload`` is the body for an HTTP response, null for a revisit, and otherwise the record
    block. Corrupt records are retained with a null payload and a ``problem``: ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``bad_framing``, ``wrong_digest``, or
    ``damaged_file`` for the unreadable remainder of a file. Identical segments are deduplicated.

    Each ``*.warc``, ``*.gz`` or ``*.txt`` file is streamed through a single task and can be any
    size. Files are read once for unsegmented records and once for segments, so only segments are
    shuffled and no intermediate data is persisted.
    """
    files = read_file_chunks(spark, path, _SUFFIXES)
    capture_schema = from_arrow_schema(_CAPTURE_SCHEMA)

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for record in _scan_records(batches) if record["origin_id"] is None
        )
        captures = (
            _build_capture(record["description"], record["block"]) for record in records
        )
        return iter_batches(captures, _CAPTURE_SCHEMA, "payload")

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for record in _scan_records(batches)
            if record["origin_id"] is not None
        )
        return iter_batches(records, _SEGMENT_SCHEMA, "block")

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_batches(
            (_reassemble_segments(**row) for row in iter_rows(batches)),
            _CAPTURE_SCHEMA,
            "payload",
        )

    groups = files.mapInArrow(
        read_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    ).groupBy("origin_id")
    groups = groups.agg(
        F.sort_array(F.collect_set(F.struct("number", "total_length", "block"))).alias(
            "segments"
        ),
        F.min_by("description", F.struct("number", "description.file")).alias(
            "description"
        ),
    )
    return files.mapInArrow(read_unsegmented, capture_schema).union(
        groups.mapInArrow(reassemble, capture_schema)
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` to each revisit from its response, and set ``refers_to`` to that page id.

    These are null if the response is missing from ``captures``. ``captures`` is read several times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = captures.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(F.max(F.struct("page_id", *columns)).alias("response"))
    revisits = captures.where(is_revisit)
    revisits = salted_join(
        revisits, responses, ["refers_to_record"], "record_id", "left"
    )
    response_cols = {name: F.col("response")[name] for name in columns}
    revisits = revisits.withColumns(
        {**response_cols, "refers_to": F.col("response.page_id")}
    )
    return captures.where(~is_revisit).unionByName(revisits.drop("response"), True)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as its line separator.

    For records of 16 MiB or more the separator becomes padding, which gzip readers skip.
    """
    return member.removesuffix(b"\0")


def _record_id(key: dict, segment_number: int = 1) -> str:
    name = f"{key['id']}/{key['digest']}/{segment_number}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url
    )


def _build_records(
    page: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    record_id = _record_id(page["row_key"])
    common_headers = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
    }
    sha1 = page["sha1"] or hashlib.sha1(page["html"]).digest()
    headers = {
        "WARC-Type": "revisit" if page["response"] else "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": warc_format.format_digest(sha1),
        "Page-ID": page["row_key"]["id"],
        "Content-Type": _HTTP_RESPONSE,
    }
    if response := page["response"]:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(response["row_key"])
        headers["WARC-Refers-To-Target-URI"] = _escape_header_url(response["url"])
        yield warc_format.format_record(headers, warc_format.HTTP_HEAD)
        return

    block = warc_format.build_chunked_response(page["html"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page["row_key"], segment_number),
                **common_headers,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield warc_format.format_record(
            headers, block[offset : offset + layout.segment_bytes]
        )


def _scan_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield physical records. Segments have an ``origin_id``; a corrupt file tail has no block."""
    for file, stream in iter_file_streams(batches):
        try:
            for headers, block in warc_format.parse_records(stream):
                yield _describe(headers, file) | {"block": block}
        except (ValueError, EOFError, OSError, zlib.error):
            yield {"origin_id": None, "block": None, "description": {"file": file}}


def _describe(headers: dict[str, str], file: str) -> dict:
    record_id = headers.get("warc-record-id")
    segment_number = _parse_int_header(headers, "warc-segment-number")
    return {
        "origin_id": (
            None
            if segment_number is None
            else headers.get("warc-segment-origin-id", record_id)
        ),
        "number": segment_number,
        "total_length": _parse_int_header(headers, "warc-segment-total-length"),
        "description": {
            "record_id": record_id,
            "record_type": headers.get("warc-type"),
            "page_id": _parse_int_header(headers, "page-id"),
            "url": headers.get("warc-target-uri"),
            "content_type": headers.get("content-type"),
            "payload_digest": headers.get("warc-payload-digest"),
            "refers_to_record": headers.get("warc-refers-to"),
            "file": file,
        },
    }


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = int(headers[name]) if name in headers else None
    if value and not -(2**63) <= value < 2**63:
        raise ValueError(f"{name} is out of range.")
    return value


def _reassemble_segments(
    origin_id: str, segments: list[dict], description: dict
) -> dict:
    """Validate and concatenate a record's segments, which must be distinct and sorted by number."""
    description = description | {"record_id": origin_id}
    blocks = {segment["number"]: segment["block"] for segment in segments}
    total_length = segments[-1]["total_length"]
    if len(blocks) < len(segments):
        return description | {"problem": "conflicting_segments"}
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        return description | {"problem": "missing_segment"}
    if total_length != sum(map(len, blocks.values())):
        return description | {"problem": "wrong_length"}
    return _build_capture(description, b"".join(blocks.values()))


def _build_capture(description: dict, block: bytes | None) -> dict:
    if block is None:
        return description | {"problem": "damaged_file"}
    if description["record_type"] == "revisit":
        return description
    payload = block
    if (description["content_type"] or "").startswith("application/http"):
        try:
            payload = warc_format.extract_response_payload(block)
        except ValueError:
            return description | {"problem": "bad_framing"}
    digest = warc_format.format_digest(hashlib.sha1(payload).digest())
    declared = (description["payload_digest"] or "").lower()
    if (
        declared.startswith("sha1:")
        and len(declared) == len(digest)
        and declared != digest.lower()
    ):
        return description | {"problem": "wrong_digest"}
    return description | {"payload": payload, "payload_digest": digest}
