"""Serialisation and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNKED_HEADER_PATTERN = rb"(?im)^transfer-encoding:.*\bchunked\s*$"
_CHUNK_SIZE_PATTERN = rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n"


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)
    return gzip.compress(record, compresslevel=1, mtime=0)


def parse_records(archive: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and block from a plain or gzipped archive."""
    stream = (
        gzip.GzipFile(fileobj=archive)
        if archive.peek().startswith(_GZIP_MAGIC)
        else archive
    )
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record must begin with its version.")
        headers = _parse_headers(stream)
        length = int(headers.get("content-length", ""))
        block = stream.read(length) if 0 <= length < 2**31 else b""
        if len(block) != length:
            raise ValueError("A record is not as long as it says.")
        yield headers, block


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join([HTTP_HEAD, *encoded_chunks, b"0\r\n\r\n"])


def extract_response_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, without chunk sizes, chunk extensions or trailers."""
    head, separator, body = response.partition(b"\r\n\r\n")
    if not separator:
        raise ValueError("The response's headers never end.")
    if not re.search(_CHUNKED_HEADER_PATTERN, head):
        return body
    chunks = []
    offset = 0
    size_pattern = re.compile(_CHUNK_SIZE_PATTERN)
    while size_match := size_pattern.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise ValueError("The response's chunks are cut off or malformed.")
