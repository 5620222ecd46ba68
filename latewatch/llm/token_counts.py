"""Token counts per document and per section, from a single encoding of the full text.

Tokens can span section boundaries, so encoding sections separately would count tokens that the
model never sees. Instead, each document is encoded once, token character spans are matched to
section intervals, and an attribution rule assigns each boundary-crossing token to one section.
Section counts therefore sum to the document count.
"""

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from latewatch.llm.arrays import broadcast, nondeterministic_arrow_udf

# Assigns a boundary-crossing token to the section containing its first character, its last
# character, or most of its characters (ties go to the earlier section).
AttributionRule = Literal["first", "last", "largest"]

# The pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# A run of about a million whitespace characters overflows the encoder's stack, unless it is at the
# end of the input.
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = rf"(?<!\s)(\s{{{_LONG_WHITESPACE_CHARS},}})(?!\S)"

_SECTION_TYPE = pa.struct(
    {"name": "string", "start": "int64", "end": "int64", "n_tokens": "int64"}
)
_TOKEN_COUNTS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "n_unassigned": pa.int64(),
        "sections": pa.list_(_SECTION_TYPE),
    }
)


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a file with a base64 token and a rank on each line."""

    def __init__(self, ranks_path: str):
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            Path(ranks_path).name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._byte_lengths[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token starts and ends in code points. Tokens within a character share its span."""
        chunks = (
            regex.split(_LONG_WHITESPACE_PATTERN, text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else [text]
        )
        tokens = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in chunks
        ]
        lengths = self._byte_lengths[np.concatenate(tokens)]
        ends = np.cumsum(lengths)
        if text.isascii():
            return ends - lengths, ends
        byte_to_char = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return byte_to_char[ends - lengths] - 1, byte_to_char[ends - 1]


def line_sections(text: Column) -> Column:
    """Return one section per line, including its line break, named by line number."""
    lines = F.regexp_extract_all(text, F.lit(r"[^\n]*+\n|[^\n]++"), 0)
    return F.transform(
        lines, lambda line, index: _section((index + 1).cast("string"), line)
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, including its trailing separator.

    Null fields are treated as empty.
    """
    parts = [F.concat_ws("", field, F.lit(separator)) for field in fields[:-1]]
    parts.append(F.concat_ws("", fields[-1]))
    return F.concat(*parts), F.array(*map(_section, map(F.lit, fields), parts))


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: Column,
    sections: Column,
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, and ``sections`` with spans and token counts.

    ``sections`` lists the consecutive parts of ``text`` by ``name`` and ``length``. ``n_crossing``
    counts the boundary-crossing tokens resolved by ``rule``, and ``n_unassigned`` counts tokens
    attributed to text after the last section. Sections are truncated at the end of the text.

    Null text and null sections are treated as empty, and null or negative lengths as 0. Special
    tokens are encoded as plain text, and texts are never truncated. Rows are processed
    independently, so ids may be null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"The rule must be one of {get_args(AttributionRule)}.")
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def count_batch(texts: pa.Array, layouts: pa.Array) -> pa.Array:
        rows = (
            (text.as_py() or "", layout.as_py() or [])
            for text, layout in zip(texts, layouts)
        )
        return pa.array(
            [_attribute_tokens(tokenizer_bc.value, *row, rule) for row in rows],
            _TOKEN_COUNTS_TYPE,
        )

    layout = F.array_compact(
        sections.cast("array<struct<name: string, length: bigint>>")
    )
    counts = nondeterministic_arrow_udf(
        count_batch, from_arrow_type(_TOKEN_COUNTS_TYPE)
    )(text.cast("string"), layout)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def _section(name: Column, content: Column) -> Column:
    return F.struct(name.alias("name"), F.length(content).alias("length"))


def _attribute_tokens(
    tokenizer: Tokenizer, text: str, layout: list[dict], rule: AttributionRule
) -> dict:
    lengths = [min(max(section["length"] or 0, 0), len(text)) for section in layout]
    # Section i spans bounds[i] to bounds[i + 1]; an extra section covers any remaining text.
    bounds = np.minimum(np.cumsum([0, *lengths, len(text)]), len(text))
    starts, ends = tokenizer.spans(text)
    first_section = bounds.searchsorted(starts, "right") - 1
    last_section = bounds.searchsorted(ends, "left") - 1
    crossing_indices = np.flatnonzero(first_section != last_section)

    assigned_section = last_section if rule == "last" else first_section
    if rule == "largest":
        for i in crossing_indices:
            clipped_bounds = bounds[first_section[i] : last_section[i] + 2].clip(
                starts[i], ends[i]
            )
            assigned_section[i] += np.diff(clipped_bounds).argmax()

    *counts, num_unassigned = np.bincount(
        assigned_section, minlength=len(layout) + 1
    ).tolist()
    names = (section["name"] for section in layout)
    offsets = bounds.tolist()
    return {
        "n_tokens": len(starts),
        "n_crossing": len(crossing_indices),
        "n_unassigned": num_unassigned,
        "sections": list(zip(names, offsets, offsets[1:], counts)),
    }
