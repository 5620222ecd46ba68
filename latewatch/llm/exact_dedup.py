"""Exact deduplication by content-defined chunk recipes, in built-in functions only.

A text is cut where its own bytes say so. Distinct chunks get short identifiers, which are verified
to be unambiguous, and a text's recipe is the list of its chunks' identifiers. Texts are therefore
equal exactly when their recipes are. A chunk is shuffled at most once, and a document never.
"""

import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.rows import id_sort_key, filter_and_deduplicate, row_key
from latewatch.llm.skew import with_group_totals
from latewatch.workspace import checkpoint

# The characters that a comparison ignores.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_SHA256_BYTES = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Where chunks end: after ``window`` bytes that each lie in their own half of all byte values.

    That happens about once in ``2 ** window`` bytes and depends on nothing further away, so texts
    that share a passage soon cut it at the same places. The lead bytes of UTF-8 hardly vary and
    are passed over. Where a monotonous text has no such place, half the window will do.
    """

    min_bytes: int = 256
    max_bytes: int = 8192
    window: int = 9

    def cut(self, text: Column) -> Column:
        """The chunks of the text's UTF-8 form, each a string with one character per byte."""
        halves = (
            random.Random(place).sample(range(256), 128) for place in range(self.window)
        )
        tests = [
            r"[\xc0-\xff]?+[" + "".join(rf"\x{b:02x}" for b in half) + "]"
            for half in halves
        ]
        anchor = "".join(tests)
        spare = "".join(tests[: self.window // 2])
        body = f".{{{self.min_bytes},{self.max_bytes - 2 * self.window}}}"
        rest = rf".{{1,{self.max_bytes}}}+\z"
        longest = f".{{{self.max_bytes}}}"
        chunk = f"(?s){body}?{anchor}|{rest}|{body}{spare}|{longest}"
        return F.regexp_extract_all(
            F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(chunk), 0
        )


class ChunkStore:
    """The distinct chunks of a corpus, and each document's recipe.

    Identifiers start as the first ``id_bytes`` of a chunk's SHA-256. Chunks are deduplicated by
    their content, and while two of them share an identifier all identifiers are made longer.
    """

    def __init__(
        self,
        docs: DataFrame,
        chunking: ChunkingConfig = ChunkingConfig(),
        id_bytes: int = 12,
    ):
        text = F.coalesce("text", F.lit(""))
        bare = reduce(
            lambda rest, space: F.replace(rest, F.lit(space)), WHITE_SPACE, text
        )
        texts = docs.select(
            row_key(), F.length(text).alias("n_chars"), bare.alias("bare")
        )
        self._texts = texts.withColumn("chunks", chunking.cut(F.col("bare")))
        self._chunks = texts.select(
            F.explode(chunking.cut(F.col("bare"))).alias("chunk")
        )
        self.id_bytes = id_bytes
        while self.chunks().groupBy("chunk_id").count().filter("count > 1").count():
            if self.id_bytes >= _SHA256_BYTES:
                raise RuntimeError("Two different chunks have the same SHA-256.")
            self.id_bytes *= 2

    def chunks(self) -> DataFrame:
        """``chunk_id`` and ``content`` of each distinct chunk."""
        return self._chunks.distinct().select(
            self._identify(F.col("chunk")).alias("chunk_id"),
            F.encode("chunk", "ISO-8859-1").alias("content"),
        )

    def recipes(self) -> DataFrame:
        """Per row, the ``recipe`` whose chunks spell its text without white space."""
        return self._texts.select(
            "row_key",
            "n_chars",
            F.sha2("bare", 256).alias("text_sha256"),
            F.transform("chunks", self._identify).alias("recipe"),
        )

    def _identify(self, chunk: Column) -> Column:
        return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * self.id_bytes))


def find_duplicates(store: ChunkStore) -> DataFrame:
    """Group the texts that are equal once all ASCII white space is deleted.

    Returns, for every row, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the text without white space. The longest original text of a group is kept,
    then the smallest id; a null id comes last. Null, empty and blank texts form one group. Repeated
    rows all count in ``group_size`` and share their verdict. Texts of any length are compared
    whole, other columns are ignored, and no rows give no rows.
    """
    return _mark_rows_to_keep(store).select(
        F.col("row_key.id").alias("doc_id"),
        F.col("best.row_key.id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """The rows that ``find_copies`` keeps, with all their columns. Of repeated rows, one stays."""
    verdicts = _mark_rows_to_keep(ChunkStore(docs, chunking)).groupBy("row_key", "kept")
    return filter_and_deduplicate(
        docs, row_key(), verdicts.agg(F.count("*").alias("repeats"))
    )


def _mark_rows_to_keep(store: ChunkStore) -> DataFrame:
    grouped = with_group_totals(
        checkpoint(store.recipes()),
        ["recipe"],
        "row_key",
        group_size=(F.sum, F.lit(1)),
        best=(F.min, id_sort_key(-F.col("n_chars"))),
    )
    return grouped.withColumn("kept", F.col("row_key") == F.col("best.row_key"))
