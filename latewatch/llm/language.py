"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. Each document is
assigned the language whose profile has the smallest out-of-place distance from its own.
"""

import sys
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.llm.arrays import broadcast, nondeterministic_arrow_udf, iter_slices
from latewatch.llm.rows import wrap_in_struct

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_CODE_BITS = 21
_CHUNK_CHARS = 250_000
_PREDICTION_TYPE = pa.struct({"language": pa.string(), "score": pa.float64()})

# Distinct n-grams in ascending order, each packed into one integer, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks as a ``grams`` by ``languages`` matrix, where ``size`` marks a missing rank."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    letters: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, size: int = 1000, max_languages: int = 200
    ) -> "LanguageProfiles":
        """Build a profile of the ``size`` most frequent n-grams in ``text`` for each ``lang``.

        Rows with no language or no letters are ignored, and duplicate rows count each time.
        Frequency ties are broken by length, then alphabetically. The profiles are broadcast, so
        exceeding ``max_languages`` raises ``ValueError``.
        """
        letter_table = _build_letter_table()
        letter_table_bc = broadcast(docs.sparkSession, letter_table)
        labelled = docs.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        ).dropna()
        counts = labelled.filter(F.col("lang") != UNDETERMINED).mapInArrow(
            lambda batches: _count_by_language(batches, letter_table_bc.value),
            "lang string, gram bigint, count bigint",
        )
        rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
        top_grams = (
            counts.groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .select("lang", "gram", F.row_number().over(rank_window).alias("rank"))
            .filter(F.col("rank") <= size)
            .limit(size * max_languages + 1)
            .toArrow()
        )
        languages, lang_idx = np.unique(
            top_grams["lang"].to_numpy(), return_inverse=True
        )
        if len(languages) > max_languages:
            raise ValueError(f"The documents name more than {max_languages} languages.")
        grams, gram_idx = np.unique(top_grams["gram"].to_numpy(), return_inverse=True)
        ranks = np.full((len(grams), len(languages)), size, np.min_scalar_type(size))
        ranks[gram_idx, lang_idx] = top_grams["rank"].to_numpy() - 1
        return cls(languages.tolist(), grams, ranks, size, letter_table)

    def identify(
        self, spark: SparkSession, text: Column, document_grams: int = 300
    ) -> Column:
        """Return a struct of the predicted ``language`` and its ``score``, based only on the text.

        The score ranges from 0 (no n-grams in common) to 1 (identical ranking). Ties are broken by
        language name. Texts are never truncated. The language is ``und``, with score 0, if the text
        is null or has no letters, or if there are no profiles.
        """
        profiles_bc = broadcast(spark, self)

        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = [
                profiles_bc.value._nearest(text.as_py() or "", document_grams)
                for text in texts
            ]
            return pa.array(predictions, _PREDICTION_TYPE)

        return nondeterministic_arrow_udf(
            predict_language, "language string, score double"
        )(text.cast("string"))

    def keep_recognised(
        self,
        docs: DataFrame,
        allowed: Collection[str] | None = None,
        min_score: float = 0.1,
    ) -> DataFrame:
        """Filter to rows in an ``allowed`` language (default: any learned), keeping all columns.

        Texts with no letters or a score below ``min_score`` are dropped. If there are no profiles
        and ``allowed`` is None, only texts with no letters are dropped. Rows are evaluated
        independently, so duplicates get the same result. Other columns may be null or have any
        name, and empty input produces empty output.
        """
        if not self.languages and allowed is None:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        prediction = self.identify(docs.sparkSession, F.col("text")).alias("guess")
        is_allowed = F.col("guess.language").isin(
            list(self.languages if allowed is None else allowed)
        )
        filtered = wrap_in_struct(docs, prediction).filter(
            is_allowed & (F.col("guess.score") >= min_score)
        )
        return filtered.select("row.*")

    def _nearest(self, text: str, document_grams: int) -> tuple[str, float]:
        grams, counts = _count_ngrams(text, self.letters)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        top_grams = grams[
            np.argsort(-counts, kind="stable")[: min(document_grams, self.size)]
        ]
        gram_idx = self.grams.searchsorted(top_grams).clip(max=len(self.grams) - 1)
        ranks = self.ranks[gram_idx].astype(np.int64)
        in_profile = (self.grams[gram_idx] == top_grams)[:, None] & (ranks < self.size)
        rank_diffs = np.abs(ranks - np.arange(len(top_grams))[:, None])
        distances = np.where(in_profile, rank_diffs, self.size).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            len(top_grams) * self.size
        )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps all else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else _SPACE_CODE_POINT for c in characters],
        np.uint32,
    )


def _count_ngrams(text: str, letter_table: np.ndarray) -> NgramCounts:
    """Count character n-grams within words, each padded with a space at both ends."""
    text, total = f" {text}  ", None
    for start in range(0, len(text) - 2, _CHUNK_CHARS):
        chunk = text[start : start + _CHUNK_CHARS + 2].encode("utf-32-le")
        codes = letter_table.take(np.frombuffer(chunk, np.uint32)).astype(np.int64)
        is_letter = codes != _SPACE_CODE_POINT
        first, second = is_letter[:-2], is_letter[1:-1]
        bigrams = codes[:-2] << _CODE_BITS | codes[1:-1]
        trigrams = bigrams << _CODE_BITS | codes[2:]
        grams = np.concatenate(
            [codes[:-2][first], bigrams[first | second], trigrams[second]]
        )
        counts = np.unique(grams, return_counts=True)
        total = counts if total is None else _add([total, counts])
    return total


def _add(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    grams, counts = map(np.concatenate, zip(*partial_counts))
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse, counts).astype(np.int64)


def _count_by_language(
    batches: Iterator[pa.RecordBatch], letter_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            joined = (" ".join(chunk.to_pylist()) for chunk in iter_slices(texts))
            grams, counts = _add(_count_ngrams(text, letter_table) for text in joined)
            columns = [pa.repeat(language, len(grams)), grams, counts]
            yield pa.record_batch(columns, names=["lang", "gram", "count"])
