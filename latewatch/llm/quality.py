"""A k-nearest-neighbours (kNN) classifier for document quality.

Features are hashed terms: words, word shapes and shape bigrams. Latent semantic analysis, fitted on
a bounded sample of labelled texts, reduces them to a low-dimensional vector. The sample's vectors
are broadcast, and every document is compared with all of them, one block at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.arrays import (
    broadcast,
    hash_strings,
    nondeterministic_arrow_udf,
    mix64,
    iter_slices,
    split_words,
)

_TERMS_PER_KIND = 256
_NUM_TERMS = 3 * _TERMS_PER_KIND
_BLOCK_PRODUCTS = 2_000_000
_NEUTRAL_SCORE = 0.5

# Similarities closer than this are tied, so rounding error doesn't affect neighbour selection.
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NeighbourClassifier:
    """A kNN model: a ``projection`` from terms to latent space, and labelled unit ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        dimensions: int = 48,
    ) -> "NeighbourClassifier":
        """Fit on at most ``max_examples`` labelled documents, sampled by a hash of their id.

        ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other labels and null ids are ignored.
        For duplicate ids, labels are averaged and the lexicographically greatest text is used.
        Null text is treated as empty, other columns are ignored, and either table may be empty.
        """
        sampled_labels = (
            labels.select("doc_id", F.col("label").cast("double"))
            .where(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        terms_udf = nondeterministic_arrow_udf(_term_lists, "array<float>")
        examples = (
            docs.select("doc_id", F.col("text").cast("string"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .select("doc_id", "label", terms_udf("text").alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
        terms = (
            examples["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_TERMS)
        )

        idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
        tfidf = _l2_normalize(terms * idf.astype(np.float32))
        components = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))[1]
        components = components[:, ::-1][:, : min(dimensions, len(terms))]
        projection = (idf[:, None] * components).astype(np.float32)
        return cls(
            projection, _l2_normalize(terms @ projection), examples["label"].to_numpy()
        )

    def score(self, spark: SparkSession, text: Column, neighbours: int = 15) -> Column:
        """Return the mean label of the text's nearest neighbours, weighted by cosine similarity.

        Examples tied with the k-th neighbour are included. The score depends only on the full text,
        so duplicates score the same. Null or blank text scores 0. Text that is similar to no
        example, including when the training set is empty, scores 0.5.
        """
        model_bc = broadcast(spark, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            blocks = model_bc.value._vote(texts, neighbours)
            return pa.array(np.concatenate([np.empty(0), *blocks]))

        return nondeterministic_arrow_udf(score_batch, "double")(text.cast("string"))

    def _vote(self, texts: pa.Array, neighbours: int) -> Iterator[np.ndarray]:
        block_rows = max(1, _BLOCK_PRODUCTS // max(len(self.labels), 1))
        for terms in map(_term_weights, iter_slices(texts)):
            for block in np.split(terms, range(block_rows, len(terms), block_rows)):
                scores = np.where(block.any(axis=1), _NEUTRAL_SCORE, 0.0)
                if len(self.labels):
                    votes, weights = self._tally(
                        _l2_normalize(block @ self.projection), neighbours
                    )
                    np.divide(votes, weights, out=scores, where=weights > 0)
                yield scores

    def _tally(
        self, block: np.ndarray, neighbours: int
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = block @ self.vectors.T
        k = min(neighbours, len(self.labels))
        cutoff = np.partition(cosines, -k, axis=1)[:, -k, None]
        nearest_idx = np.flatnonzero(
            cosines >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        row_idx, example_idx = np.divmod(nearest_idx, len(self.labels))
        weights = cosines[row_idx, example_idx].astype(np.float64)
        votes = np.bincount(row_idx, weights * self.labels[example_idx], len(block))
        return votes, np.bincount(row_idx, weights, len(block))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _term_lists(texts: pa.Array) -> pa.Array:
    weights = [row for chunk in iter_slices(texts) for row in _term_weights(chunk)]
    return pa.array(weights, pa.list_(pa.float32()))


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-root-scaled term frequencies, one row per text."""
    words = split_words(texts)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    is_first_word = np.diff(text_idx, prepend=-1) > 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(is_first_word, np.uint64(0), np.roll(values, 1))

    word_hash = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    bigram_hash = mix64(lag(word_hash) + text_idx.astype(np.uint64)) + word_hash
    repeat_flags = pd.Index(bigram_hash).duplicated() + 2 * (
        word_hash == lag(word_hash)
    )
    shape_hash = mix64(
        _hash_word_shapes(words.vocabulary)[words.codes]
        + repeat_flags.astype(np.uint64)
    )
    features = (word_hash, shape_hash, mix64(lag(shape_hash)) + shape_hash)

    num_bins = len(texts) * _TERMS_PER_KIND
    offset = text_idx * _TERMS_PER_KIND
    terms = (
        (hashes % np.uint64(_TERMS_PER_KIND)).astype(np.int64) for hashes in features
    )
    counts = [
        np.bincount(offset + term, minlength=num_bins).reshape(len(texts), -1)
        for term in terms
    ]
    return np.sqrt(np.hstack(counts).astype(np.float32))


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's case, character class, length bucket and trailing symbol."""
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1).dictionary_encode()
    symbols = pc.if_else(
        pc.utf8_is_alnum(last_chars.dictionary), "", last_chars.dictionary
    )
    shape_bits = np.digitize(pc.utf8_length(vocabulary).to_numpy(), (5, 20))
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shape_bits = 2 * shape_bits + predicate(vocabulary).to_numpy(
            zero_copy_only=False
        )
    return hash_strings(symbols)[last_chars.indices.to_numpy()] + mix64(shape_bits)
