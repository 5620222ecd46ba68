"""Tests for the k-NN quality classifier against a brute-force reference, using synthetic junk."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latewatch.llm import quality
from latewatch.llm.quality import NeighbourClassifier
from latewatch.schemas import INT, LONG, make_schema
from tests.llm.support import (
    documents,
    make_random_words,
    rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

LABELS = make_schema(doc_id=LONG, label=INT)


def sample(seed):
    """Generate prose for even seeds and one of three kinds of junk text for odd seeds."""
    words = make_random_words(20 + seed % 50, seed, 500)
    junk_texts = {
        1: "!! ".join(words).upper(),
        3: " | ".join(words),
        5: f"{words[0]} " * 40,
    }
    return junk_texts.get(seed % 6, " ".join(words))


def score_test_documents(spark, model, docs, **score_kwargs):
    score_col = model.score(spark, F.col("text"), **score_kwargs)
    return with_conflicting_columns(documents(spark, docs)).select("doc_id", score_col)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(n, sample(n)) for n in [*range(300), 0, 1]] + [(None, "x"), (900,)]
    )
    labels = [(n, 1 - n % 2) for n in [*range(400), 0]] + [
        (None, 1),
        (2, None),
        (3, 7),
        (900, 0),
    ]
    return NeighbourClassifier.fit(
        docs_df, rows(spark, LABELS, labels), max_examples=200
    )


def test_caps_training_examples_and_classifies_unseen_texts(spark, model):
    assert len(model.labels) == len(model.vectors) == 200
    actual = collect_tuples(
        score_test_documents(
            spark, model, [(n, sample(n)) for n in range(1_000, 1_200)]
        )
    )
    assert all((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in actual)


def test_batched_scoring_matches_per_text_reference(spark, model):
    texts = [sample(n) + " " + sample(n + 1) for n in range(500, 560)]
    expected = []
    for doc_id, text in enumerate(texts):
        vector = quality._term_weights(pa.array([text]))[0] @ model.projection
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest_indices = np.argsort(similarities)[-60:]
        expected.append(
            np.average(
                model.labels[nearest_indices], weights=similarities[nearest_indices]
            )
        )
    actual = sorted(
        collect_tuples(
            score_test_documents(spark, model, enumerate(texts), neighbours=60)
        )
    )
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-4)


def test_handles_edge_case_rows(spark, model):
    long_junk = sample(0) + " SPAM!!" * 500_000
    docs = [(1, None), (2, " \n"), (None, sample(2)), (3, long_junk), (3, long_junk)]
    actual = [
        (doc_id, round(score))
        for doc_id, score in collect_tuples(score_test_documents(spark, model, docs))
    ]
    assert actual == [(1, 0), (2, 0), (None, 1), (3, 0), (3, 0)]


def test_score_includes_all_tied_neighbours(spark):
    docs = [(n, "same text") for n in range(4)]
    labels = enumerate([1, 0, 0, 0])
    model = NeighbourClassifier.fit(documents(spark, docs), rows(spark, LABELS, labels))
    assert_same_rows(
        score_test_documents(spark, model, docs[:1], neighbours=1), [(0, 0.25)]
    )


def test_non_empty_text_gets_neutral_score_without_labels(spark):
    docs = [(1, "some text"), (2, "")]
    model = NeighbourClassifier.fit(documents(spark, docs), rows(spark, LABELS, []))
    assert_same_rows(score_test_documents(spark, model, docs), [(1, 0.5), (2, 0.0)])
