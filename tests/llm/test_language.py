"""Tests for language profiles and out-of-place distance against a pure-Python reference."""

import re
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from latewatch.llm.arrays import broadcast
from latewatch.llm.language import LanguageProfiles
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows

TEXTS = {
    "de": "Der schnelle braune Fuchs springt \xfcber den faulen Hund, und die Katze schl\xe4ft.",
    "en": "The quick brown fox jumps over the lazy dog, while the other 2 cats sleep in the sun.",
}
PROFILE_SIZE = 120


def get_top_ngrams(text, limit):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def by_definition(text):
    ngrams, distances = get_top_ngrams(text, 40), []
    for language, training_text in TEXTS.items():
        profile = get_top_ngrams(training_text, PROFILE_SIZE)
        rank_diffs = (
            abs(rank - profile.index(g)) if g in profile else PROFILE_SIZE
            for rank, g in enumerate(ngrams)
        )
        distances.append((sum(rank_diffs), language))
    distance, language = min(distances)
    return language, 1 - distance / (len(ngrams) * PROFILE_SIZE)


@pytest.fixture(scope="module")
def profiles(spark):
    docs = [(None, text, language) for language, text in TEXTS.items()] * 2
    docs += [
        (1, "unlabelled"),
        (2, None, "fr"),
        (3, "123", "es"),
        (4, "unknown", "und"),
    ]
    return LanguageProfiles.learn(
        with_conflicting_columns(documents(spark, docs)), PROFILE_SIZE
    )


def test_predictions_match_reference(spark, profiles):
    long_text = "the dog " * 10_000 + "und der Hund schl\xe4ft " * 40_000
    texts = [*TEXTS.values(), "DER HUND", "the sun", "x", "車庫", long_text]
    texts_without_letters = [None, "", "12 + 34 = ?"]
    prediction_col = profiles.identify(spark, F.col("text"), document_grams=40).alias(
        "guess"
    )
    predictions_df = (
        documents(spark, enumerate(texts + texts_without_letters))
        .select(prediction_col)
        .select("guess.*")
    )
    assert profiles.languages == ["de", "en"]
    assert_same_rows(predictions_df, [*map(by_definition, texts), *[("und", 0.0)] * 3])


def test_broadcast_model_works_without_package_installed(spark, profiles, tmp_path):
    script = (
        "import pickle, sys; sys.modules['latewatch'] = None;"
        "print(pickle.load(open(sys.argv[1], 'rb'))._nearest('der Hund', 40)[0])"
    )
    broadcast_profiles = broadcast(spark, profiles)
    command = [sys.executable, "-c", script, broadcast_profiles._path]
    assert subprocess.check_output(command, cwd=tmp_path, text=True) == "de\n"


def test_keeps_only_recognised_languages(spark, profiles):
    recognised_docs = [
        (1, "the lazy cat", "de"),
        (1, "the lazy cat", "de"),
        (None, "der faule Hund"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*recognised_docs, (2, None), (3, "42"), (4, "車")])
    )
    assert_same_rows(
        profiles.keep_recognised(docs_df),
        with_conflicting_columns(documents(spark, recognised_docs)),
    )
    assert_same_rows(
        profiles.keep_recognised(docs_df, ["de"]).select("doc_id"), [(None,)]
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "42"), (3, None)])
    assert_same_rows(
        LanguageProfiles.learn(docs_df).keep_recognised(docs_df).select("doc_id"),
        [(1,)],
    )


def test_raises_when_max_languages_exceeded(spark):
    docs_df = documents(spark, [(n, "text", f"language {n}") for n in range(4)])
    with pytest.raises(ValueError, match="more than 3"):
        LanguageProfiles.learn(docs_df, max_languages=3)
