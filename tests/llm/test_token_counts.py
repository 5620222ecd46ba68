"""Tests for token spans against a reference tokenizer, and for tokens that span sections."""

import os
import random
from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

from latewatch.llm.queries import VOCABULARY_FILE
from latewatch.llm.token_counts import (
    Tokenizer,
    count_tokens,
    concat_fields_with_sections,
    line_sections,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

TEXT_FRAGMENTS = "the, quick,n't,  ,\n,\n\n,12,\xe9,車,\U0001f600,<|endoftext|>".split(
    ","
)
TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed)) for seed in range(60)
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def offsets():
    path = os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE.replace("tiktoken", "json")
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    reference_tokenizer.post_processor = tokenizers.processors.ByteLevel(
        trim_offsets=False
    )
    return lambda text: reference_tokenizer.encode(
        text, add_special_tokens=False
    ).offsets


def test_spans_match_reference_tokenizer(tokenizer, offsets):
    for text in [*TEXTS, "a" + "\n" * 100_001 + " b"]:
        assert list(zip(*tokenizer.spans(text))) == offsets(text)


@pytest.mark.parametrize(
    ("rule", "choose"),
    [
        ("first", min),
        ("last", max),
        ("largest", lambda section_ids: Counter(section_ids).most_common()[0][0]),
    ],
)
def test_rule_assigns_each_token_to_one_section(
    spark, tokenizer, offsets, rule, choose
):
    lengths = [2, 0, 1, 3, 7, 1, 1, 12, 30]
    section_by_offset = [
        section_id
        for section_id, length in enumerate([*lengths, 999])
        for _ in range(length)
    ]
    sections_col = F.transform(
        F.lit(lengths), lambda length: F.struct(F.lit("part"), length)
    )
    expected = []
    for doc_id, text in enumerate(TEXTS):
        token_sections = [section_by_offset[start:end] for start, end in offsets(text)]
        counts, crossing_count = Counter(map(choose, token_sections)), sum(
            len(set(ids)) > 1 for ids in token_sections
        )
        expected.append(
            (
                doc_id,
                len(token_sections),
                crossing_count,
                counts[9],
                [counts[n] for n in range(9)],
            )
        )
    docs_df = documents(spark, enumerate(TEXTS))
    actual_df = count_tokens(docs_df, tokenizer, F.col("text"), sections_col, rule)
    assert_same_rows(
        actual_df.withColumn("sections", F.col("sections.n_tokens")), expected
    )


def test_counts_field_tokens_within_concatenated_text(spark, tokenizer):
    docs_df = documents(spark, [(1, "world peace", None, "hello")])
    actual_df = count_tokens(
        docs_df,
        tokenizer,
        *concat_fields_with_sections(["source", "text", "lang"], " "),
    )
    expected_sections = [("source", 0, 6, 1), ("text", 6, 18, 3), ("lang", 18, 18, 0)]
    assert collect_tuples(actual_df.select(F.inline("sections"))) == expected_sections


def test_handles_edge_case_rows(spark, tokenizer):
    docs = [
        (1, None),
        (2, ""),
        (None, "a\n\nb"),
        (None, "a\n\nb"),
        (3, "word\n" * 100_000),
    ]
    docs += [(4, " " * 2_000_000 + "x"), (5, "a" * 200_000)]
    text_col = F.col("text")
    docs = with_conflicting_columns(documents(spark, docs))
    actual_df = count_tokens(docs, tokenizer, text_col, line_sections(text_col))
    expected = [(1, 0, 0), (2, 0, 0), (None, 4, 3), (None, 4, 3), (3, 200_000, 100_000)]
    expected += [(4, 2_000_000, 1), (5, 50_000, 1)]
    assert_same_rows(
        actual_df.select("doc_id", "n_tokens", F.size("sections")), expected
    )
