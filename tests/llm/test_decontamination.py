"""Test sketch-based search against brute-force containment over all item-document pairs."""

import random

import pytest

from latewatch.llm.decontamination import BenchmarkIndex
from latewatch.settings import BROADCAST_BYTES
from tests.llm.support import (
    ITEMS,
    documents,
    make_random_words,
    rows,
    shingles_of,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_finds_all_matches_across_size_partitions(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    rng = random.Random(0)
    prefix = "which of the following is true".split()
    items = [
        prefix + make_random_words(length, length)
        for length in (0, 2, 3, 6, 8, 14, 15, 30, 63, 130)
    ]
    docs = []
    for i in range(300):
        item = rng.choice(items)
        excerpt = item[: round(len(item) * rng.uniform(0.7, 1.05))]
        docs.append(
            make_random_words(rng.randrange(300), -i) + excerpt * rng.choice([1, 2])
        )

    overlaps = (
        (doc_id, item_id, len(item_shingles & shingles_of(doc)), len(item_shingles))
        for item_id, item_shingles in enumerate(map(shingles_of, items))
        for doc_id, doc in enumerate(docs)
    )
    expected = [
        (*ids, overlap / size)
        for *ids, overlap, size in overlaps
        if 5 * overlap >= 4 * size
    ]
    index = BenchmarkIndex(rows(spark, ITEMS, enumerate(map(" ".join, items))))
    assert_same_rows(
        index.matches(documents(spark, enumerate(map(" ".join, docs)))), expected
    )
    assert any(containment == 0.8 for *_, containment in expected)


def test_flags_and_removes_contaminated_edge_case_documents(spark):
    question = "What is the \xe9lan of a swallow?"
    items = [
        (2, question),
        (1, question),
        (1, question),
        (None, "Yes"),
        (3, None),
        (4, "?!"),
    ]
    contaminated_docs = [
        (1, "WHAT is,\nthe \xc9LAN of a swallow%%%"),
        (None, question),
        (2, " ".join(make_random_words(300_000)) + " " + question),
        (3, "yes."),
        (3, "yes."),
    ]
    clean_docs = [
        (4, None),
        (5, ""),
        (6, "?!"),
        (7, "yes and no"),
        (7, "yes and no"),
        (None, "no"),
    ]
    index = BenchmarkIndex(with_conflicting_columns(rows(spark, ITEMS, items)))
    docs_df = with_conflicting_columns(documents(spark, contaminated_docs + clean_docs))
    expected = [(doc_id, True, 2, 1, 1.0) for doc_id in (1, None, 2)]
    expected += [(3, True, 1, None, 1.0)] * 2
    expected += [(doc_id, False, 0, None, None) for doc_id, _ in clean_docs]
    assert_same_rows(index.verdicts(docs_df), expected)
    assert_same_rows(
        index.clean(docs_df), with_conflicting_columns(documents(spark, clean_docs))
    )


def test_long_item_fully_matches_across_block_boundaries(spark):
    item = " ".join(make_random_words(9_000))
    docs_df = documents(spark, [(1, item), (2, "one two three " + item)])
    matches_df = BenchmarkIndex(rows(spark, ITEMS, [(7, item)])).matches(docs_df)
    assert_same_rows(matches_df, [(1, 7, 1.0), (2, 7, 1.0)])


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = documents(spark, [(1, "a b c d e f")])
    assert_same_rows(BenchmarkIndex(rows(spark, ITEMS, [])).clean(docs_df), docs_df)
