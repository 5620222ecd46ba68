"""Test chunk-based exact deduplication against direct text comparison."""

import hashlib
from collections import defaultdict

import pytest

from latewatch.llm.exact_dedup import (
    ChunkingConfig,
    ChunkStore,
    drop_duplicates,
    find_duplicates,
)
from latewatch.settings import BROADCAST_BYTES
from tests.llm.support import (
    documents,
    make_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

LONG_TEXT = " ".join(make_random_words(150_000))
EDGE_CASE_DOCS = [
    (1, "ab cd"),
    (2, " a\tb\r\nc\x0b\x0cd"),
    (3, "Ab cd"),
    (4, "ab\xa0cd"),
    (5, None),
    (6, ""),
    (7, " \n"),
    (9, "tie \U0001f600"),
    (8, "tie\n\U0001f600"),
    (None, "tie\t\U0001f600"),
    (None, "nameless"),
    (10, "twice"),
    (10, "twice"),
    (10, "same id, other text"),
    (11, LONG_TEXT),
    (12, LONG_TEXT + " "),
    (13, LONG_TEXT + "!"),
]


def reference_exact_dedup(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (member[2], min(group)[2], len(group), member == min(group), digest)
        for normalized_text, group in groups.items()
        for digest in [hashlib.sha256(normalized_text.encode()).hexdigest()]
        for member in group
    ]


def test_find_duplicates_matches_reference_on_edge_cases(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    assert_same_rows(
        find_duplicates(ChunkStore(docs_df)), reference_exact_dedup(EDGE_CASE_DOCS)
    )


def test_widens_chunk_ids_on_hash_collision(spark):
    docs = [(doc_id, f"text {doc_id % 600}") for doc_id in range(700)]
    store = ChunkStore(documents(spark, docs), id_bytes=1)
    assert store.id_bytes > 1
    assert_same_rows(find_duplicates(store), reference_exact_dedup(docs))


def test_recipes_reconstruct_texts_and_share_chunks_after_insertion(spark):
    body = "車\xe9".join(make_random_words(20_000))
    texts = [body, "preface" + body, "z" * 30_000]
    store = ChunkStore(documents(spark, enumerate(texts)))
    chunks_by_id = dict(collect_tuples(store.chunks()))
    recipes = [
        recipe
        for (recipe,) in collect_tuples(store.recipes().orderBy("row_key"), "recipe")
    ]
    assert [
        b"".join(map(chunks_by_id.get, recipe)).decode() for recipe in recipes
    ] == texts
    assert max(map(len, chunks_by_id.values())) <= ChunkingConfig().max_bytes
    assert len(recipes[0]) > 20 and len(set(recipes[0]) - set(recipes[1])) <= 2


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    deduplicated_df = drop_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    )
    expected_df = documents(
        spark, [EDGE_CASE_DOCS[i] for i in (1, 2, 3, 6, 8, 10, 11, 13, 15, 16)]
    )
    assert deduplicated_df.columns == with_conflicting_columns(expected_df).columns
    assert_same_rows(deduplicated_df, with_conflicting_columns(expected_df))
