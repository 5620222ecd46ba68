"""Tests for source mixing: per-source targets, epochs and weighted sampling."""

import math

import pytest
from pyspark.sql import functions as F

from latewatch.llm.mixing import Mixture, cyclic_weights
from latewatch.schemas import DOUBLE, STRING, make_schema
from latewatch.settings import BROADCAST_BYTES
from tests.llm.support import documents, rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def make_corpus_df(spark, **source_counts):
    """Build ``19 * count`` documents per source, each with 1 to 19 words (10 on average)."""
    sources = [
        source for source, count in source_counts.items() for _ in range(19 * count)
    ]
    docs = [
        (n, "word " * (1 + n % 19), "en", source) for n, source in enumerate(sources)
    ]
    return documents(spark, docs)


def make_weights_df(spark, *source_weights):
    return rows(spark, make_schema(source=STRING, weight=DOUBLE), source_weights)


def test_weights_are_assigned_to_sources_in_code_point_order(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = ["", "Z", "a", "src10", "src2", "￿", "\U0001f600", None]
    docs_df = documents(spark, [(1, "x", "en", source) for source in sources * 2])
    assert_same_rows(
        cyclic_weights(docs_df, [5, 2, 1]), list(zip(sources, [5.0, 2.0, 1.0] * 3))
    )


def test_small_source_shortfall_is_redistributed(spark):
    docs_df = make_corpus_df(spark, a=1, b=5, c=24)
    allocation_pdf = (
        Mixture(docs_df, cyclic_weights(docs_df, [5, 2, 1])).allocation().toPandas()
    )
    by_source = allocation_pdf.groupby("source")
    assert list(by_source.target.first()) == pytest.approx([570, 2_850, 2_280])
    assert (abs(by_source.taken.sum() - by_source.target.first()) <= 19 / 2).all()
    assert [set(copies) for _, copies in by_source.copies] == [{3}, {3}, {0, 1}]


def test_sampling_matches_sorted_cumulative_sum_regardless_of_partitioning(
    spark, configure
):
    docs_df = make_corpus_df(spark, a=10, b=20)
    weights_df = make_weights_df(spark, ("a", 4.0), ("b", 3.0))
    mixture = Mixture(docs_df, weights_df)
    expected = []
    keys_pdf = mixture._keys.select(
        "source_key.source", "doc_id", "size", "key"
    ).toPandas()
    for (_, source_pdf), share in zip(
        keys_pdf.sort_values("key").groupby("source"), (4 / 7, 3 / 7)
    ):
        epochs, budget = divmod(
            share * keys_pdf["size"].sum(), source_pdf["size"].sum()
        )
        is_sampled = source_pdf["size"].cumsum() - source_pdf["size"] / 2 <= budget
        expected += zip(source_pdf.doc_id, int(epochs) + is_sampled)
    assert_same_rows(mixture.allocation().select("doc_id", "copies"), expected)

    configure("spark.sql.shuffle.partitions", 17)
    configure(BROADCAST_BYTES.key, 0)
    repartitioned_mixture = Mixture(docs_df.repartition(3), weights_df)
    assert_same_rows(
        repartitioned_mixture.allocation().select("doc_id", "copies"), expected
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = documents(
        spark, [(doc_id, "word", "en", "a") for doc_id in range(20_000)]
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 30).otherwise(10)
    sampled_df = Mixture(
        docs_df, make_weights_df(spark, ("a", 1.0)), quality=quality, scale=0.05
    ).documents()
    is_high_quality = [
        doc_id % 2 == 0 for (doc_id,) in collect_tuples(sampled_df, "doc_id")
    ]
    assert len(is_high_quality) == 1_000 and sum(is_high_quality) == pytest.approx(
        745, abs=45
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, " \n"),
        (None, "a b"),
        (3, "c\xa0d"),
        (3, "c\xa0d"),
        (4, "e " * 500_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*edge_cases, (5, "f", "en", "unweighted")])
    )
    quality = F.when(F.col("doc_id") == 3, math.nan).when(F.col("doc_id") == 4, -1)
    mixture = Mixture(
        docs_df,
        make_weights_df(spark, (None, 1.0), ("gone", 9.0)),
        quality=quality,
        scale=9,
    )
    assert_same_rows(
        mixture.allocation().select("doc_id", "size", "taken"),
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 2, 6),
            *[(3, 1, 3)] * 2,
            (4, 500_000, 1_500_000),
            (5, 1, 0),
        ],
    )
    mixed_df = mixture.documents()
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    expected = [
        (doc_id, "mine", epoch) for doc_id in (None, 3, 3, 4) for epoch in range(3)
    ]
    assert_same_rows(mixed_df.select("doc_id", "copies", "epoch"), expected)
