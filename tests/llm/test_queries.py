"""Tests for the predefined corpus queries and the pipeline on populated and empty tables."""

import base64
import html
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from latewatch.llm import queries
from latewatch.workspace import checkpoint_to_parquet
from tests.llm.support import run_corpus_sql, documents, with_conflicting_columns
from tests.support import assert_same_rows, recorded_plans, collect_tuples


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_name in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(f"{data_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{table_name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copy_groups,
        queries.benchmark_leaks,
        queries.url_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = run_corpus_sql(
        data_dir, getattr(queries, f"{query.__name__.upper()}_SQL")
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.source_mix, queries.benchmark_leaks]
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, data_dir, query
):
    with recorded_plans(spark) as plans:
        query(spark, data_dir).write.format("noop").mode("append").save()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, table, is_right):
    held_out_df = query(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(
        queries.read_corpus_table(spark, data_dir, table), "doc_id"
    )
    count, accuracy = labelled_df.selectExpr(
        "count(*)", f"avg(int({is_right}))"
    ).first()
    assert count > 100 and accuracy >= 0.98


def test_page_texts_match_article_content(spark, data_dir):
    expected = []
    for page_id, markup in collect_tuples(
        run_corpus_sql(data_dir, "SELECT page_id, html FROM pages")
    ):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected.append((page_id, "\n".join(filter(None, lines))))
    assert_same_rows(
        queries.page_texts(spark, data_dir).select("page_id", "text"), expected
    )


def test_archive_round_trip_preserves_all_pages(spark, data_dir):
    pages = run_corpus_sql(
        data_dir, "SELECT page_id, strlen(html), unhex(sha1(html)) FROM pages"
    )
    expected = [
        (page_id, size, base64.b32encode(sha1).decode(), "response", None, None)
        for page_id, size, sha1 in collect_tuples(pages)
    ]
    assert_same_rows(queries.archive_round_trip(spark, data_dir), expected)


def test_line_token_counts_sum_to_document_total(spark, data_dir):
    counts_df = queries.line_token_counts(spark, data_dir)
    for total, tokens_per_line in collect_tuples(
        counts_df.selectExpr("n_tokens", "sections.n_tokens AS lines")
    ):
        assert total == sum(tokens_per_line) > 0


def test_empty_tables_return_no_rows(spark, empty_dir):
    with ThreadPoolExecutor(4) as pool:
        all_queries = [*queries.QUERIES, corpus_pipeline.run]
        assert set(
            pool.map(lambda query: query(spark, empty_dir).count(), all_queries)
        ) == {0}


def test_each_pipeline_stage_drops_expected_documents(spark, data_dir):
    sql = "SELECT text FROM documents WHERE n_chars > 2000 ORDER BY doc_id LIMIT 1"
    [(text,)] = collect_tuples(run_corpus_sql(data_dir, sql))
    [(benchmark_text,)] = collect_tuples(
        run_corpus_sql(data_dir, "SELECT max(text) FROM benchmark")
    )
    clean_docs = [
        (1, text + " ", "en", "a"),
        (2, "The end.", None, None),
        (None, "A note.", "en", "b"),
    ]
    dropped_by_stage = [
        [(3, None), (4, "12 34")],
        [(5, text, "en"), clean_docs[1]],
        [(6, text + " more", "en")],
        [(7, f"Before {benchmark_text} after", "en")],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, sum(dropped_by_stage, clean_docs))
    )
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
        assert_same_rows(
            docs_df,
            with_conflicting_columns(
                documents(spark, sum(dropped_by_stage[stage_number:], clean_docs))
            ),
        )
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_same_rows(mixed_df.groupBy("doc_id").count(), [(1, 1), (2, 3), (None, 3)])
