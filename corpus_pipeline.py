"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the entire input DataFrame. All but the
last return a subset of the input rows with all columns preserved, regardless of column names.
Empty input produces empty output. Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from latewatch.llm.decontamination import BenchmarkIndex
from latewatch.llm.exact_dedup import drop_duplicates
from latewatch.llm.jaccard_join import JaccardJoin
from latewatch.llm.language import LanguageProfiles
from latewatch.llm.mixing import Mixture, cyclic_weights
from latewatch.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from latewatch.session import build_session
from latewatch.workspace import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no corpus language.

    Language profiles are trained on rows with a ``lang`` label; classification uses only the text.
    """
    return LanguageProfiles.learn(docs).keep_recognised(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest.

    Ties are broken by smallest id (nulls last). Null text is treated as empty, and identical rows
    are reduced to one.
    """
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are clustered by shingle Jaccard similarity with a threshold of 0.8. Texts without
    words never match, null ids sort last, and identical rows are reduced to one.
    """
    return JaccardJoin(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of the shingles of any ``benchmark`` table item.

    Null and empty texts are kept, ids may be null, and identical rows are all kept or all dropped.
    """
    return BenchmarkIndex(read_corpus_table(spark, sf_dir, "benchmark")).clean(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight; ``epoch`` indexes the copies of a row.

    Rows with a null source form their own group, texts without words are excluded, and identical
    rows get the same sampling decision.
    """
    return Mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixed documents")
    settings = parser.parse_args()
    run(build_session("corpus pipeline"), settings.data_dir).write.parquet(
        settings.output
    )
