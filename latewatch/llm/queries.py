"""Queries that run each corpus operator with default settings on a full table in a data directory.

Queries expressible in SQL have an equivalent DuckDB query, and the tests compare the two.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.llm.decontamination import BenchmarkIndex
from latewatch.llm.exact_dedup import ChunkStore, find_duplicates
from latewatch.llm.html_extraction import extract_main_text
from latewatch.llm.jaccard_join import JaccardJoin
from latewatch.llm.language import LanguageProfiles
from latewatch.llm.mixing import Mixture, cyclic_weights
from latewatch.llm.quality import NeighbourClassifier
from latewatch.llm.token_counts import Tokenizer, count_tokens, line_sections
from latewatch.llm.url_filter import classify_urls
from latewatch.llm.warc import read_archives, resolve_revisits, write_archives
from latewatch.sources.tables import create_local_df, table_path
from latewatch.workspace import checkpoint, scratch_dir

# Weights assigned round-robin to the sources.
SOURCE_WEIGHTS = (5, 2, 1)

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Default vocabulary file, read from the TOKENIZER_DIR directory.
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third that is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_duplicates(ChunkStore(read_corpus_table(spark, data_dir, "documents")))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM texts
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mixture."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return Mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).allocation()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Write the web pages as WARC archives, read them back, and list each page's record."""
    archive_dir = target or scratch_dir(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    size = F.octet_length("payload").cast("long")
    captures = read_archives(spark, archive_dir).withColumn("payload_bytes", size)
    captures = checkpoint(captures.drop("payload", "url", "content_type", "file"))
    return resolve_revisits(captures, "payload_bytes").select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "problem",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).groups()


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with a benchmark item."""
    index = BenchmarkIndex(read_corpus_table(spark, data_dir, "benchmark"))
    return index.verdicts(read_corpus_table(spark, data_dir, "documents"))


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id, text)),
shingles AS (
    SELECT DISTINCT is_item, id, unnest([array_to_string(words[i : i + 4], ' ')
                                         FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
items AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM shingles WHERE is_item),
matches AS (
    SELECT d.id AS doc_id, i.id AS item, count(*) / n AS share
    FROM shingles d JOIN items i USING (shingle) WHERE NOT d.is_item
    GROUP BY d.id, i.id, n HAVING 100 * count(*) >= 80 * n)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       first(item ORDER BY share DESC, item) AS item_id, max(share) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each web page's URL using the longest matching rule."""
    schema = (
        StructType()
        .add("host", "string")
        .add("path", "string")
        .add("verdict", "string")
    )
    rules = create_local_df(spark, URL_RULES, schema)
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a kNN classifier fitted on labelled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    model = NeighbourClassifier.fit(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    score = model.score(spark, F.col("text")).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles built from the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = LanguageProfiles.learn(docs.filter(~is_held_out())).identify(
        spark, F.col("text")
    )
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", F.col("guess.language").alias("lang_pred"), "guess.score"
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, *, vocabulary: str = ""
) -> DataFrame:
    """Count each document's tokens, with a per-line breakdown."""
    tokenizer = Tokenizer(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    text = F.col("text")
    return count_tokens(docs, tokenizer, text, line_sections(text))


QUERIES = (
    exact_copies,
    source_mix,
    page_texts,
    archive_round_trip,
    near_copy_groups,
    benchmark_leaks,
    url_verdicts,
    quality_scores,
    document_languages,
    line_token_counts,
)
