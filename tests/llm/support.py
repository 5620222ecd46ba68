"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.schemas import LONG, STRING, make_schema
from tests.support import make_df

DOCUMENTS = make_schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING)
PAGES = make_schema(page_id=LONG, url=STRING, html=STRING)
ITEMS = make_schema(item_id=LONG, text=STRING)

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_key kept repeats size key band copies score guess slab tokens hash count pos col best "
    "host path keys lines epochs target source_key words n_chars value _salt"
).split()


def rows(spark: SparkSession, schema, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    return make_df(spark, schema, (dict(zip(schema.names, row)) for row in values))


def documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    return rows(spark, DOCUMENTS, values)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def make_random_words(count: int, seed: int = 0, vocab_size: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(words: list[str], width: int = 5) -> set[tuple]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
