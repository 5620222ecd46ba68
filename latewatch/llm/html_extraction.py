"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages on the same host with similar paths share a template. Each page is therefore paired with the
page that has the closest path, their lines are aligned by longest common subsequence, and the
shared lines are removed. Markup covers two cases that diffing can't detect: boilerplate that varies
between pages, such as ads, and content that two articles legitimately share.
"""

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from latewatch.llm.arrays import (
    iter_batches,
    nondeterministic_arrow_udf,
    iter_rows,
    iter_slices,
)
from latewatch.llm.html_lines import Zone, lcs_indices, extract_content_lines
from latewatch.llm.skew import partition_by_range, broadcast_join_if_small, salted_join
from latewatch.llm.urls import extract_host, extract_path
from latewatch.workspace import checkpoint_to_parquet

_PARSED_PAGE_TYPE = pa.struct(
    {"lines": pa.list_(pa.string()), "is_article": pa.bool_()}
)
_SHARED_LINES_SCHEMA = pa.schema(
    {"row_no": pa.int64(), "is_shared": pa.list_(pa.bool_())}
)


def extract_main_text(
    pages: DataFrame, trust_articles: bool = True, max_shared_ratio: float = 0.9
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_shared_lines``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Shared lines inside an ``article`` element are kept unless
    ``trust_articles`` is false.

    A page's neighbours are the previous and next pages on its host, ordered by path. The one with
    the longer common path prefix is tried first, with ties going to the previous page. A neighbour
    that shares more than ``max_shared_ratio`` of the page's text is treated as a near-duplicate
    rather than a template, and the other is tried. Pages with the same path, such as duplicate
    rows, are never paired. Pages without a neighbour or a URL are extracted from markup alone.

    Null or empty HTML produces an empty text, and HTML is never truncated. IDs may be null or
    duplicated, extra columns are ignored, and empty input produces empty output.
    """
    parsed_page = nondeterministic_arrow_udf(
        _parse_pages, from_arrow_type(_PARSED_PAGE_TYPE)
    )(F.col("html").cast("string"))
    parsed_df = pages.select(
        "page_id", F.col("url").cast("string"), parsed_page.alias("page")
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    parsed_df = parsed_df.select(row_no, "page_id", "url", "page.*").withColumns(
        {
            "hashes": F.transform("lines", lambda line: F.xxhash64(line)),
            "lengths": F.transform("lines", lambda line: F.length(line)),
        }
    )
    parsed_df = checkpoint_to_parquet(parsed_df, compression="zstd")

    url = F.col("url")
    fingerprints_df = parsed_df.select(
        "row_no",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "hashes",
        "lengths",
    ).where("host != '' AND size(hashes) > 0")
    paired_df = salted_join(
        fingerprints_df, _find_neighbours(fingerprints_df), ["host", "path"], "row_no"
    )
    shared_lines_df = paired_df.mapInArrow(
        lambda batches: iter_batches(
            _mark_shared_lines(iter_rows(batches), max_shared_ratio),
            _SHARED_LINES_SCHEMA,
            "is_shared",
        ),
        from_arrow_schema(_SHARED_LINES_SCHEMA),
    )

    is_shared = F.col("is_shared")
    keep_all_lines = is_shared.isNull() | (F.col("is_article") & F.lit(trust_articles))
    unshared_lines = F.filter("lines", lambda _, i: ~is_shared[i])
    text = F.array_join(
        F.when(keep_all_lines, F.col("lines")).otherwise(unshared_lines), "\n"
    )
    n_shared_lines = F.coalesce(
        F.array_size(F.array_remove(is_shared, False)), F.lit(0)
    )
    texts_df = broadcast_join_if_small(
        parsed_df, shared_lines_df, "row_no", "left"
    ).select(
        "page_id", "url", text.alias("text"), n_shared_lines.alias("n_shared_lines")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_shared_lines")


def _parse_pages(pages: pa.Array) -> pa.Array:
    parsed_batches = [pa.array([], _PARSED_PAGE_TYPE)]
    for batch in iter_slices(pages):
        extracted = (extract_content_lines(html or "") for html in batch.to_pylist())
        parsed_batches.append(
            pa.array(
                [(lines, zone == Zone.ARTICLE) for lines, zone in extracted],
                _PARSED_PAGE_TYPE,
            )
        )
    return pa.concat_arrays(parsed_batches)


def _find_neighbours(fingerprints_df: DataFrame) -> DataFrame:
    """Return the path and line hashes of the pages ``before`` and ``after`` each host and path.

    Large hosts are sorted across multiple range partitions. Only the first and last pages of each
    range are shuffled again, to find neighbours across partition boundaries.
    """
    paths_df = fingerprints_df.groupBy("host", "path").agg(
        F.min("hashes").alias("hashes")
    )
    page = F.struct("path", "hashes")
    range_window = Window.partitionBy("host", "range_no").orderBy("path")
    paths_df = partition_by_range(paths_df, "host", "path").withColumns(
        {
            "before": F.lag(page).over(range_window),
            "after": F.lead(page).over(range_window),
        }
    )
    is_boundary = F.col("before").isNull() | F.col("after").isNull()
    host_window = Window.partitionBy("host").orderBy("path")
    boundary_df = paths_df.where(is_boundary).withColumns(
        {
            "before": F.coalesce("before", F.lag(page).over(host_window)),
            "after": F.coalesce("after", F.lead(page).over(host_window)),
        }
    )
    return (
        paths_df.where(~is_boundary)
        .union(boundary_df)
        .select("host", "path", "before", "after")
    )


def _mark_shared_lines(
    pages: Iterator[dict], max_shared_ratio: float
) -> Iterator[dict]:
    """Yield a mask of the lines each page shares with its nearest neighbour, if there are any."""
    for page in pages:
        neighbours = [
            neighbour for neighbour in (page["before"], page["after"]) if neighbour
        ]
        neighbours.sort(
            key=lambda neighbour: -len(commonprefix([page["path"], neighbour["path"]]))
        )
        line_lengths = page["lengths"]
        for neighbour in neighbours:
            shared_indices = set(lcs_indices(page["hashes"], neighbour["hashes"]))
            if sum(line_lengths[i] for i in shared_indices) <= max_shared_ratio * sum(
                line_lengths
            ):
                if shared_indices:
                    is_shared = [i in shared_indices for i in range(len(line_lengths))]
                    yield {"row_no": page["row_no"], "is_shared": is_shared}
                break
