"""Exact Jaccard similarity self-join on word shingles, for clustering near-duplicate documents.

Uses prefix filtering as in PPJoin+ (Xiao, Wang, Lin and Yu, 2008). With every set ordered rarest
first, two similar sets must share a shingle in their prefixes. Sets are joined on those shingles
and pruned by the length and positional filters. Each remaining candidate pair is verified once: by
the suffix filter, then by counting its overlap. Pages from one template often pass the first two
filters without being similar, so the join also applies a bitmap filter (Sandes, Teodoro and Melo,
2020).
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from latewatch.llm.rows import id_sort_key, filter_and_deduplicate, row_key
from latewatch.llm.shingle_sets import BITMAP_WORDS, SLAB_BYTES, build_shingle_sets
from latewatch.llm.skew import (
    broadcast_join_if_small,
    salted_join,
    num_salt_buckets,
    with_group_totals,
)
from latewatch.operators.components import connected_components
from latewatch.session import unless_configured
from latewatch.workspace import checkpoint, checkpoint_to_parquet

_SUFFIX_DEPTH = 2
_BYTES_PER_TOKEN = 8
_DOCUMENT_COLUMNS = ("row_key", "repeats", "size")
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})

# Counting shingles shuffles more data than the corpus holds, so delete the shuffle files eagerly.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class JaccardJoin:
    """Match documents by the Jaccard similarity of their sets of ``width``-word shingles.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than ``width`` words
    has one shingle. A null or blank text has none and never matches. Pairs match at a similarity of
    ``threshold`` or above. Texts are never truncated. Rows with the same id and text count as one
    document, and a null id matches like any other but sorts last. Other columns are ignored, and
    empty input produces empty output.

    Sets that share a prefix shingle are compared in blocks of about ``block_sets``.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        block_sets: int = 256,
        slab_bytes: int = SLAB_BYTES,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the width be at least 1."
            )
        self._docs = docs
        self._block_sets = block_sets
        self._slab_bytes = slab_bytes
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        with unless_configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            self._documents = checkpoint_to_parquet(
                build_shingle_sets(docs, width, self._threshold, slab_bytes)
            )
        self._linkable = self._documents.where(F.col("fingerprint").isNotNull())
        sets = self._linkable.select(
            "fingerprint", "size", "tokens", "bitmap"
        ).distinct()
        self._sets = checkpoint_to_parquet(
            sets.withColumn("set_id", F.monotonically_increasing_id())
        )
        self._postings = checkpoint_to_parquet(self._useful_postings())

    def members(self) -> DataFrame:
        """Map each ``doc_id`` that may have matches to a ``set_id``, shared by identical sets."""
        return self._with_sets(self._sets.select("fingerprint", "set_id")).select(
            F.col("row_key.id").alias("doc_id"), "set_id"
        )

    def links(self) -> DataFrame:
        """Return every similar pair ``a < b`` of distinct sets, with its ``similarity``.

        A cluster of n near-duplicates has n * n / 2 edges; ``groups`` skips most of them.
        """
        singleton_postings = self._postings.withColumn("component", F.col("set_id"))
        return self._verify(self._pairs_across_components(singleton_postings))

    def groups(self) -> DataFrame:
        """Return each document's ``n_shingles`` and its component's smallest id and size."""
        return self._grouped().select(
            F.col("row_key.id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            F.col("first.row_key.id").alias("component_id"),
            "component_size",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the smallest id per component."""
        decisions = self._grouped().withColumn(
            "kept", F.col("row_key") == F.col("first.row_key")
        )
        return filter_and_deduplicate(self._docs, row_key(), decisions)

    def _grouped(self) -> DataFrame:
        sets = _with_components(
            self._sets.select("fingerprint", "set_id"), self._spanning_links()
        )
        clustered = with_group_totals(
            checkpoint(self._with_sets(sets.drop("set_id"))),
            ["component"],
            "row_key",
            first=(F.min, id_sort_key()),
            component_size=(F.sum, F.lit(1)),
        )
        singletons = self._documents.where(F.col("fingerprint").isNull()).select(
            *_DOCUMENT_COLUMNS
        )
        singletons = singletons.withColumns(
            {"first": id_sort_key(), "component_size": F.lit(1)}
        )
        return clustered.drop("component").unionByName(singletons)

    def _with_sets(self, sets: DataFrame) -> DataFrame:
        documents = self._linkable.select(*_DOCUMENT_COLUMNS, "fingerprint")
        return salted_join(documents, sets, ["fingerprint"], "row_key").drop(
            "fingerprint"
        )

    def _spanning_links(self) -> DataFrame:
        """Return a subset of the edges that has the same connected components as the full graph.

        Each set is first compared with one hub set, which connects a cluster of near-duplicates
        in linear time. The join then skips only the pairs that are already connected.
        """
        hubs = (
            self._postings.withColumn("own", F.struct("set_id", "size", "reach"))
            .where(
                (F.col("set_id") != F.col("hub.set_id")) & self._may_match("own", "hub")
            )
            .groupBy("set_id")
            .agg(F.min("hub").alias("hub"))
        )
        hub_pairs = checkpoint(hubs.select(*_ordered_pair("set_id", "hub.set_id")))
        hub_edges = checkpoint(self._verify(hub_pairs))
        candidates = self._pairs_across_components(
            _with_components(self._postings, hub_edges)
        )
        return hub_edges.union(
            self._verify(candidates.join(hub_pairs, ["a", "b"], "left_anti"))
        )

    def _useful_postings(self) -> DataFrame:
        """Build the inverted index: one posting per set and prefix token that could yield a match.

        ``reach`` is the largest set size this set can match if this is their first common token.
        The token's ``hub`` is the set with the fewest rarer shingles, i.e. the most typical one.
        """
        numer, denom = self._threshold.as_integer_ratio()
        min_overlap = F.expr(f"({numer} * size + {denom - 1}) div {denom}")
        prefix_len = (F.size("tokens") - min_overlap + 1).cast("int")
        shifted = F.array_prepend("tokens", F.lit(None).cast("long"))
        prefix = F.arrays_zip(
            F.slice("tokens", 1, prefix_len), F.slice(shifted, 1, prefix_len)
        )
        postings = self._sets.select(
            "set_id",
            "size",
            F.size("tokens").cast("long").alias("shared"),
            prefix.alias("prefix"),
        ).select("set_id", "size", "shared", F.posexplode_outer("prefix"))
        postings = postings.select(
            F.col("col.0").alias("token"),
            F.col("col.1").alias("previous"),
            "set_id",
            "size",
            F.expr("size - shared + pos").alias("position"),
            F.expr(f"(shared - pos) * {numer + denom} div {numer} - size").alias(
                "reach"
            ),
        )
        return (
            with_group_totals(
                postings,
                ["token"],
                "set_id",
                sets=(F.sum, F.lit(1)),
                least_size=(F.min, F.col("size")),
                most_reach=(F.max, F.col("reach")),
                hub=(F.min, F.struct("position", "set_id", "size", "reach")),
            )
            .where("sets > 1 AND reach >= least_size AND size <= most_reach")
            .select("token", "previous", "set_id", "size", "reach", "hub")
        )

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs whose sets differ in ``component``.

        Sets in a token's largest component appear on only one side of the join, so they are never
        paired with each other. That side is split into blocks to spread hot tokens across tasks.
        """
        postings = checkpoint(postings.drop("hub"))
        multi_component_tokens = (
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                F.count("*").alias("components"),
                F.max(F.struct("count", "component"))["component"].alias("largest"),
                F.ceil(F.sum("count") / self._block_sets).alias("blocks"),
            )
            .where("components > 1")
        )
        postings = salted_join(postings, multi_component_tokens, ["token"], "set_id")
        num_unique = (F.col("size") - F.size("tokens")).alias("unique")
        postings = postings.join(
            self._sets.select("set_id", num_unique, "bitmap"), "set_id"
        )
        postings = checkpoint(
            postings.withColumn("is_outside", F.expr("component != largest"))
        )
        entry = F.struct(
            *postings.drop("token", "components", "largest", "blocks").columns
        )
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        assigned_block = F.pmod(F.xxhash64("set_id"), "blocks").alias("block")
        probes = postings.where("is_outside").select(
            "token", all_blocks, entry.alias("x")
        )
        index = postings.select("token", assigned_block, entry.alias("y"))
        pairs = (
            probes.join(index.hint("merge"), ["token", "block"])
            .where(
                "x.component != y.component AND (NOT y.is_outside OR x.set_id < y.set_id)"
            )
            # Sets that also share the previous token were already paired on that token.
            .where("x.previous IS NULL OR x.previous IS DISTINCT FROM y.previous")
            .where(self._may_match("x", "y") & self._bitmaps_agree("x", "y"))
        )
        return checkpoint(
            pairs.select(*_ordered_pair("x.set_id", "y.set_id")).distinct()
        )

    def _may_match(self, left: str, right: str) -> Column:
        """Apply the length and positional filters to two postings of the same token."""
        x, y = F.col(left), F.col(right)
        numer, denom = self._threshold.as_integer_ratio()
        length_filter = (
            F.least(x.size, y.size) * denom >= F.greatest(x.size, y.size) * numer
        )
        return length_filter & (y.size <= x.reach) & (x.size <= y.reach)

    def _bitmaps_agree(self, left: str, right: str) -> Column:
        """Apply the bitmap filter: each unique shingle and differing bit implies a mismatch."""
        x, y = F.col(left), F.col(right)
        numer, denom = self._threshold.as_integer_ratio()
        xor_words = (
            x.bitmap[word].bitwiseXOR(y.bitmap[word]) for word in range(BITMAP_WORDS)
        )
        min_mismatches = x.unique + y.unique + sum(map(F.bit_count, xor_words))
        return min_mismatches * (denom + numer) <= (x.size + y.size) * (denom - numer)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        Sets are hash-partitioned into slabs, and each pair is assigned to the tile for its two
        slabs. A set is shuffled once per tile that needs it, however many pairs use it there.
        """
        num_buckets = num_salt_buckets(pairs.sparkSession)
        num_slabs = max(self._slabs_for(self._sets), math.isqrt(4 * num_buckets))
        tile = F.xxhash64(
            *(F.pmod(F.xxhash64(side), F.lit(num_slabs)) for side in "ab")
        )
        pairs = pairs.withColumn("tile", tile)
        tile_set_ids = pairs.select(
            "tile", F.explode(F.array("a", "b")).alias("set_id")
        )
        sets = self._sets.select("set_id", "size", "tokens")
        sets = broadcast_join_if_small(sets, tile_set_ids.distinct(), "set_id", "inner")

        # Most tiles are nearly empty, so batch several into each UDF call.
        batch_id = F.pmod("tile", F.lit(max(self._slabs_for(sets), num_buckets)))
        pairs, sets = (
            df.withColumn("tile", batch_id).groupBy("tile") for df in (pairs, sets)
        )
        threshold = self._threshold
        return pairs.cogroup(sets).applyInArrow(
            lambda pairs, sets: _similar_pairs(pairs, sets, threshold),
            from_arrow_schema(_EDGE_SCHEMA),
        )

    def _slabs_for(self, sets: DataFrame) -> int:
        num_tokens = sets.agg(F.sum("size")).first()[0] or 0
        return math.ceil(num_tokens * _BYTES_PER_TOKEN / self._slab_bytes)


def _ordered_pair(left: str, right: str) -> tuple[Column, Column]:
    return F.least(left, right).alias("a"), F.greatest(left, right).alias("b")


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    labels = connected_components(edges).withColumnRenamed("node", "set_id")
    labelled = df.join(labels.hint("merge"), "set_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "set_id"))


def _similar_pairs(pairs: pa.Table, sets: pa.Table, threshold: Fraction) -> pa.Table:
    ids = sets["set_id"].to_pylist()
    sizes = dict(zip(ids, sets["size"].to_pylist()))
    tokens = dict(zip(ids, (tokens.values.to_numpy() for tokens in sets["tokens"])))
    min_overlap_ratio = threshold / (1 + threshold)
    similarities = np.zeros(len(pairs))
    for i, (a, b) in enumerate(zip(pairs["a"].to_numpy(), pairs["b"].to_numpy())):
        total_size = sizes[a] + sizes[b]
        min_overlap = math.ceil(min_overlap_ratio * total_size)
        if (overlap := _overlap(tokens[a], tokens[b], min_overlap) or 0) >= min_overlap:
            similarities[i] = overlap / (total_size - overlap)
    return pa.table([pairs["a"], pairs["b"], similarities], schema=_EDGE_SCHEMA).filter(
        similarities > 0
    )


def _overlap(a: np.ndarray, b: np.ndarray, min_overlap: int) -> int | None:
    """Count the common tokens, or return None if the suffix filter rules out ``min_overlap``."""
    prefix_end = min(a[len(a) - min_overlap], b[len(b) - min_overlap])
    i = a.searchsorted(prefix_end, "right")
    j = b.searchsorted(prefix_end, "right")
    prefix_overlap = len(np.intersect1d(a[:i], b[:j], assume_unique=True))
    if prefix_overlap + _overlap_upper_bound(a[i:], b[j:], _SUFFIX_DEPTH) < min_overlap:
        return None
    return prefix_overlap + len(np.intersect1d(a[i:], b[j:], assume_unique=True))


def _overlap_upper_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Bound the overlap by recursively splitting both arrays at the middle token of ``a``."""
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    mid = len(a) // 2
    lo = int(b.searchsorted(a[mid]))
    hi = int(b.searchsorted(a[mid], "right"))
    left_bound = _overlap_upper_bound(a[:mid], b[:lo], depth - 1)
    return (
        left_bound + (hi - lo) + _overlap_upper_bound(a[mid + 1 :], b[hi:], depth - 1)
    )
