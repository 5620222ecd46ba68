"""Finding benchmark items inside documents by MinHash containment, in built-in functions only.

A short item in a long document has a Jaccard similarity near zero, so signatures of one length
would miss it. Instead the items are partitioned by size, and each partition keeps bottom-k MinHash
sketches whose k exceeds the number of shingles that its largest item may lack. A document that
contains an item must then hit the item's sketch, however long it is, so nothing is lost. Documents
with enough hits are verified by counting the common shingles themselves.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.rows import wrap_in_struct, row_key
from latewatch.llm.skew import broadcast_join_if_small, with_group_totals
from latewatch.operators.lookup import Lookup
from latewatch.workspace import checkpoint

_WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"

# Hashes in a sketch beyond those that may be missing, so that one chance hit is no candidate.
_EXTRA_HASHES = 3

# A shingle of more items than this enters a sketch last, as it would pair a document with them all.
_COMMON_SHINGLE_THRESHOLD = 8

# A long text is unfolded into this many shingles at a time.
_BLOCK_SHINGLES = 4096


class BenchmarkIndex:
    """Finds the documents that hold the share ``threshold`` of an item's ``width``-word shingles.

    ``items`` has ``item_id`` and ``text``. Words are lower-cased runs of letters and digits, so
    case, spacing and punctuation hide nothing. A text with fewer words than ``width`` is one
    shingle, so such an item matches only a document of just those words. Null texts and texts
    without words match nothing. Texts of any length are read whole. Ids may be null, rows equal in
    id and text share one verdict, other columns never clash, and an empty table matches nothing.
    """

    def __init__(self, items: DataFrame, threshold: float = 0.8, width: int = 5):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the width be at least 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._width = width

        item = Window.partitionBy("item")
        shingles = self._shingles(
            items.select(row_key("item_id").alias("item"), "text"), "item"
        )
        shingles = with_group_totals(
            shingles.distinct(), ["hash"], "item", uses=(F.sum, F.lit(1))
        )
        order = item.orderBy(
            F.col("uses") > _COMMON_SHINGLE_THRESHOLD, "hash", "shingle"
        )
        ranks = {"size": F.count("*").over(item), "rank": F.row_number().over(order)}
        self._items = checkpoint(shingles.withColumns(ranks))

        partition_limit = F.pow(2, F.ceil(F.log2("size"))).cast("long")
        sketch_size = F.least(self._may_lack(partition_limit) + _EXTRA_HASHES, "size")
        least_hits = (sketch_size - self._may_lack(F.col("size"))).alias("least_hits")
        sketches = self._items.filter(F.col("rank") <= sketch_size)
        self._sketches = Lookup(
            sketches.select("hash", "item", "rank", least_hits), "hash"
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Every ``doc_id`` and ``item_id`` that match, with the exact ``containment``."""
        return self._verified(docs).select(
            F.col("row_key.id").alias("doc_id"),
            F.col("item.id").alias("item_id"),
            "containment",
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Per row: whether it is ``contaminated``, by how many items, and by which one most.

        Of equally contained items the smallest id is named.
        """
        order = F.struct(-F.col("containment"), "item")
        found = self._verified(docs).groupBy("row_key")
        found = found.agg(
            F.count("*").alias("n_items"),
            F.min_by("item.id", order).alias("item_id"),
            F.max("containment").alias("containment"),
        )
        return broadcast_join_if_small(
            docs.select(row_key()), found, "row_key", "left"
        ).select(
            F.col("row_key.id").alias("doc_id"),
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            "containment",
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """The rows that match no item, with all their columns."""
        leaks = self._verified(docs).select("row_key").distinct()
        return broadcast_join_if_small(
            wrap_in_struct(docs, row_key()), leaks, "row_key", "left_anti"
        ).select("row.*")

    def _candidates(self, texts: DataFrame) -> DataFrame:
        # A document's own sketch is its hashes up to the largest that any item's sketch holds.
        ceiling = self._sketches.table.agg(F.max("hash")).first()[0]
        hashes = self._shingles(texts, "row_key").drop("shingle")
        return (
            self._sketches.join(hashes.filter(F.col("hash") <= F.lit(ceiling)), "inner")
            .groupBy("row_key", "item", "least_hits")
            .agg(F.count_distinct("rank").alias("hits"))
            .filter("hits >= least_hits")
            .select("row_key", "item")
        )

    def _verified(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(row_key(), "text")
        candidates = checkpoint(self._candidates(texts))
        suspects = broadcast_join_if_small(
            texts, candidates.select("row_key").distinct(), "row_key", "semi"
        )
        vocabulary = Lookup(self._items.select("hash").distinct(), "hash")
        present = vocabulary.join(self._shingles(suspects, "row_key"), "inner")
        present = present.select("row_key", "shingle").distinct()
        wanted = Lookup(self._items.select("item", "size", "shingle"), "item")
        return (
            wanted.join(candidates, "inner")
            .join(present.hint("merge"), ["row_key", "shingle"], "semi")
            .groupBy("row_key", "item", "size")
            .count()
            .filter(F.col("size") - F.col("count") <= self._may_lack(F.col("size")))
            .select(
                "row_key", "item", (F.col("count") / F.col("size")).alias("containment")
            )
        )

    def _may_lack(self, size: Column) -> Column:
        """How many shingles of an item of this size a matching document can be without."""
        part, whole = (1 - self._threshold).as_integer_ratio()
        return F.call_function("div", size * part, F.lit(whole))

    def _shingles(self, texts: DataFrame, key: str) -> DataFrame:
        """A row for every occurrence of a ``shingle``, with its ``hash``."""
        words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias(
            "words"
        )
        count = F.greatest(F.size("words") - (self._width - 1), F.lit(1))
        starts = F.sequence(F.lit(1), count, F.lit(_BLOCK_SHINGLES))
        block_words = _BLOCK_SHINGLES + self._width - 1
        blocks = F.transform(starts, lambda start: F.slice("words", start, block_words))
        places = [f"word_{place}" for place in range(self._width)]
        shifted = (
            F.slice("words", 1 + by, count).alias(name)
            for by, name in enumerate(places)
        )
        runs = (
            texts.select(key, words)
            .select(key, F.explode(blocks).alias("words"))
            .select(key, F.inline(F.arrays_zip(*shifted)))
        )
        return runs.select(
            key,
            F.concat_ws(" ", *places).alias("shingle"),
            F.xxhash64(*places).alias("hash"),
        )
