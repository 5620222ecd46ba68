"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only built-in functions.

Each source first contributes as many full epochs as fit in its target. To sample the remainder,
each document gets an exponential random key divided by its quality weight. Documents are selected
in key order until their cumulative size is closest to the remaining budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.rows import wrap_in_struct
from latewatch.llm.skew import partition_by_range, num_salt_buckets
from latewatch.operators.lookup import Lookup
from latewatch.workspace import checkpoint

_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9
_RANDOM_BITS = 52


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def prose_ratio(text: Column) -> Column:
    """Estimate quality cheaply as the fraction of text that is not symbols, digits or capitals."""
    noise_chars = F.regexp_count(text, F.lit(r"[^a-z\s\p{Ll}\p{Lo}\p{M}]"))
    return 1 - F.try_divide(noise_chars, F.length(text))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    sources = partition_by_range(docs.select("source").distinct(), order)
    offset = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    offsets = (
        sources.groupBy("range_no").count().select("range_no", offset.alias("offset"))
    )
    rank = F.col("offset") + F.row_number().over(
        Window.partitionBy("range_no").orderBy(order)
    )
    weight = F.lit([float(weight) for weight in cycle])[(rank - 1) % len(cycle)]
    # Safe to broadcast: there is only one offset per shuffle partition.
    return sources.join(F.broadcast(offsets), "range_no").select(
        "source", weight.alias("weight")
    )


class Mixture:
    """A sampling plan that sets each document's copy count so sources match their ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. The total target is ``scale`` times the
    corpus size. Each source is capped at ``max_epochs`` times its own size, and any shortfall is
    redistributed by weight. Documents are never split, so a source misses its target by at most
    half a document. ``size`` defaults to the word count, ``quality`` to ``prose_ratio``.

    Null is a valid source. Sources without a positive weight contribute nothing, and duplicate
    weights are summed. A null size counts as 0, and documents of size 0 are never sampled. A null
    or non-positive quality sorts the document last. Sampling keys depend only on the seed, id and
    text, so runs are deterministic and null ids are safe; duplicate rows tie and are sampled
    together. Other column names never collide, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        size: Column | None = None,
        quality: Column | None = None,
        scale: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        size = word_count(F.col("text")) if size is None else size
        quality = prose_ratio(F.col("text")) if quality is None else quality
        keyed = wrap_in_struct(
            docs,
            _source_key(),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            _exponential_key(quality, seed).alias("key"),
        )
        # For any qualities, a band's expected share of its source is under 1 / (e * salt buckets).
        band = F.floor(F.log("key") * num_salt_buckets(docs.sparkSession))
        self._docs = keyed.withColumn("band", band)
        self._keys = checkpoint(
            self._docs.withColumn("doc_id", F.col("row.doc_id")).drop("row")
        )

        bands = self._keys.groupBy("source_key", "band").agg(
            F.sum("size").alias("size")
        )
        bands = checkpoint(bands)
        targets = _compute_targets(bands, weights, scale, max_epochs)
        cutoffs = _compute_cutoffs(self._keys, bands, targets)
        self._plan = Lookup(targets.join(cutoffs, "source_key", "left"), "source_key")

    def allocation(self) -> DataFrame:
        """Return each row's size, its source's size and target, and its sampled size, ``taken``."""
        return self._with_copies(self._keys).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "source_key.source",
        )

    def documents(self, epoch_column: str = "epoch") -> DataFrame:
        """Return the mixed corpus, one copy of a row per sampled epoch, without shuffling text.

        ``epoch_column`` is zero-based and overwrites any column of the same name.
        """
        epochs = F.posexplode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        copies = self._with_copies(self._docs).select("row", epochs)
        row_with_epoch = F.col("row").withField(f"`{epoch_column}`", F.col("pos"))
        return copies.select(row_with_epoch.alias("row")).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        in_last_band = (F.col("band") == F.col("last_band")) & (
            F.col("key") <= F.col("last_key")
        )
        extra_copy = F.when(
            (F.col("band") < F.col("last_band")) | in_last_band, 1
        ).otherwise(0)
        copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
        return self._plan.join(df).withColumn("copies", copies)


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _exponential_key(quality: Column, seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    rate = F.least(
        F.greatest(_sanitize_weight(quality), F.lit(_LEAST_QUALITY)),
        F.lit(_MOST_QUALITY),
    )
    return -F.log((hash_bits + 0.5) / 2**_RANDOM_BITS) / rate


def _sanitize_weight(weight: Column) -> Column:
    return F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))


def _compute_targets(
    bands: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remaining ``budget``."""
    sizes = bands.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(_sanitize_weight(F.col("weight"))).alias("weight")
    )
    sources = checkpoint(
        sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_epochs

    # Water-filling: raise the size per unit of weight until no more sources hit their cap.
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level > cap
        total, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            break
        level = max(level, (scale * total - capped_size) / uncapped_weight)
        prev_num_capped = num_capped

    target = F.least(weight * level, cap.cast("double"))
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    budget = target - epochs * size
    return sources.select(
        "source_key",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        budget.alias("budget"),
    )


def _compute_cutoffs(
    keys: DataFrame, bands: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the band and key at which each source's budget is exhausted.

    The prefix sum has two levels, so that no task sorts an entire source: first over the band
    totals, then over the documents in the band that contains the cutoff.
    """
    size, budget = F.col("size"), F.col("budget")

    def remaining_budget(order: str) -> Column:
        return budget - (
            F.sum(size).over(Window.partitionBy("source_key").orderBy(order)) - size
        )

    cutoff_bands = (
        bands.join(targets, "source_key")
        .withColumn("budget", remaining_budget("band"))
        .filter((budget > 0) & (budget <= size))
        .select("source_key", "band", "budget")
    )
    return (
        Lookup(cutoff_bands, "source_key", "band")
        .join(keys, "inner")
        .groupBy("source_key", "band", "budget", "key")
        .agg(F.sum(size).alias("size"))
        .withColumn("fits", remaining_budget("key") >= size / 2)
        .groupBy("source_key", F.col("band").alias("last_band"))
        .agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("last_key"))
    )
