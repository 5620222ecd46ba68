"""Match URLs against allow and block rules using Bloom filter cascades.

A rule's key is its host concatenated with its path. A URL's candidate keys combine its host
suffixes and path prefixes, at the lengths that occur in the rules. The cascades are exact over the
universe of all candidate keys, so pages are classified map-side, without a join.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.bloom_cascade import BloomCascade
from latewatch.llm.urls import extract_host, lower_ascii, extract_path
from latewatch.settings import BROADCAST_BYTES
from latewatch.workspace import checkpoint, checkpoint_to_parquet

Verdict = Literal["allow", "block"]

_RANKED_RULE_TYPE = "struct<length: int, verdict: string, rule: string>"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: Verdict = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path, which is empty or starts with a slash, is a prefix of the URL's. The longest match
    wins; ties prefer block rules, then the lexicographically greatest rule. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A null rule
    path is treated as empty; rules without a host or a valid verdict are ignored. Rows are
    classified independently, so ids may be null or duplicated. Other columns are ignored, and
    either table may be empty.

    If the cascades would exceed ``BROADCAST_BYTES``, rules are sharded by hash, one pass per shard.
    """
    rules = checkpoint(_prepare_rules(rules))
    url = F.col("url").cast("string")
    urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    keys = _candidate_join_keys(rules)
    universe_size = urls.agg(F.sum(F.size(keys))).first()[0] or 0
    cascade_bytes = BloomCascade.expected_bytes(rules.count(), universe_size)
    num_shards = (
        int(cascade_bytes // max(BROADCAST_BYTES.get(pages.sparkSession), 1024)) + 1
    )

    urls = urls.withColumn("best", F.lit(None).cast(_RANKED_RULE_TYPE))
    for shard in range(num_shards):
        shard_keys = F.filter(keys, lambda key: _hash_bucket(key, num_shards) == shard)
        shard_rules = rules.filter(_hash_bucket(F.col("key"), num_shards) == shard)
        input_df = checkpoint_to_parquet(urls) if shard else urls
        urls = _apply_rules(
            input_df, shard_keys, shard_rules, universe_size // num_shards
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return urls.select("page_id", "host", "path", "best.rule", verdict)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        (host != "")
        & path.rlike(r"\A(/|\z)")
        & F.col("verdict").isin(*get_args(Verdict))
    )
    return rules.filter(is_valid).select(
        F.concat(host, path).alias("key"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _candidate_join_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys, one per distinct (host label count, path length) in ``rules``.

    The key count grows with the number of distinct lengths, not the number of rules.
    """
    shapes = rules.agg(F.collect_set(F.struct("labels", "path_length")).alias("shapes"))
    lengths = shapes.select("shapes.labels", "shapes.path_length").first()
    label_counts, path_lengths = (
        F.lit(values).cast("array<int>") for values in lengths
    )

    def build_key(label_count: Column, path_length: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )
        return F.concat(host_suffix, F.left("path", path_length))

    return F.array_distinct(F.zip_with(label_counts, path_lengths, build_key))


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def _apply_rules(
    urls: DataFrame, keys: Column, rules: DataFrame, universe_size: int
) -> DataFrame:
    """Update each row's ``best`` rule if ``rules`` contains a higher-priority match."""
    universe = urls.select(F.explode(keys).alias("key"))

    def get_best_match(verdict: Verdict) -> Column:
        ranked = F.transform(
            verdict, lambda key: F.struct(F.length(key), F.lit(verdict), key)
        )
        return F.array_max(ranked).cast(_RANKED_RULE_TYPE)

    matches = {}
    for verdict in get_args(Verdict):
        rule_keys = rules.filter(F.col("verdict") == verdict).select("key")
        cascade = BloomCascade.build(rule_keys, universe, universe_size)
        matches[verdict] = cascade.members(urls.sparkSession, F.col("keys"))
    best_match = F.greatest("best", *map(get_best_match, matches))
    urls_with_matches = urls.withColumn("keys", keys).withColumns(matches)
    return urls_with_matches.withColumn("best", best_match).select(*urls.columns)
