"""Tests for Bloom cascades and URL rules against brute-force references. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest

from latewatch.llm.bloom_cascade import BloomCascade
from latewatch.llm.url_filter import classify_urls
from latewatch.schemas import STRING, make_schema
from latewatch.settings import BROADCAST_BYTES
from tests.llm.support import PAGES, rows, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

RULES = make_schema(host=STRING, path=STRING, verdict=STRING)


def test_cascade_is_exact_over_universe_despite_per_level_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(
        universe_df.filter("key LIKE '%7'"), universe_df, 20_000, shrink=0.2
    )
    keys = [str(i) for i in range(20_000)]
    assert len(cascade.levels) > 3
    assert cascade.contains(pa.array(keys)).tolist() == [
        key.endswith("7") for key in keys
    ]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_longest_matching_rule_takes_precedence(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [make_host_and_path() for _ in range(1_000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = rows(
        spark, PAGES, enumerate(f"https://{host}{path}" for host, path in url_parts)
    )
    verdicts_df = classify_urls(pages_df, rows(spark, RULES, rules))
    assert_same_rows(verdicts_df, expected)
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


def test_handles_edge_case_rows(spark):
    rules = [("ORG", "/", "allow"), ("x.org", None, "allow"), ("x.org", None, "allow")]
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("net", "/", None),
        ("n", "et", "allow"),
    ]
    cases = [
        (1, "HTTP://A.\xc9.Org/P?q#f", "a.\xc9.org", "/P", "org/", "allow"),
        (1, "http://a.org?u=http://b/c", "a.org", "", None, "block"),
        (None, "://x.org#/", "x.org", "", "x.org", "allow"),
        (2, "http://borg/", "borg", "/", None, "block"),
        (
            3,
            "http://net/" + "x\n" * 500_000,
            "net",
            "/" + "x\n" * 500_000,
            None,
            "block",
        ),
        (4, "org/", "", "", None, "block"),
        (5, None, "", "", None, "block"),
        (5, None, "", "", None, "block"),
    ]
    pages_df = with_conflicting_columns(rows(spark, PAGES, cases))
    verdicts_df = classify_urls(pages_df, rows(spark, RULES, rules), default="block")
    assert_same_rows(verdicts_df, [(page_id, *rest) for page_id, _, *rest in cases])
    assert classify_urls(pages_df, rows(spark, RULES, [])).filter(
        "rule IS NULL"
    ).count() == len(cases)
