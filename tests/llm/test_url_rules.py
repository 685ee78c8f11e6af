"""Test the Bloom filter cascade and URL rules against brute force. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.bloom_cascade import BloomCascade
from tallyloom.llm.jobs import URL_RULES, page_url_verdicts
from tallyloom.llm.jobs_sql import PAGE_URL_VERDICTS
from tallyloom.llm.url_rules import apply_url_rules, create_rules_df
from tests.llm.support import get_physical_plan
from tests.support import assert_matches_sql, assert_rows_equal

RULES_SCHEMA = "verdict string, host string, path string"


def test_cascade_is_exact_on_known_keys_unlike_single_bloom_filter(spark):
    keys_df = spark.range(60_000).select("id", F.col("id").cast("string").alias("key"))
    is_member = F.col("id") % 20 == 0
    cascade = BloomCascade.build(keys_df.where(is_member), keys_df)
    assert keys_df.where(cascade.contains(F.col("key")) != is_member).isEmpty()
    assert (
        keys_df.where(cascade.levels[0].passes(F.col("key")) != is_member).count() > 100
    )
    assert (
        len(cascade.levels) > 3
        and sum(8 * len(level.words) for level in cascade.levels) < 2 * 3000
    )


def test_parses_edge_case_urls_and_selects_best_matching_rule(spark, table):
    long_host = "a." * 50_000 + "net"
    long_path = "/fr/" + "b" * 100_000
    expected = [
        (
            "https://WWW.Example.com/en/a?b/c#d",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/://a.com/\n", "net", "/es/://a.com/\n", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/fr/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
    ]
    pages_df = table([(row[0], 0) for row in expected], "url string, host int")
    assert_rows_equal(
        apply_url_rules(pages_df, create_rules_df(spark, URL_RULES)), expected
    )


@pytest.mark.parametrize("rules_per_cascade", [1000, 40])
def test_random_rules_match_brute_force(table, rules_per_cascade):
    rng = random.Random(0)

    def generate_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "cc"], k=rng.randint(1, max_labels))
        )
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(70)
    ]
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(1500)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else "block",
            )
        )
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("block", None, "/"),
        ("block", "a", "b/"),
    ]
    pages_df = table([row[:1] for row in expected], "url string")
    assert_rows_equal(
        apply_url_rules(
            pages_df,
            table(rules + invalid_rules, RULES_SCHEMA),
            "block",
            rules_per_cascade,
        ),
        expected,
    )


def test_handles_empty_pages_or_rules(spark, table):
    pages_df = table([("http://a.com/",)], "url string")
    assert_rows_equal(
        apply_url_rules(pages_df, create_rules_df(spark, [])).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert apply_url_rules(
        pages_df.limit(0), create_rules_df(spark, URL_RULES)
    ).isEmpty()


def test_job_matches_sql_without_joins_shuffles_or_python_udfs(spark, rough):
    verdicts_df = page_url_verdicts(spark, rough)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(verdicts_df))
    assert_matches_sql(verdicts_df, rough, PAGE_URL_VERDICTS)
