"""Tests that URL verdicts match a brute-force scan of the rules. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, count_if

from tests.llm.support import (
    ascii_lower,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from tests.support import rows
from wordatlas.llm import urls
from wordatlas.llm.bloom import Cascade
from wordatlas.llm.columns import local_table
from wordatlas.llm.queries import URL_RULES

RULES_SCHEMA = "host string, path string, verdict string"
URL_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/x?y#z",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x?u=ftp://É.com/de/\n://org/", "É.com", "/de/\n://org/", "com/de/", "block"),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    (f"a://{'b.' * 50_000}org/", f"{'b.' * 50_000}org", "/", "org/", "allow"),
]


def make_pages(spark, page_urls):
    return local_table(spark, ((url,) for url in page_urls), "url string")


def reference_verdict(url: str, rules: list) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for rule_host, prefix, verdict in rules
        if f".{ascii_lower(host)}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return max(matches, default=(0, 0, None, "block"))[2:]


def test_applies_rules_to_edge_case_and_duplicate_urls(spark):
    pages_df = with_conflicting_columns(
        make_pages(spark, [case[0] for case in URL_CASES] * 2), "host", "verdict"
    )
    invalid_rules = [
        (None, "/", "block"),
        ("org", "/ES/", None),
        ("", "", "block"),
        ("or", "g/ES", "block"),
    ]
    result_df = urls.apply_url_rules(
        pages_df, local_table(spark, [*URL_RULES, *invalid_rules], RULES_SCHEMA)
    )
    actual = [
        (r.url, r.host, r.path, r.rule, r.verdict)
        for r in collect_and_check_passthrough(result_df)
    ]
    assert actual == URL_CASES * 2
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|Python|Arrow", plan)


def test_large_rule_set_in_two_passes_matches_brute_force(spark, monkeypatch):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefg", k=rng.randint(2, 4)))
        return host, "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    rules = [(*generate_host_and_path(), rng.choice(urls.VERDICTS)) for _ in range(300)]
    page_urls = ["http://" + "".join(generate_host_and_path()) for _ in range(2000)]
    monkeypatch.setattr(urls, "RULES_PER_CASCADE", 150)
    result_df = urls.apply_url_rules(
        make_pages(spark, page_urls), local_table(spark, rules, RULES_SCHEMA), "block"
    )
    expected = [(url, *reference_verdict(url, rules)) for url in page_urls]
    assert rows(result_df.select("url", "rule", "verdict")) == expected


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(20_000).select(
        col("id").cast("string").alias("key"), "id"
    )
    is_member = col("id") % 20 == 0
    key = col("key")
    cascade = Cascade.of(universe_df.filter(is_member), universe_df, 20_000)
    in_first_level = cascade.levels[0].passes(key)
    in_cascade = cascade.contains(key)
    error_counts = universe_df.agg(
        count_if(in_first_level != is_member), count_if(in_cascade != is_member)
    ).first()
    assert error_counts[0] > 100 and error_counts[1] == 0 and len(cascade.levels) > 2
    assert sum(64 * len(level.words) for level in cascade.levels) < 16 * 1000


def test_handles_empty_tables_and_rejects_invalid_default(spark):
    pages_df = make_pages(spark, ["http://org/"])
    rules_df = local_table(spark, URL_RULES, RULES_SCHEMA)
    assert rows(urls.apply_url_rules(pages_df.limit(0), rules_df)) == []
    assert rows(urls.apply_url_rules(pages_df, rules_df.limit(0))) == [
        ("http://org/", "org", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="default"):
        urls.apply_url_rules(pages_df, rules_df, "maybe")
