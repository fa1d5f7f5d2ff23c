"""Allowing and blocking URLs by host and path rules, without joining the corpus to the rules."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from wordatlas.llm.bloom import Cascade
from wordatlas.llm.columns import (
    ascii_lower,
    named,
    unique_column_name,
    with_struct_fields,
)
from wordatlas.plans.layout import with_column_evaluated_once
from wordatlas.plans.workspace import materialize

# A cascade is embedded in the query plan and uses at most 12 bytes per rule, even for 2^64 keys.
RULES_PER_CASCADE = 1_000_000
VERDICTS = ("allow", "block")
_URL = r"://([^/?#]*)([^?#]*)"
_FIT = "struct<length: int, host_length: int, rule: string, blocked: boolean>"


def split_url(url: Column) -> Column:
    """Extract the ``host`` after the first ``://``, with A-Z lowercased, and the ``path``.

    Both are empty if the URL is null or has no ``://``. No other normalization is applied; the host
    includes any port.
    """
    url = coalesce(url.cast("string"), lit(""))
    host, path = (regexp_extract(url, _URL, group) for group in (1, 2))
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` (allow or block).

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches pages on its host or
    any subdomain whose path starts with the rule's path. The longest match takes precedence, with
    ties broken by the longer host; a rule listed with both verdicts blocks. A null path is treated
    as empty, and rules with a missing host or unknown verdict are ignored. Unmatched pages,
    including those with null, empty or malformed URLs, get a null rule and the ``default`` verdict.
    Duplicate pages get the same result, URLs may have any length, and either input may be empty.
    Existing columns with the output names are overwritten; others are preserved.

    Each page generates a few candidate rule keys (host suffix plus path prefix). A Bloom filter
    cascade built over all candidate keys identifies exactly which are rules, and a second one
    identifies the blocking rules. This avoids joining or shuffling pages, so hot hosts cause no
    skew. The cascade is only exact for these keys, so ``pages`` must be deterministic. Very large
    rule sets are applied in multiple passes.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    rules = materialize(_normalize_rules(rules))
    num_passes = math.ceil(rules.count() / RULES_PER_CASCADE)
    page_count = pages.count()

    match_col = unique_column_name(pages, "fit")
    pages = with_struct_fields(pages, split_url(named(url))).withColumn(
        match_col, lit(None).cast(_FIT)
    )
    for pass_index in range(num_passes):
        pages = materialize(pages) if pass_index else pages
        rule_batch = rules.filter(pmod(F.hash("key"), lit(num_passes)) == pass_index)
        pages = with_column_evaluated_once(
            pages,
            match_col,
            greatest(match_col, _longest_matching_rule(pages, page_count, rule_batch)),
        )
    is_blocked = coalesce(col(match_col).blocked, lit(default == "block"))
    verdict = when(is_blocked, "block").otherwise("allow")
    return pages.withColumns({"rule": col(match_col).rule, "verdict": verdict}).drop(
        match_col
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return valid, deduplicated rules: ``key``, host label count, path length and ``blocked``."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    length_cols = size(split(host, r"\.")).alias("labels"), length(path).alias(
        "characters"
    )
    grouped = rules.filter(is_valid).groupBy(
        concat(host, path).alias("key"), *length_cols
    )
    return grouped.agg(F.max(col("verdict") == "block").alias("blocked"))


def _longest_matching_rule(
    pages: DataFrame, page_count: int, rules: DataFrame
) -> Column:
    """Build an expression for the longest rule matching a row of ``pages``, or null if none."""
    rule_stats = rules.agg(collect_set("labels"), collect_set("characters"), count("*"))
    label_counts, path_lengths, rule_count = rule_stats.first()
    if not rule_count:
        return lit(None).cast(_FIT)

    def build_candidate_keys(label_count: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -label_count)
        return transform(
            lit(path_lengths), lambda n: concat(suffix, left(col("path"), n))
        )

    def build_match(key: Column) -> Column:
        host = substring_index(key, "/", 1)
        return struct(length(key), length(host), key, block_filter.contains(key)).cast(
            _FIT
        )

    candidate_keys = flatten(transform(lit(label_counts), build_candidate_keys))
    universe = pages.select(explode(candidate_keys).alias("key"))
    rule_filter = Cascade.of(
        rules, universe, page_count * len(label_counts) * len(path_lengths)
    )
    block_filter = Cascade.of(rules.filter("blocked"), rules, rule_count)
    return array_max(
        transform(
            F.filter(candidate_keys, lambda key: rule_filter.contains(key)), build_match
        )
    )
