"""Tests for listed (allowlist/blocklist) and mined URL rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from emberline.llm import queries
from emberline.llm.definitions import LISTED_URL_RULES_SQL
from emberline.llm.url_filter import (
    MiningConfig,
    drop_blocked,
    classify_urls,
    mine_rules,
)
from tests.compare import DuckDBTables, assert_same_rows
from tests.llm.corpus import to_multiset, table, add_colliding_columns

PAGES = "page_id bigint, url string"
LABELLED = "url string, unwanted boolean"
LISTED = "host string, path string, verdict string"
MINED = "tokens array<string>, support double, confidence double"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://org/",
    "HTTP://A.ÉXAMPLE.Example.ORG/es/X?y#z",
    "http://notexample.org/es/",
    "http://example.org/ES/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://example.org?/es/",
    "http://example.org/en/1#/x?y",
    "http://a.com/de?u=http://b.com/de/",
    "x?://.com/fr/\n://",
    "http://" + "a." * 5000 + "com/de/" + "long/" * 20_000 + "9" * 30,
]


def generate_labelled_urls(seed, count):
    """Generate URLs labelled unwanted if they contain both "free" and "prizes", or "casino", with 2% label noise."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["news", "free", "shop", "wiki"]) + rng.choice(
            [".example.net", ".example.com"]
        )
        topic = rng.choice(["sport", "prizes", "recipes", "maps", "casino"])
        unwanted = host.startswith("free") and topic == "prizes" or topic == "casino"
        rows.append(
            (
                f"https://{host}/{topic}/{i}{rng.choice(['', '?ref=feed'])}",
                unwanted != (rng.random() < 0.02),
            )
        )
    return rows


def tokenize_url(url):
    parts = dict(
        zip(
            ("host", "path", "query"),
            re.search("://([^/?#]*)([^?#]*)([^#]*)", url).groups(),
            strict=True,
        )
    )
    tokens = {
        f"{name}:{word}"
        for name, part in parts.items()
        for word in re.findall("[a-z]+", part)
    }
    return tokens | {f"site:{parts['host']}"}


def reference_mine_rules(rows, config):
    match_counts = Counter()
    unwanted_counts = Counter()
    for url, unwanted in rows:
        for size in range(1, config.most_tokens + 1):
            for itemset in map(frozenset, combinations(tokenize_url(url), size)):
                match_counts[itemset] += 1
                unwanted_counts[itemset] += unwanted
    min_count = max(config.min_urls, config.min_support * len(rows))
    strong_rules = {
        rule: n / match_counts[rule]
        for rule, n in unwanted_counts.items()
        if n >= min_count and n / match_counts[rule] >= config.min_confidence
    }
    return {
        rule: (unwanted_counts[rule] / len(rows), confidence)
        for rule, confidence in strong_rules.items()
        if not any(
            other_rule < rule and other_confidence >= confidence
            for other_rule, other_confidence in strong_rules.items()
        )
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    train_rows = generate_labelled_urls(1, 1500)
    test_rows = generate_labelled_urls(2, 500)
    mined_rules = mine_rules(
        add_colliding_columns(
            table(
                spark, [*train_rows, ("https://free.example.net/maps/", None)], LABELLED
            )
        )
    )
    expected = reference_mine_rules(train_rows, MiningConfig())
    assert {
        frozenset(row.tokens): (row.support, row.confidence)
        for row in mined_rules.collect()
    } == expected
    assert (
        frozenset({"host:free", "path:prizes"}) in expected
        and frozenset({"host:free"}) not in expected
    )

    pages_df = table(spark, [(n, url) for n, (url, _) in enumerate(test_rows)], PAGES)
    classified_rows = sorted(
        classify_urls(pages_df, table(spark, [], LISTED), mined_rules).collect()
    )
    max_confidences = [
        max(
            (
                confidence
                for rule, (_, confidence) in expected.items()
                if rule <= tokenize_url(url)
            ),
            default=None,
        )
        for url, _ in test_rows
    ]
    assert [row.confidence for row in classified_rows] == max_confidences
    assert sum(
        (row.verdict == "block") == test_rows[row.page_id][1] for row in classified_rows
    ) >= 0.95 * len(test_rows)


def test_repeated_long_url_is_mined_without_enumerating_all_subsets(spark):
    words = ["".join(pair) for pair in combinations("abcdefghijkl", 2)]
    rows = [("https://example.net/" + "/".join(words), True)] * 20
    rows += [("https://example.net/", False), (None, True)] * 40
    assert to_multiset(
        mine_rules(table(spark, rows, LABELLED)).select("tokens")
    ) == to_multiset(([f"path:{w}"],) for w in words)


@pytest.mark.parametrize("is_large", [False, True])
def test_mining_finds_all_rules_in_urls_with_many_frequent_tokens(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(3)
    words = [letter * 2 for letter in "abcdefghijklmnopqrstuvwx"]
    rows = []
    for i in range(240):
        path_words = rng.sample(words, 15 if i % 2 else 7)
        rows.append(
            (
                "https://example.net/" + "/".join(path_words),
                {"aa", "mm", "xx"} <= set(path_words) or rng.random() < 0.2,
            )
        )
    mined_rules = mine_rules(table(spark, rows, LABELLED))
    expected = reference_mine_rules(rows, MiningConfig())
    assert {
        frozenset(row.tokens): (row.support, row.confidence)
        for row in mined_rules.collect()
    } == expected
    assert frozenset(
        {"path:aa", "path:mm", "path:xx"}
    ) in expected and mined_rules.count() == len(expected)


def test_listed_rules_take_precedence_and_ties_break_deterministically(
    spark, nothing_is_small
):
    listed_rules = [
        ("A.net", "/", "allow"),
        ("net", "/ab", "block"),
        ("b.net", None, "allow"),
        ("b.net", "", "block"),
    ]
    listed_rules += [
        (None, "/", "block"),
        ("net", "/", "maybe"),
        *((f"host{n}.org", "/", "block") for n in range(30)),
    ]
    mined_rules = [
        (["path:x", "path:y"], 0.1, 0.9),
        (["path:y"], 0.1, 0.9),
        (["path:x"], 0.1, 0.7),
        ([], 0.1, 1.0),
    ]
    expected = [
        (1, "http://a.net/x", "a.net/", "allow", "path:x"),
        (2, "http://a.net/ab", "net/ab", "block", None),
        (3, "http://b.net", "b.net", "block", None),
        (None, "http://c.net/x/y", None, "block", "path:y"),
        *[(5, "http://c.net/z", None, "allow", None)] * 2,
    ]
    pages_df = table(spark, [row[:2] for row in expected], PAGES).selectExpr(
        "*", "1 AS host", "2 AS place", "3 AS row"
    )
    rule_dfs = table(spark, listed_rules, LISTED), table(spark, mined_rules, MINED)
    classified_df = classify_urls(pages_df, *rule_dfs).select(
        "page_id", "rule", "verdict", "mined_rule"
    )
    assert to_multiset(classified_df) == to_multiset(
        (row[0], *row[2:]) for row in expected
    )
    assert to_multiset(drop_blocked(pages_df, *rule_dfs)) == to_multiset(
        (*row[:2], 1, 2, 3) for row in expected if row[3] == "allow"
    )


@pytest.mark.parametrize("with_rows", [True, False])
def test_query_matches_listed_rules_sql(spark, sample, tmp_path, with_rows):
    edge_cases_df = table(spark, [(None, url) for url in EDGE_CASE_URLS * 2], PAGES)
    pages_df = (
        spark.read.parquet(f"{sample}/pages.parquet")
        .select("page_id", "url")
        .union(edge_cases_df)
    )
    for name, df in {
        "pages": pages_df,
        "labels": spark.read.parquet(f"{sample}/labels.parquet"),
    }.items():
        add_colliding_columns(df).filter(str(with_rows)).coalesce(1).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    classified_df = queries.url_verdicts(spark, str(tmp_path))
    listed_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(listed_df, DuckDBTables(tmp_path).sql(LISTED_URL_RULES_SQL))
    assert classified_df.filter(
        "rule IS NULL AND verdict != IF(mined_rule IS NULL, 'allow', 'block')"
    ).isEmpty()
