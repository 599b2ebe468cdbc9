"""Tests for manual and mined URL rules. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from axlemart.llm.jobs import URL_RULES, MANUAL_VERDICTS_SQL, filter_urls
from axlemart.llm.urls import MinedRule, classify_urls, mine_rules, tokenize_url
from axlemart.operators.sets import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    generate_words,
    add_conflicting_columns,
)

URL_CASES = {
    "https://A.Example.ORG/es/x?q=/en/#top": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://casino.org/win": ("casino.org", "/win", "org/", "allow"),
    "http://a.org": ("a.org", "", None, "allow"),
    "http://É.com/DE/?r=http://x.com/de/": ("É.com", "/DE/", None, "allow"),
    "http://my-casino.net/a/WIN": ("my-casino.net", "/a/WIN", None, "block"),
    "http://casino.net/"
    + "a/" * 50_000
    + "win": ("casino.net", "/" + "a/" * 50_000 + "win", None, "block"),
    "http://casino.net#/win": ("casino.net", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_manual_rule_takes_precedence(spark):
    pages = add_conflicting_columns(
        create_local_table(spark, [(url,) for url in URL_CASES] * 2, "url string")
    )
    mined_rules = [MinedRule(("host:casino", "path:win"), 0.1, 1.0)]
    classified_df = classify_urls(
        pages.selectExpr("*", "1 AS host"), URL_RULES, mined_rules
    )
    rows = classified_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_CASES
    assert len(rows) == 2 * len(URL_CASES)
    assert_columns_preserved(classified_df, pages)


def brute_force_rules(labelled, min_support: float) -> set[MinedRule]:
    rows = (
        labelled.dropna(subset="verdict")
        .select(tokenize_url("url"), "verdict")
        .collect()
    )
    match_counts, block_counts = Counter(), Counter()
    for tokens, verdict in rows:
        subsets = [
            subset
            for size in (1, 2, 3)
            for subset in combinations(sorted(tokens), size)
        ]
        match_counts.update(subsets)
        block_counts.update(subsets if verdict == "block" else [])
    frequent_itemsets = [
        tokens
        for tokens, count in block_counts.items()
        if count >= min_support * len(rows)
    ]
    confident_itemsets = {
        tokens
        for tokens in frequent_itemsets
        if block_counts[tokens] / match_counts[tokens] >= 0.9
    }
    minimal_itemsets = {
        tokens
        for tokens in confident_itemsets
        if not any(set(other) < set(tokens) for other in confident_itemsets)
    }
    return {
        MinedRule(
            itemset,
            block_counts[itemset] / len(rows),
            block_counts[itemset] / match_counts[itemset],
        )
        for itemset in minimal_itemsets
    }


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(0)
    rows = [(None, "block"), ("http://unlabelled.net/", None)]
    for _ in range(400):
        site = rng.choice(["shop", "news", "pills"])
        page = rng.choice(["buy", "read", "faq"])
        is_spam = site == "pills" or (site, page) == ("shop", "buy")
        url = f"http://{site}.{rng.choice(['com', 'net'])}/{page}/{rng.randrange(6)}"
        rows.append(
            (url, "block" if rng.random() < (0.96 if is_spam else 0.05) else "allow")
        )
    labelled = create_local_table(spark, rows, "url string, verdict string")

    mined_rules = mine_rules(add_conflicting_columns(labelled), min_support=0.02)
    assert set(mined_rules) == brute_force_rules(labelled, 0.02)
    assert {("host:pills",), ("host:shop", "path:buy")} <= {
        rule.tokens for rule in mined_rules
    }


@pytest.mark.parametrize("long_ones", [8, 5, 4, 1])
def test_mines_rule_regardless_of_token_distance(spark, as_if_large, long_ones):
    filler = "/".join(map(str, range(30)))
    rows = [(f"http://shop.net/{filler}/buy?now", "block")] * long_ones
    rows += [("http://shop.net/buy?now", "block")] * (8 - long_ones)
    for url in (
        f"shop.net/{filler}/buy",
        f"shop.net/{filler}?now",
        f"news.net/{filler}/buy?now",
    ):
        rows += [(f"http://{url}", "allow")] * 8
    labelled = create_local_table(spark, rows, "url string, verdict string")

    mined_rules = mine_rules(labelled, min_support=0.25)
    assert mined_rules == [MinedRule(("host:shop", "path:buy", "query:now"), 0.25, 1.0)]
    assert set(mined_rules) == brute_force_rules(labelled, 0.25)


@pytest.mark.parametrize(("size", "fillers"), [(4, 0), (6, 30)])
def test_mined_rule_includes_all_required_tokens(spark, size, fillers):
    required_tokens = list("abcdef"[:size])
    filler = list(map(str, range(fillers)))
    paths = [
        (required_tokens, "block"),
        *(
            (list(subset), "allow")
            for subset in combinations(required_tokens, size - 1)
        ),
    ]
    rows = [
        ("http://shop.net/" + "/".join(filler + path), verdict)
        for path, verdict in paths
    ] * 4
    mined_rules = mine_rules(
        create_local_table(spark, rows, "url string, verdict string")
    )
    assert mined_rules == [
        MinedRule(
            tuple(f"path:{token}" for token in required_tokens), 1 / (size + 1), 1.0
        )
    ]


def test_long_repeated_url_does_not_cause_combinatorial_explosion(spark):
    rows = [("http://spam.net/" + "/".join(generate_words(0, 45)), "block")] * 20 + [
        ("http://fine.net/", "allow")
    ] * 20
    labelled = create_local_table(spark, rows, "url string, verdict string")
    assert ("host:spam",) in [rule.tokens for rule in mine_rules(labelled)]


def test_handles_empty_tables_and_no_rules(spark):
    empty_df = create_local_table(spark, [], "url string, verdict string")
    assert (
        mine_rules(empty_df) == []
        and classify_urls(empty_df, URL_RULES, []).collect() == []
    )
    assert (
        classify_urls(
            create_local_table(spark, [("http://a.b/",)], "url string"), [], []
        )
        .first()
        .verdict
        == "allow"
    )


def test_manual_rule_verdicts_match_sql_reference(spark, sample_data):
    connection = duckdb.connect()
    connection.read_parquet(str(sample_data / "sf0.01" / "pages.parquet")).create_view(
        "pages"
    )
    classified_rows = filter_urls(spark, str(sample_data / "sf0.01")).collect()
    actual = [(*row[:4], row.rule and row.verdict) for row in classified_rows]
    assert sorted(actual) == sorted(connection.sql(MANUAL_VERDICTS_SQL).fetchall())
