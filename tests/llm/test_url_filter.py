"""Test listed rules on hand-labelled URLs, and mined rules against a brute-force itemset search.

All URLs are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbline.llm.queries import URL_RULES
from kerbline.llm.url_filter import classify_urls, create_listed_rules, mine_rules
from kerbline.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_same_rows
from tests.made_up import make_df

LABELLED = "url string, blocked boolean"
PAGES = "page_id long, url string"
URL_CASES = [
    (
        "https://A.Example.ORG/es/x?y#z",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://casino.org/", "casino.org", "/", "org/", "allow"),
    ("http://casino.org", "casino.org", "", None, "block"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://telecom/de/", "telecom", "/de/", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("x://É.com?to=http://b.com/de/", "É.com", "", None, "allow"),
    ("http://free.net/en/pills\n", "free.net", "/en/pills\n", None, "block"),
    ("http://free.net/news", "free.net", "/news", None, "allow"),
    ("http://pills.net/free", "pills.net", "/free", None, "allow"),
    (
        "http://a.net/" + "long/" * 20_000,
        "a.net",
        "/" + "long/" * 20_000,
        None,
        "allow",
    ),
    ("casino.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_examples():
    """Yield labelled URLs, blocking "casino", "free" with "pills", and a random 5% of the rest."""
    rng = random.Random(4)
    for _ in range(600):
        site = rng.choice(["casino", "free", "shop", "wiki"])
        page = rng.choice("abc")
        topic = rng.choice(["pills", "news", "maps"])
        tld = rng.choice(["net", "com"])
        blocked = (
            site == "casino"
            or (site, topic) == ("free", "pills")
            or rng.random() < 0.05
        )
        tokens = (f"host:{site}", f"host:{tld}", f"path:{topic}", f"path:{page}")
        yield f"https://{site}.{tld}/{topic}/{page}", blocked, sorted(tokens)


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(url, blocked) for url, blocked, _ in make_labelled_examples()]
    return mine_rules(
        make_df(spark, [*rows, (None, True), ("http://wiki.net/", None)], LABELLED)
    )


def reference_minimal_rules(examples, total_rows):
    row_counts, blocked_counts = Counter(), Counter()
    for _, blocked, tokens in examples:
        itemsets = [
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ]
        row_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = [
        itemset
        for itemset, count in blocked_counts.items()
        if count >= max(10, 0.8 * row_counts[itemset])
    ]
    minimal_itemsets = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    return [
        (
            list(itemset),
            blocked_counts[itemset] / total_rows,
            blocked_counts[itemset] / row_counts[itemset],
        )
        for itemset in sorted(minimal_itemsets)
    ]


def test_mines_minimal_rules_meeting_support_and_confidence(mined):
    expected = reference_minimal_rules(make_labelled_examples(), 601)
    assert [rule[0] for rule in expected] == [
        ["host:casino"],
        ["host:free", "path:pills"],
    ]
    assert_same_rows(
        mined.select("tokens", "support", "confidence").collect(), expected
    )


@pytest.mark.parametrize("basket_tokens", [1, 4])
def test_finds_all_rules_when_urls_exceed_basket_size(spark, basket_tokens):
    rng, examples = random.Random(5), []
    for _ in range(400):
        segments = sorted(rng.sample("abcdefgh", rng.randint(1, 7)))
        blocked = (
            {*"abc"} <= {*segments} or {*"gh"} <= {*segments} or rng.random() < 0.05
        )
        tokens = ["host:site", *(f"path:{segment}" for segment in segments)]
        examples.append((f"http://site/{'/'.join(segments)}", blocked, tokens))
    expected = reference_minimal_rules(examples, 400)
    assert {len(rule[0]) for rule in expected} >= {2, 3}

    labelled_df = make_df(spark, [row[:2] for row in examples], LABELLED)
    rules_df = mine_rules(labelled_df, basket_tokens=basket_tokens)
    assert_same_rows(
        rules_df.select("tokens", "support", "confidence").collect(), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_listed_rules_take_precedence_over_mined_rules(
    spark, set_conf, mined, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    expected = [
        *((i // 2, *row) for i, row in enumerate(URL_CASES)),
        *[(None, *URL_CASES[0])] * 2,
    ]
    pages_df = make_df(spark, [row[:2] for row in expected], PAGES)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "key", "has"], F.lit("given"))
    )
    classified_df = classify_urls(
        pages_df, create_listed_rules(spark, URL_RULES), mined
    )
    actual = classified_df.select(
        "page_id", "url", "host", "path", "rule", "verdict"
    ).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("blocked", "rule_count"), [(50, 61), (25, 0)])
def test_frequent_long_url_does_not_cause_combinatorial_explosion(
    spark, blocked, rule_count
):
    long_url = "http://spam.net/" + "/".join(f"word{i}" for i in range(60))
    rows = [(long_url, i < blocked) for i in range(50)] + [
        ("http://wiki.net/", False)
    ] * 100
    rules = mine_rules(make_df(spark, rows, LABELLED)).collect()
    assert len(rules) == rule_count and all(len(rule.tokens) == 1 for rule in rules)


def test_allows_all_urls_when_rules_are_empty(spark):
    empty_rules = create_listed_rules(spark, []), mine_rules(
        make_df(spark, [], LABELLED)
    )
    assert (
        classify_urls(make_df(spark, [(1, "a://b/")], PAGES), *empty_rules)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(make_df(spark, [], PAGES), *empty_rules).isEmpty()
