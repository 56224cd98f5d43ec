import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest

from punctua.llm.queries import LISTED_URL_RULES, run_url_filter
from punctua.llm.url_filter import RuleMiningConfig, classify_urls, mine_block_rules
from tests.llm.support import table
from tests.support.compare import records, collect_sorted_tuples

LABELLED_URL_SCHEMA = "url string, bad boolean"
URL_LIST_SCHEMA = "host string, path string, verdict string"
MINING = RuleMiningConfig(min_support=0.01, min_count=5, min_confidence=0.8)


def generate_labelled_urls(seed, count):
    """Yield synthetic ``(url, is_bad)`` pairs with 3% label noise.

    A URL is bad if it contains both "free" and "bets", or its host is best-pills.example.
    """
    rng = random.Random(seed)
    for _ in range(count):
        prefix = rng.choice(["free", "city", "best"])
        suffix = rng.choice(["news", "shop", "pills"])
        section = rng.choice(["bets", "books", "maps"])
        is_bad = (prefix, section) == ("free", "bets") or (prefix, suffix) == (
            "best",
            "pills",
        )
        url = f"https://{prefix}-{suffix}.example/{section}/{rng.randrange(999)}"
        yield url, is_bad != (rng.random() < 0.03)


def tokenize_url(url):
    host, _, path = url.partition("://")[2].partition("/")
    parts = {"host": host, "path": path}
    return sorted(
        {
            f"{part}:{word}"
            for part in parts
            for word in re.findall("[a-z]+", parts[part])
        }
    )


def get_expected_verdict(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in LISTED_URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.fixture(scope="module")
def examples():
    return list(generate_labelled_urls(1, 1500))


@pytest.fixture(scope="module")
def mined(spark, examples):
    return mine_block_rules(
        table(spark, LABELLED_URL_SCHEMA, [*examples, ("x://free/bets", None)]), MINING
    )


def brute_force_rules(examples, least_count):
    n_urls, n_bad = Counter(), Counter()
    for url, is_bad in examples:
        for itemset in (
            c for size in (1, 2, 3) for c in combinations(tokenize_url(url), size)
        ):
            n_urls[itemset] += 1
            n_bad[itemset] += is_bad
    candidates = {
        c: n / n_urls[c]
        for c, n in n_bad.items()
        if n >= least_count and n / n_urls[c] >= 0.8
    }
    return {
        rule: (n_bad[rule] / len(examples), confidence)
        for rule, confidence in candidates.items()
        if not any(
            set(other) < set(rule) and candidates[other] >= confidence
            for other in candidates
        )
    }


def index_rules_by_tokens(rules_df):
    return {
        tuple(rule["tokens"]): (rule["support"], rule["confidence"])
        for rule in records(rules_df)
    }


def test_mined_rules_match_brute_force(mined, examples):
    expected = brute_force_rules(examples, least_count=15)
    assert ("host:free", "path:bets") in expected
    assert index_rules_by_tokens(mined) == expected


@pytest.mark.parametrize("basket_tokens", [0, 9, 12])
def test_mines_all_rules_from_urls_with_many_tokens(spark, basket_tokens):
    # Synthetic paths of 2 to 16 letters, labelled bad if they contain x, y and z (10% label noise).
    rng = random.Random(3)
    paths = [rng.sample("abcdefghijklmnopxyz", rng.randint(2, 16)) for _ in range(200)]
    examples = [
        (
            "x://host/" + "/".join(path),
            (set("xyz") <= set(path)) != (rng.random() < 0.1),
        )
        for path in [*paths, *paths[:40]]
    ]
    expected = brute_force_rules(examples, least_count=MINING.min_count)
    assert ("path:x", "path:y", "path:z") in expected
    config = replace(MINING, basket_tokens=basket_tokens)
    assert (
        index_rules_by_tokens(
            mine_block_rules(table(spark, LABELLED_URL_SCHEMA, examples), config)
        )
        == expected
    )


def test_mined_rules_classify_held_out_urls(spark, mined):
    classified_df = classify_urls(
        table(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 500)),
        table(spark, URL_LIST_SCHEMA),
        mined,
    )
    outcomes = collect_sorted_tuples(classified_df, "bad", "verdict")
    assert (
        sum(is_bad == (verdict == "block") for is_bad, verdict in outcomes)
        >= 0.94 * 500
    )


def test_listed_rules_override_mined_rules_and_ties_resolve_to_block(spark, mined):
    listed_rules = [
        ("best-pills.example", "/maps", "allow"),
        ("a", "", "allow"),
        ("a", "", "block"),
    ]
    urls = [
        ("x://a", 0),
        ("x://best-pills.example/books", 1),
        ("x://best-pills.example/maps", 2),
    ]
    classified_df = classify_urls(
        table(spark, "url string, mined int", urls),
        table(spark, URL_LIST_SCHEMA, listed_rules),
        mined,
    )
    assert collect_sorted_tuples(classified_df, "mined", "verdict") == [
        (0, "block"),
        (1, "block"),
        (2, "allow"),
    ]


def test_longest_matching_listed_rule_takes_precedence(spark, mined):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://COM/",
        "http://example.com?/en/",
    ]
    urls += [
        "http://WWW.Example.com/en/x#a?b",
        "http://a.www.example.com/en/",
        "x://É.net/es/\n",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
    ]
    urls += [
        "a://example.com/en/b://c.net/",
        "http://net/fr",
        f"x://{'a.' * 50_000}net/fr/",
    ]
    urls_df = table(
        spark,
        "n int, url string, host int",
        [(n, url, 0) for n, url in enumerate(urls)] * 2,
    )
    classified_df = classify_urls(
        urls_df, table(spark, URL_LIST_SCHEMA, LISTED_URL_RULES), mined
    )
    expected = [
        (n, *get_expected_verdict(url)) for n, url in enumerate(urls) for _ in range(2)
    ]
    assert (
        collect_sorted_tuples(classified_df, "n", "host", "path", "rule", "verdict")
        == expected
    )


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "x://a/" + "/".join(map("".join, combinations("abcdefghijkl", 2)))
    rows = [(long_url, True)] * 100 + [("x://a/", False), (None, True)] * 100
    rules = index_rules_by_tokens(
        mine_block_rules(table(spark, LABELLED_URL_SCHEMA, rows), MINING)
    )
    assert set(rules) == {
        (token,) for token in tokenize_url(long_url) if token != "host:a"
    }


def test_empty_input_returns_no_rules_or_verdicts(spark):
    rules_df = mine_block_rules(table(spark, LABELLED_URL_SCHEMA))
    assert rules_df.collect() == []
    assert (
        classify_urls(
            table(spark, LABELLED_URL_SCHEMA), table(spark, URL_LIST_SCHEMA), rules_df
        ).collect()
        == []
    )


def test_query_applies_listed_rules_to_every_page(spark, corpus, corpus_rows):
    actual = collect_sorted_tuples(
        run_url_filter(spark, corpus), "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == sorted(
        (p["page_id"], *get_expected_verdict(p["url"])) for p in corpus_rows("pages")
    )
