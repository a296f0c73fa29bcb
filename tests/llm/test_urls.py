"""Compare URL rule matching with a brute-force reference that tries every rule on every URL."""

import random
import re

import pytest

from cardmill.llm.jobs import URL_RULES
from cardmill.llm.urls import apply_url_rules
from cardmill.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns


def judged(spark, pages, rules, **options):
    pages = create_local_df(spark, pages, "page_id long, url string").repartition(3)
    rules = create_local_df(spark, rules, "host string, path string, verdict string")
    pages = with_conflicting_columns(pages, "host", "key", "verdict")
    rules = with_conflicting_columns(rules, "key")
    return apply_url_rules(pages, rules, **options)


def reference_url_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        (host, path, max(matches)[3], max(matches)[1])
        if matches
        else (host, path, None, "allow")
    )


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é", "😀"], k=rng.randint(1, 3))
        )

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{'b.a' if page_id % 3 == 0 else random_host()}{random_path()}?{page_id}"
        for page_id in range(3000)
    ]
    actual = judged(spark, enumerate(urls), rules).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in actual] == [
        reference_url_verdict(url, rules) for url in urls
    ]


def test_skewed_host_is_spread_across_partitions(spark):
    result = judged(
        spark,
        [(page_id, "http://hot.example.net/") for page_id in range(4000)],
        URL_RULES,
    )
    sizes = (
        result.selectExpr("spark_partition_id() AS task", "rule")
        .groupBy("task", "rule")
        .count()
        .collect()
    )
    assert {row.rule for row in sizes} == {"net/"} and max(
        row["count"] for row in sizes
    ) < 1000


@pytest.mark.parametrize("default", ["allow", "block"])
def test_edge_case_urls_get_expected_verdicts(spark, default):
    cases = {
        None: ("", "", None, default),
        "": ("", "", None, default),
        "example.net/en/": ("", "", None, default),
        "HTTP://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://magnet/": ("magnet", "/", None, default),
        "x://É.org/fr/\n://y": ("É.org", "/fr/\n://y", "org/fr/", "allow"),
        "x://a.net?x=/": ("a.net", "", None, "block"),
        "x://me@a.net.:80/": ("me@a.net.:80", "/", None, "block"),
        "x://me@example.net/en/": ("me@example.net", "/en/", "net/", "block"),
        "x://" + "a." * 20_000 + "net/": ("a." * 20_000 + "net", "/", "net/", "block"),
    }
    actual = (
        judged(spark, enumerate(cases), URL_RULES, default=default)
        .orderBy("page_id")
        .collect()
    )
    assert [tuple(row)[1:] for row in actual] == list(cases.values())


def test_edge_case_rules_and_duplicate_rows(spark):
    rules = [(None, "/", "block"), ("", "/", "block"), ("ORG", None, None)]
    rules += [("com", "/", "allow"), ("com", "/", "block")]
    actual = judged(
        spark,
        [(None, "x://a.org"), (None, "x://a.org"), (1, "x://a.com/"), (2, "x:///")],
        rules,
    ).collect()
    expected = [
        (1, "com/", "block"),
        (2, None, "allow"),
        (None, "org", "block"),
        (None, "org", "block"),
    ]
    assert (
        sorted(((row.page_id, row.rule, row.verdict) for row in actual), key=str)
        == expected
    )


def test_empty_tables(spark):
    assert judged(spark, [], URL_RULES).isEmpty()
    assert judged(spark, [(1, "x://a.net/")], []).first().verdict == "allow"
