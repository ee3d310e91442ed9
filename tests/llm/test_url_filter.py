"""Test URL classification against a brute-force scan of all rules."""

import itertools

import pytest
from pyspark.errors import PySparkException

from buyerlens.llm.queries import url_verdicts
from buyerlens.llm.queries_sql import URL_VERDICTS
from buyerlens.llm.url_filter import classify_urls, build_rule_table
from buyerlens.support.bounded import create_local_dataframe
from tests.compare import assert_matches_sql
from tests.llm.corpus import preserves_clashing_columns, with_clashing_columns

ALLOWLIST = ("org/", "com/fr/", "a.example.org", "example.org/en/12", "net/both")
BLOCKLIST = (
    "example.org/es/",
    "example.org/en/1",
    "example.org/e",
    "com/de/",
    "com/fr/x/y",
    "net/both",
)


def make_pages(spark, urls):
    return create_local_dataframe(
        spark, [(url,) for url in urls], "url string"
    ).coalesce(2)


def expected_verdict(host: str, path: str) -> tuple:
    matches = []
    for rule in (*ALLOWLIST, *BLOCKLIST):
        rule_host, slash, rule_path = rule.partition("/")
        if f".{host}".endswith(f".{rule_host}") and path.startswith(slash + rule_path):
            matches.append(
                (
                    len(rule_host),
                    len(rule),
                    rule,
                    "block" if rule in BLOCKLIST else "allow",
                )
            )
    return max(matches)[2:] if matches else (None, "block")


def test_longest_matching_rule_takes_precedence(spark, small_limit):
    hosts = [
        "example.org",
        "a.example.org",
        "b.a.example.org",
        "badexample.org",
        "org",
        "x.com",
        "x.net",
        "org.uk",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/en/1",
        "/en/19/a",
        "/en/123",
        "/fr/x/yz",
        "/fr/x",
        "/de/",
        "//de/",
        "/both",
    ]
    url_parts = [*itertools.product(hosts, paths), ("x.com", "/de/")]
    pages = with_clashing_columns(
        make_pages(spark, [f"https://{host}{path}" for host, path in url_parts])
    )
    actual = classify_urls(
        pages, build_rule_table(spark, ALLOWLIST, BLOCKLIST), default="block"
    ).collect()

    assert sorted((row.host, row.path) for row in actual) == sorted(
        url_parts
    ) and preserves_clashing_columns(actual)
    assert all(
        (row.rule, row.verdict) == expected_verdict(row.host, row.path)
        for row in actual
    )


def test_handles_edge_case_urls_and_rules(spark):
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.org/es/": ("", "", None),
        "HTTP://WWW.ÉXample.ORG/ES/?u=http://x.com/de/": (
            "www.Éxample.org",
            "/ES/",
            "org/",
        ),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/a\nb#c": ("example.org:80", "/a\nb", None),
        "http://x.org" + "/a" * 50_000: ("x.org", "/a" * 50_000, "org/"),
    }
    rules = create_local_dataframe(
        spark,
        [("ORG/", "allow"), (None, "block"), ("org/", None)],
        "rule string, verdict string",
    )
    actual = classify_urls(make_pages(spark, expected), rules).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in actual} == expected
    assert {row.verdict for row in actual} == {"allow"}


def test_unknown_verdict_raises(spark):
    with pytest.raises(PySparkException, match="allow or block, not deny"):
        classify_urls(
            make_pages(spark, [""]),
            create_local_dataframe(
                spark, [("org/", "deny")], "rule string, verdict string"
            ),
        )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            make_pages(spark, []), build_rule_table(spark, ALLOWLIST)
        ).collect()
        == []
    )
    assert (
        classify_urls(make_pages(spark, ["http://a.org/"]), build_rule_table(spark))
        .first()
        .verdict
        == "allow"
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(url_verdicts(spark, medium_data), URL_VERDICTS, medium_data)
