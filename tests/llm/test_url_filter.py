"""Test URL rule matching and propagation across aliases. All sites and pages are synthetic."""

import random
from urllib.parse import urldefrag, urljoin

import pytest

from airside.llm import settings
from airside.llm.url_filter import classify_urls
from airside.llm.urls import extract_aliases
from tests.llm.support import (
    assert_no_python_or_cartesian,
    reference_connected_components,
    table,
)
from tests.support import collect_multiset, collect_rows

PAGES_SCHEMA = "url string, html string"
RULES_SCHEMA = "action string, host string, path string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("https://a.com/x?q=/en/", "a.com", "/x", "com/", "allow"),
        (
            "http://M.Example.COM/en/1#top",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "http://É.net/fr/" + "x" * 10**5,
            "É.net",
            "/fr/" + "x" * 10**5,
            "net/fr/",
            "block",
        ),
        ("http://a.net/FR/", "a.net", "/FR/", None, "allow"),
        ("http://a.com?to=http://b.net/es/", "a.com", "", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    rows = [(row[0], None, 1, 2) for row in expected]
    pages_df = table(spark, rows, f"{PAGES_SCHEMA}, verdict int, address int")
    classified_df = classify_urls(pages_df, settings.build_url_rules(spark))
    assert_no_python_or_cartesian(classified_df)
    actual = collect_rows(classified_df, "url", "host", "path", "rule", "verdict")
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert collect_multiset(classified_df, "address") == {(2,): len(expected)}


def test_resolves_aliases_against_page_url(spark):
    base_url = "https://a.org/docs/en/page?x=1"
    links = [
        "http://b.org/p#z",
        "//b.org/p",
        "/p?a=1",
        "p",
        "../../../p",
        "./p/..",
        "?y=2",
        "#z",
    ]
    pages_df = table(
        spark,
        [(base_url, f"<LINK href='{link}' rel=canonical>") for link in links],
        PAGES_SCHEMA,
    )
    expected = [urldefrag(urljoin(base_url, link)).url.lstrip("htps") for link in links]
    assert [target for _, target in collect_rows(extract_aliases(pages_df))] == expected


def test_block_propagates_across_aliases_unless_one_is_allowed(spark):
    canonical_tag = '<link rel="canonical" href="{}">'.format
    refresh_tag = '<meta http-equiv="Refresh" content="0; URL={}">'.format
    verdicts = {
        ("http://one.org/", canonical_tag("https://two.org/?a=1&amp;b=2")): "block",
        ("http://two.org/?a=1&b=2", refresh_tag("//bad.org/1")): "block",
        ("http://quoted.org/", f"<!-- {canonical_tag('//bad.org/1')} -->"): "allow",
        ("http://styled.org/", '<link rel="stylesheet" href="//bad.org/1">'): "allow",
        ("http://bad.org/2", canonical_tag("http://good.org/")): "block",
        ("http://mirror.org/", canonical_tag("http://good.org/")): "allow",
        ("http://good.org/", canonical_tag("http://bad.org/3")): "allow",
        (None, canonical_tag("http://bad.org/1")): "allow",
    }
    rules = [
        ("block", "BAD.org", None),
        ("allow", "good.org", "/"),
        ("block", "good.org", "/"),
    ]
    rules += [("block", None, "/"), (None, "org", "/")]
    classified_df = classify_urls(
        table(spark, verdicts, PAGES_SCHEMA), table(spark, rules, RULES_SCHEMA)
    )
    assert {
        row[:2]: row[2] for row in collect_rows(classified_df, "url", "html", "verdict")
    } == verdicts


def test_long_redirect_chains_and_hubs_match_brute_force(spark):
    rng = random.Random(1)
    make_url = "http://site{}.org/".format
    edges = {(n, n + 1) for n in range(80)} | {(n, 100) for n in range(101, 200)}
    edges |= {(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)}
    actions = {
        80: "block",
        150: "block",
        **dict.fromkeys(range(200, 220), "block"),
        230: "allow",
    }
    components = reference_connected_components(
        range(300), lambda a, b: (a, b) in edges or (b, a) in edges
    )

    def get_expected_verdict(node):
        component_actions = [
            action
            for other, action in actions.items()
            if components[other] == components[node]
        ]
        return actions.get(node) or min(component_actions, default="allow")

    pages_df = table(
        spark, [(make_url(node), None) for node in range(300)], PAGES_SCHEMA
    )
    rules_df = table(
        spark,
        [(action, f"site{n}.org", "/") for n, action in actions.items()],
        RULES_SCHEMA,
    )
    redirects_df = table(
        spark,
        [(make_url(a), make_url(b)) for a, b in edges],
        "url string, target string",
    )
    actual = dict(
        collect_rows(classify_urls(pages_df, rules_df, redirects_df), "url", "verdict")
    )
    assert actual == {make_url(node): get_expected_verdict(node) for node in range(300)}


@pytest.mark.parametrize("pages", [[], [("http://a.net/es/", "")]])
def test_empty_rules_allow_all_urls(spark, pages):
    classified_df = classify_urls(
        table(spark, pages, PAGES_SCHEMA), table(spark, [], RULES_SCHEMA)
    )
    assert collect_rows(classified_df, "verdict") == [("allow",)] * len(pages)
