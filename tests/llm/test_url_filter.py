import random

import pytest

from sparedock.llm import UrlRule, judge_urls, url_filter
from sparedock.llm.queries import URL_RULES
from tests.builders import assert_same_rows
from tests.llm.corpus import assert_extra_columns_preserved, documents

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "http://WWW.Example.ORG/es/a?b=/c#d",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    (
        "https://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/en/2/1", "example.org", "/en/2/1", "org/", "allow"),
    ("https://example.org/es", "example.org", "/es", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org?to=/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://Ü.COM/de/\n://a.org/", "Ü.com", "/de/\n://a.org/", "com/de/", "block"),
    ("://com/de/" + "a/" * 50_000, "com", "/de/" + "a/" * 50_000, "com/de/", "block"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = documents(
        spark, [(url, "replaced") for url in urls], "url string, verdict string"
    )
    assert_extra_columns_preserved(
        rows := judge_urls(pages_df, rules, **options).collect()
    )
    return [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]


def test_parses_and_classifies_edge_case_urls(spark):
    assert_same_rows(
        get_url_verdicts(spark, [url for url, *_ in CASES], URL_RULES), CASES
    )


def test_trie_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            f"/{rng.choice(['', 'a', 'ab', 'b'])}" for _ in range(rng.randint(0, 3))
        )

    def get_expected_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, "block")
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(60)
    ]
    host_path_pairs = [generate_host_and_path() for _ in range(2000)]
    expected = [
        (f"http://{host}{path}", host, path, *get_expected_verdict(host, path))
        for host, path in host_path_pairs
    ]
    assert_same_rows(
        get_url_verdicts(spark, [url for url, *_ in expected], rules, default="block"),
        expected,
    )


@pytest.mark.parametrize(
    "rule", [("maybe", "a"), ("block", ""), ("block", "a", "b"), ("block", "a" * 101)]
)
def test_rejects_malformed_and_oversized_rules(spark, monkeypatch, rule):
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 100)
    with pytest.raises(ValueError):
        get_url_verdicts(spark, [], [UrlRule(*rule)])
