import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.llm.queries import URL_RULES, url_verdicts
from loadbay.llm.url_filter import VERDICTS, RuleTrie, classify_urls
from tests.llm.support import assert_matches_reference_sql, table
from tests.support import to_multiset

RULE_SCHEMA = "host string, path string, verdict string"
HOSTS = st.lists(st.sampled_from(["a", "b", "ab", ""]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.text("/a.", max_size=4)
LONG_PATH = "/en/" + "x/" * 100_000
CASES = [
    (
        "https://M.Example.NET/en/a?q=/de/#x",
        "m.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    (
        "x://É.example.com/de/ü#http://org/fr/",
        "É.example.com",
        "/de/ü",
        "example.com/de/",
        "block",
    ),
    ("://org/fr/", "org", "/fr/", "org/fr/", "allow"),
    (
        f"http://example.net{LONG_PATH}",
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from(VERDICTS)), max_size=25),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matches = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    assert RuleTrie(rules).best(host, path) == max(matches, default=None)


@pytest.mark.parametrize("trie_chars", [1000, 40])
def test_classifies_edge_case_urls_with_single_or_multiple_tries(spark, trie_chars):
    pages_df = table(spark, "url string", CASES).withColumns(
        {"best": F.lit(7), "rule": F.lit(1)}
    )
    classified_df = classify_urls(
        pages_df, table(spark, RULE_SCHEMA, URL_RULES), trie_chars=trie_chars
    )
    actual = to_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "best"
    )
    assert actual == to_multiset([(*case, 7) for case in CASES])


def test_handles_ties_null_rules_and_default_verdict(spark):
    rules = [("A.org", None, "allow"), ("b.org", "/", "allow"), ("b.org", "/", "block")]
    rules = table(spark, RULE_SCHEMA, [*rules, (None, "/", "allow")])
    pages_df = table(spark, "url string", zip(["x://a.org", "x://b.org/", "x:///"]))
    classified_df = classify_urls(pages_df, rules, default="block")
    expected = [("a.org", "allow"), ("b.org/", "block"), (None, "block")]
    assert to_multiset(classified_df, "rule", "verdict") == to_multiset(expected)


def test_empty_tables(spark):
    pages_df = table(spark, "url string", [("x://a.net/",)])
    rules_df = table(spark, RULE_SCHEMA, URL_RULES)
    assert classify_urls(pages_df.filter("false"), rules_df).collect() == []
    assert to_multiset(
        classify_urls(pages_df, rules_df.filter("false")), "verdict"
    ) == to_multiset([("allow",)])


def test_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        RuleTrie([("org", "/", "maybe")])


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(spark, url_verdicts, medium_dir)
