"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from martwright.llm import queries, statements
from martwright.llm.url_filter import classify_urls
from tests.expected import assert_matches_sql
from tests.llm.corpus import SYLLABLES
from tests.support import collect_multiset, get_query_plan

EXPECTED_URL_DECISIONS = {
    "http://A.Example.COM/en/x?q=/y#z": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "https://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "x://net/fr/a\nb/http://com/": ("net", "/fr/a\nb/http://com/", "net/fr/", "block"),
    "://ÄB.org" + "/a" * 2000: ("Äb.org", "/a" * 2000, None, "allow"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_query_applies_rules_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    matched_df = verdicts_df.where("rule IS NOT NULL").drop("template", "purity")
    assert assert_matches_sql(matched_df, statements.URL_RULE_MATCHES_SQL, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian", get_query_plan(verdicts_df)
    )


def test_handles_edge_case_urls_and_applies_longest_matching_rule(frame):
    pages_df = frame(
        "url string", [(url,) for url in EXPECTED_URL_DECISIONS] * 2
    ).selectExpr("*", "1 AS host", "2 AS shape", "3 AS row")
    actual = collect_multiset(
        classify_urls(pages_df, queries.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "shape",
    )
    assert actual == {
        (url, *decision, 2): 2 for url, decision in EXPECTED_URL_DECISIONS.items()
    }


def test_labels_propagate_to_urls_with_same_template(frame, as_if_large):
    rows = [(f"http://a.test/user/{name}/likes", True) for name in SYLLABLES]
    rows += [(f"http://a.test/user/{name}/posts", False) for name in SYLLABLES]
    rows += [
        (f"http://b.test/story/{number}.html", number % 10 == 0)
        for number in range(200)
    ]
    # These path prefixes have too few labels to be blocked individually, but enough when combined.
    rows += [
        (f"http://b.test/{tag}/{number}", True)
        for tag in ("ads", "promo", "spam")
        for number in range(3)
    ]
    expected = {
        "http://a.test/user/newcomer/likes": ("/user/#any/likes", "block"),
        "http://a.test/user/newcomer/posts": ("/user/#any/posts", "allow"),
        "http://b.test/promo/77": ("/#worse/#number", "block"),
        "http://b.test/story/777.html": ("/story/#number.html", "allow"),
        "http://c.test/promo/0f8fad5b-d9cb-469f-a165-70867728950e": (
            "/promo/#id",
            "allow",
        ),
    }
    pages_df = frame(
        "url string, junk boolean", [*rows, *((url, None) for url in expected)]
    )
    classified = (
        classify_urls(pages_df, is_bad=F.col("junk")).where("junk IS NULL").collect()
    )
    assert {row.url: (row.template, row.verdict) for row in classified} == expected
    assert {row.purity for row in classified if "promo" in row.url} == {
        (9 + 2) / (9 + 4),
        0.5,
    }


def test_handles_empty_input(frame):
    assert classify_urls(frame("url string", []), queries.URL_RULES).collect() == []
