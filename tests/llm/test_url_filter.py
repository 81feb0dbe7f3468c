"""Test token-indexed URL rule matching against a brute-force scan of all rules."""

import random
import re

import duckdb
import pytest

from scorebook.llm.queries import url_verdicts
from scorebook.llm.url_filter import RULE_SCHEMA, index_rules, classify_urls
from scorebook.sql_definitions import load_sql_definition
from tests.support import assert_rows_equal

# All URLs are synthetic.
SITE_CASES = [
    (
        "https://WWW.Example.ORG/es/1?q#f",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://casino.example.org/x", "casino.example.org", "/x", "org/", "allow"),
    ("https://casino.example.net/x", "casino.example.net", "/x", None, "block"),
    ("https://casinos.example.net/x#ads", "casinos.example.net", "/x", None, "allow"),
    ("https://example.org?next=/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    (
        "x://É.com/de/\n://example.org/",
        "É.com",
        "/de/\n://example.org/",
        "com/de/",
        "block",
    ),
    ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def matches(pattern, match_case, url):
    wildcards = {"*": ".*", "^": "(^|$|[^A-Za-z0-9])"}
    regex = "".join(
        wildcards.get(char, re.escape(char)) for char in pattern.removeprefix("||")
    )
    anchor = r"^([^/?]*\.)?" if pattern.startswith("||") else ""
    return re.search(anchor + regex, url, 0 if match_case else re.IGNORECASE)


def test_site_rules_take_precedence_over_blocklist(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(SITE_CASES)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string")
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(SITE_CASES)]
    assert_rows_equal(url_verdicts(spark, {"pages": pages_df}), expected)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_random_rules_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    parts = ["ab", "abc", "b", "c1", "Ab", ".", "/", "-", "?", "+", "(", "\\", "$"]

    def make_string(choices, max_parts):
        return "".join(rng.choices(choices, k=rng.randint(max_parts - 2, max_parts)))

    urls = [
        f"{make_string(['ab', 'b', '.', 'c1'], 5)}/{make_string(parts, 7)}"
        for _ in range(300)
    ]
    rules = [
        (
            rng.choice(["", "||"]) + make_string([*parts, "*", "^", "^"], 6),
            rng.choice(["allow", "block"]),
            rng.choice([0, 1, None]),
            rng.choice([True, False, None]),
        )
        for _ in range(600)
    ]
    expected = []
    for url in urls:
        matching_rules = [
            (priority or 0, len(pattern), verdict, pattern)
            for pattern, verdict, priority, match_case in rules
            if matches(pattern, match_case, url)
        ]
        expected.append(
            (f"http://{url}", *max(matching_rules, default=(0, 0, "none", None))[2:])
        )
    assert len({row[2] for row in expected}) > 20
    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    result_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default="none"
    )
    assert_rows_equal(result_df.select("url", "verdict", "pattern"), expected)


def test_rules_are_indexed_by_rarest_token(spark):
    rule_rows = [("a", ["com", "rare"]), ("b", ["com", "rare", "unseen"]), ("c", [])]
    rules_df = spark.createDataFrame(rule_rows, "pattern string, tokens array<string>")
    tokens_df = spark.createDataFrame([("com",), ("com",), ("rare",)], "token string")
    assert_rows_equal(
        index_rules(rules_df, tokens_df), [("a", "rare"), ("b", "unseen"), ("c", "")]
    )


def test_handles_edge_case_rules_long_urls_duplicates_and_empty_tables(spark):
    rule_rows = [(None, "block", 9, True), ("a", None, 9, True)]
    rule_rows += [
        ("a*a*a*a*b", verdict, 0, True) for verdict in ("block", "block", "allow")
    ]
    rules_df = spark.createDataFrame(rule_rows, RULE_SCHEMA)
    long_url = "http://h/" + "a" * 200_000
    rows = [(url, "x", "y", "z") for url in (long_url, long_url + "b", long_url + "b")]
    pages_df = spark.createDataFrame(rows, ["url", "token", "_decision", "verdict"])
    result_df = classify_urls(pages_df, rules_df).select(
        "token", "_decision", "verdict"
    )
    assert_rows_equal(
        result_df, [("x", "y", verdict) for verdict in ("allow", "block", "block")]
    )
    assert_rows_equal(
        classify_urls(pages_df, rules_df.limit(0)).select("verdict"), [("allow",)] * 3
    )
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []


def test_job_matches_reference_sql(spark, larger_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{larger_dir}/pages.parquet'")
    expected = connection.execute(load_sql_definition("url_verdicts")).fetchall()
    assert_rows_equal(url_verdicts(spark, larger_dir), expected)
