"""Test that WARC revisits resolve to the correct response body and headers. Data is synthetic."""

import random

from pyspark.sql import functions as F

from scorebook.llm.warc import canonical_url, parse_records, resolve_revisits
from tests.support import assert_rows_equal

REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def make_record(warc_type, record_id, url, minute, http_lines, body=b"", extra=()):
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": minute and f"2024-01-01T00:{minute:02d}:00Z",
        "Content-Length": len(block),
    }
    lines = [
        f"{field}: {value}" for field, value in fields.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, *extra, "", ""]).encode() + block + b"\r\n\r\n"
    )


def make_response(record_id, url, minute, *headers, body=b"body", status=200, extra=()):
    return make_record(
        "response",
        record_id,
        url,
        minute,
        [f"HTTP/1.1 {status} X", *headers],
        body,
        extra,
    )


def make_revisit(record_id, url, minute, *headers, profile="server-not-modified"):
    http_lines = ["HTTP/1.1 304 X", *headers]
    return make_record(
        "revisit",
        record_id,
        url,
        minute,
        http_lines,
        b"",
        [REVISIT_PROFILE_PREFIX + profile],
    )


def parse_and_resolve_revisits(spark, records):
    parsed_df = parse_records(
        spark.createDataFrame([(record,) for record in records], "record binary")
    )
    return resolve_revisits(
        parsed_df.withColumns({"response": F.lit(1), "outcome": F.lit(2)})
    )


def test_canonicalizes_urls(spark):
    cases = [
        (
            "HTTP://User@Example.COM:80?b=2&utm_source=x&a=1#top",
            "http://example.com/?a=1&b=2",
        ),
        ("https://example.com:443/A/?gclid=1", "https://example.com/A/"),
        ("https://example.com:80/a?", "https://example.com:80/a"),
        ("example.com/a", None),
        (None, None),
    ]
    urls_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    assert_rows_equal(urls_df.select("url", canonical_url(F.col("url"))), cases)


def test_handles_all_outcomes_and_edge_case_records(spark):
    url_a = "http://a.example/"
    url_b = "http://b.example/"
    url_c = "http://c.example/"
    large_body = b"\xff\x00\r\n\r\n" * 400_000
    records = [
        make_response("old", url_a, 10, 'ETag: "1"', body=large_body),
        make_response(
            "new", url_a, 20, 'ETag: W/"2"', "Last-Modified: Monday", body=b""
        ),
        make_response("error", url_a, 25, 'ETag: "3"', status=500),
        make_response("cut", url_a, 26, 'ETag: "3"', extra=["WARC-Truncated: length"]),
        make_response("tie1", url_b, 10, 'ETag: "1"', body=b"one"),
        *[make_response("tie2", url_b, 10, 'ETag: "1"', body=b"two")] * 2,
        make_response("undated", url_c, None, 'ETag: "1"'),
        make_response("nowhere", None, 1, 'ETag: "1"'),
        make_revisit("early", url_a, 10, 'ETag: "1"'),
        make_revisit("respelled", "HTTP://A.example:80#x", 20, 'etag:W/"1" '),
        make_revisit("stale", url_a, 30, 'ETag: "1"', "Last-Modified: Monday"),
        make_revisit("strong", url_a, 30, 'ETag: "2"'),
        make_revisit("dated", url_a, 30, "Last-Modified: Monday"),
        make_revisit("silent", url_a, 30),
        make_revisit("other profile", url_a, 30, profile="identical-payload-digest"),
        *[make_revisit(None, url_b, 30, 'ETag: "1"')] * 2,
        make_revisit("orphan", url_c, 30, 'ETag: "1"'),
        make_revisit("no url", None, 30, 'ETag: "1"'),
        make_revisit("no date", url_a, 99, 'ETag: "1"'),
        *(None, b"", b"\xfe garbage"),
    ]
    expected = [
        ("early", "no_earlier_response", None, None),
        ("respelled", "resolved", "old", large_body),
        ("stale", "validator_mismatch", "new", None),
        ("strong", "validator_mismatch", "new", None),
        ("dated", "resolved", "new", b""),
        ("silent", "unverifiable", "new", None),
        *[(None, "resolved", "tie2", b"two")] * 2,
        ("orphan", "no_earlier_response", None, None),
        ("no url", "malformed", None, None),
        ("no date", "malformed", None, None),
    ]
    result_df = parse_and_resolve_revisits(spark, records).select(
        "record_id", "outcome", "response_id", "payload"
    )
    assert_rows_equal(result_df, expected)


def test_only_permitted_headers_are_updated(spark):
    response_headers = [
        "Content-Length: 4",
        "Vary: A",
        "Vary: B",
        "Server: old",
        'ETag: "1"',
        "X-Hop: 1",
    ]
    revisit_headers = [
        'ETag: "1"',
        "vary: C,\r\n D",
        "Link: 1",
        "Link: 2",
        "Content-Length: 0",
    ]
    revisit_headers += ["Connection: close, x-hop", "X-Hop: 2"]
    url = "http://a.example/"
    records = [
        make_response("r", url, 1, *response_headers),
        make_revisit("v", url, 2, *revisit_headers),
    ]
    (row,) = parse_and_resolve_revisits(spark, records).collect()
    unchanged_headers = ["Content-Length: 4", "Server: old", "X-Hop: 1"]
    assert row.http_headers == [
        *unchanged_headers,
        'ETag: "1"',
        "vary: C, D",
        "Link: 1",
        "Link: 2",
    ]


def test_skewed_urls_match_brute_force(large_spark):
    rng = random.Random(1)
    visits = [
        (f"{i:03d}", f"http://h/{max(rng.randint(-9, 9), 0)}", rng.randint(1, 59))
        for i in range(600)
    ]
    responses, revisits = visits[:60], visits[60:]
    expected = []
    for record_id, url, minute in revisits:
        candidates = [
            (resp_minute, resp_id)
            for resp_id, resp_url, resp_minute in responses
            if resp_url == url and resp_minute < minute
        ]
        expected.append(
            (record_id, max(candidates)[1].encode() if candidates else None)
        )
    records = [
        make_response(*visit, "ETag: 1", body=visit[0].encode()) for visit in responses
    ]
    records += [make_revisit(*visit, "ETag: 1") for visit in revisits]
    assert_rows_equal(
        parse_and_resolve_revisits(large_spark, records).select("record_id", "payload"),
        expected,
    )


def test_handles_empty_input(spark):
    assert parse_and_resolve_revisits(spark, []).collect() == []
