"""Resolve "not modified" WARC revisit records to the content of their original responses.

When a server reports that a page has not changed, the crawler stores a revisit record with no body.
The payload comes from the latest earlier full response for the same URL, if their validators match.
The headers also come from that response, updated per HTTP caching rules (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.frames import digest, store_intermediate
from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import skew_aware_join
from scorebook.operators.ranking import with_running_total

# Headers a revisit must not overwrite: hop-by-hop headers and those describing the stored body.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"(?i:utm_\w+|fbclid|gclid|msclkid)\b"

_BLANK_LINE = "\r\n\r\n"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary WARC `record` column into the columns `resolve_revisits` expects.

    `http_headers` is an array of header lines. Missing or malformed fields are null or empty.
    """

    def extract_head(content_col: str) -> Column:
        return F.substring_index(F.col(content_col).cast("string"), _BLANK_LINE, 1)

    def extract_body(content_col: str, head_col: str, length: Column) -> Column:
        start = F.octet_length(head_col) + len(_BLANK_LINE) + 1
        return F.substring(
            content_col, start, F.coalesce(length, F.length(content_col))
        )

    def get_field(name: str) -> Column:
        return _get_header_value(F.col("warc_head"), name)

    sections = (
        raw_df.select("record", extract_head("record").alias("warc_head"))
        .withColumn(
            "block",
            extract_body(
                "record", "warc_head", get_field("Content-Length").try_cast("int")
            ),
        )
        .withColumn("http_head", extract_head("block"))
    )
    unfolded_head = F.regexp_replace("http_head", r"\r\n[ \t]+", " ")
    status = F.regexp_extract("http_head", r"\AHTTP/\S+ (\d{3})", 1)
    return sections.select(
        get_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_field("WARC-Type")).alias("warc_type"),
        F.btrim(get_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        get_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Truncated").alias("truncated"),
        status.try_cast("int").alias("http_status"),
        F.regexp_extract_all(unfolded_head, F.lit(r"\r\n([^\r\n]+)")).alias(
            "http_headers"
        ),
        extract_body("block", "http_head", F.lit(None)).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it lacks a scheme or host.

    Lowercases the scheme and host, sorts the query parameters, and strips user info, the default
    port, the fragment and tracking parameters. An empty path becomes `/`.
    """
    address = F.substring_index(F.trim(url), "#", 1)
    origin = F.lower(F.regexp_substr(address, F.lit(r"\A\w+://[^/?]+")))
    origin = F.regexp_replace(origin, r"(?<=//).*@", "")
    origin = F.regexp_replace(
        origin, r"\A(?:(http://.*):80|(https://.*):443)\z", "$1$2"
    )
    path = F.regexp_extract(address, r"\A\w+://[^/?]+/?([^?]*)", 1)
    query_params = F.regexp_extract_all(
        F.regexp_extract(address, r"\?.*", 0),
        F.lit(rf"(?:\A\?|&)(?!{TRACKING_PARAMETERS})([^&]+)"),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.concat(origin, F.lit("/"), F.concat_ws("?", path, query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit with the profile server-not-modified, and its `outcome`:

    - `resolved`: it has the `payload` of its response, and the merged `http_headers`;
    - `validator_mismatch`: its ETag, or else its Last-Modified, is not the response's;
    - `unverifiable`: the two have no kind of validator in common;
    - `no_earlier_response`, or `malformed` if it has no usable URL or date.

    All but the first keep their own headers and have no payload. `response_id` and `response_date`
    name the latest strictly earlier response that has status 200 and a whole payload, which may be
    empty; among equally late ones, the greatest record id. A repeated revisit gives a repeated row.
    `records` has the columns that `parse_records` gives; others are ignored. It is read twice, so
    store a large archive after parsing it.
    """
    is_response = (F.col("warc_type") == "response") & (F.col("http_status") == 200)
    is_response = is_response & F.isnull("truncated") & F.isnotnull("payload")
    is_revisit = F.col("profile").endswith("/server-not-modified")
    metadata = records.filter(
        is_response | ((F.col("warc_type") == "revisit") & is_revisit)
    ).select(
        "record_id",
        "target_uri",
        "warc_date",
        "http_headers",
        (F.col("warc_type") == "response").alias("is_response"),
        digest(F.col("payload")).alias("payload_digest"),
        F.monotonically_increasing_id().alias("row_number"),
    )
    metadata = metadata.withColumn("canonical_url", canonical_url(F.col("target_uri")))
    classified = _with_outcome(_with_latest_response(store_intermediate(metadata).rows))

    is_resolved = F.col("outcome") == "resolved"
    merged = _merge_headers(F.col("response.http_headers"), F.col("http_headers"))
    revisits = store_intermediate(
        classified.select(
            "record_id",
            "target_uri",
            "canonical_url",
            "warc_date",
            "outcome",
            F.col("response.record_id").alias("response_id"),
            F.col("response.warc_date").alias("response_date"),
            F.when(is_resolved, merged)
            .otherwise(F.col("http_headers"))
            .alias("http_headers"),
            F.when(is_resolved, F.col("response.payload_digest")).alias(
                "payload_digest"
            ),
        )
    ).rows
    # Payloads stay out of the as-of join, and each distinct payload is shuffled only once.
    payloads = records.filter(is_response).select(digest(F.col("payload")), "payload")
    payloads = payloads.toDF("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved = skew_aware_join(
        revisits.filter(is_resolved), payloads, ["payload_digest"], "left"
    )
    return union_by_name(resolved, revisits.filter(~is_resolved)).drop("payload_digest")


def _with_latest_response(metadata: DataFrame) -> DataFrame:
    """As-of join each revisit to its latest earlier `response`, or null if there is none.

    When ordered by URL and date, a revisit and its response share the same running count of
    responses, which serves as a join key. The count is computed over evenly sized slices, so no
    single task holds all the records for one URL.
    """
    is_response = F.col("is_response")
    has_date = F.isnotnull("warc_date")
    order = ["canonical_url", "warc_date", "is_response", "record_id", "payload_digest"]
    order += ["http_headers", "row_number"]
    usable = metadata.filter(has_date | ~is_response)
    numbered = store_intermediate(
        with_running_total(usable, [], order, is_response.cast("int"))
    ).rows
    join_keys = ["canonical_url", "running_total"]
    response = F.struct("record_id", "warc_date", "http_headers", "payload_digest")
    responses = numbered.filter(is_response).select(
        *join_keys, response.alias("response")
    )
    return skew_aware_join(numbered.filter(~is_response), responses, join_keys, "left")


def _with_outcome(revisits: DataFrame) -> DataFrame:
    validators = {
        f"{side}_{name}": _get_header_value(
            _join_header_lines(F.col(headers_col)), header
        )
        for side, headers_col in {
            "own": "http_headers",
            "stored": "response.http_headers",
        }.items()
        for name, header in {"tag": "ETag", "date": "Last-Modified"}.items()
    }
    # A weak ETag on the revisit also matches the response's strong ETag, but not vice versa.
    etags_match = F.col("own_tag").isin(
        F.col("stored_tag"), F.concat(F.lit("W/"), "stored_tag")
    )
    validators_match = F.coalesce(
        etags_match, F.col("own_date") == F.col("stored_date")
    )
    outcome = (
        F.when(F.isnull("canonical_url") | F.isnull("warc_date"), "malformed")
        .when(F.isnull("response"), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unverifiable")
    )
    return revisits.withColumns(validators).withColumn("outcome", outcome)


def _merge_headers(stored: Column, updates: Column) -> Column:
    """Merge revisit headers into the stored ones, replacing all lines of each updatable header."""

    def get_name(line: Column) -> Column:
        return F.lower(F.trim(F.substring_index(line, ":", 1)))

    connection = F.lower(_get_header_value(_join_header_lines(updates), "Connection"))
    hop_by_hop_names = F.split(F.coalesce(connection, F.lit("")), r"\s*,\s*")
    updatable_names = F.array_except(
        F.transform(updates, get_name),
        F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop_names),
    )

    def apply_updates(names: Column) -> Column:
        unchanged = F.filter(
            stored, lambda line: ~F.array_contains(names, get_name(line))
        )
        return F.concat(
            unchanged,
            F.filter(updates, lambda line: F.array_contains(names, get_name(line))),
        )

    # Wrap the names in a one-element array so they are evaluated once per row, not once per line.
    return F.transform(F.array(F.array_compact(updatable_names)), apply_updates)[0]


def _join_header_lines(lines: Column) -> Column:
    return F.concat_ws("\r\n", F.lit(""), lines)


def _get_header_value(header_block: Column, name: str) -> Column:
    """Return the value of the first `name` header after the block's start line, or null."""
    pattern = rf"\n(?i){name}:[ \t]*([^\r\n]*[^\s])"
    return F.get(F.regexp_extract_all(header_block, F.lit(pattern)), 0)
