"""Allow or block URLs using a pattern list that may have millions of entries.

Each rule is indexed by one token that every matching URL must contain, choosing the token that is
rarest among the input URLs. URLs are then joined to their candidate rules on that token, so only
the candidates' regular expressions are evaluated.

Patterns are matched against a URL's host, path and query. As in browser blocklists, a leading `||`
matches the start of the host or of one of its parent domains, `*` matches any characters, and `^`
matches the start, the end, or one character other than an ASCII letter or digit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.frames import (
    digest,
    store_intermediate,
    unique_column_name,
    with_lookup,
)
from scorebook.operators.joins import lookup_join, prefilter_by_lookup

RULE_SCHEMA = "pattern string, verdict string, priority int, match_case boolean"

# Every URL gets this token, so that rules with no indexable token are tested against all URLs.
_ANY_URL = ""

_HOST_OR_PARENT = r"(?:[^/?]*?\.)??"
_SEPARATOR = r"(?:\A|\z|[^A-Za-z0-9])"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, and the `pattern` and `verdict` of the applied rule.

    `rules` follows `RULE_SCHEMA`. Matching rules are ranked by highest priority, then longest
    pattern, then verdict in descending alphabetical order, so "block" overrides "allow". If no rule
    matches, `pattern` is null and the verdict is `default`. Rules without a pattern or verdict are
    ignored. A null priority is treated as 0, and a null `match_case` as false.

    The host is the text between the first `://` and the next `/`, `?` or `#`, with A-Z lowercased.
    A null URL, or one without `://`, has an empty host and path. Each row is classified
    independently on its full URL, so duplicate rows get the same verdict. Empty input gives empty
    output. The four output columns overwrite any with the same names; others are preserved.
    """
    compiled_rules = store_intermediate(_compile_rules(rules)).rows
    addresses_df = pages.select(_address().alias("address"))
    tokens = F.regexp_extract_all(_ascii_lower(F.col("address")), F.lit("[a-z0-9]+"), 0)
    tokens = F.array_union(tokens, F.array(F.lit(_ANY_URL)))
    url_tokens = addresses_df.select("address", F.explode(tokens).alias("token"))

    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    decisions = store_intermediate(
        lookup_join(
            url_tokens,
            store_intermediate(index_rules(compiled_rules, url_tokens)),
            ["token"],
        )
        .filter(F.regexp_like("address", F.col("regex")))
        .groupBy(digest(F.col("address")).alias("address"))
        .agg(F.max(precedence).alias("rule"))
        .select("address", "rule.pattern", "rule.verdict")
    )
    temp_col = unique_column_name(pages, "_decision")
    output_cols = {
        "host": _host(),
        "path": _extract_after_scheme("[^/?#]*([^?#]*)"),
        "pattern": F.col(temp_col)["pattern"],
        "verdict": F.coalesce(F.col(temp_col)["verdict"], F.lit(default)),
    }
    return (
        with_lookup(pages, digest(_address()), decisions, temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Replace each rule's `tokens` with the one `token` that is least frequent in `url_tokens`."""
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _ANY_URL}
    )
    distinct_tokens = store_intermediate(rule_tokens.select("token").distinct())
    frequencies = (
        prefilter_by_lookup(url_tokens, distinct_tokens, ["token"])
        .groupBy("token")
        .count()
    )
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy(*rules.drop("tokens").columns)
        .agg(F.min_by("token", F.struct(F.zeroifnull("count"), "token")).alias("token"))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Build each rule's `regex` and extract `tokens` not next to a wildcard or unanchored end."""
    is_anchored = F.col("pattern").startswith("||")
    body = F.regexp_replace("pattern", r"\A\|\|", "")
    padded = F.concat(
        F.when(is_anchored, "").otherwise("*"), _ascii_lower(body), F.lit("*")
    )
    escaped = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    # Wrap each segment between wildcards in an atomic group to prevent backtracking.
    segments = F.split(F.replace(escaped, F.lit("^"), F.lit(_SEPARATOR)), r"\*")
    regex = F.concat(
        F.when(F.col("match_case"), r"(?s)\A(?>").otherwise(r"(?si)\A(?>"),
        F.when(is_anchored, _HOST_OR_PARENT).otherwise(".*?"),
        F.array_join(segments, ")(?>.*?"),
        F.lit(")"),
    )
    return rules.filter((F.length("pattern") > 0) & F.isnotnull("verdict")).select(
        "pattern",
        "verdict",
        F.zeroifnull("priority").alias("priority"),
        regex.alias("regex"),
        F.regexp_extract_all(padded, F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0).alias(
            "tokens"
        ),
    )


def _extract_after_scheme(pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), f"://{pattern}", 1)


def _host() -> Column:
    return _ascii_lower(_extract_after_scheme("([^/?#]*)"))


def _address() -> Column:
    return F.concat(_host(), _extract_after_scheme("[^/?#]*([^#]*)"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
