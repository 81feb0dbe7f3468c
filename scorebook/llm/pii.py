"""Replace PII and secrets with realistic surrogates.

A surrogate is derived only from a secret key and the original value (`surrogates.py`), so every
mention of an entity gets the same one across documents, without a lookup. Only collision detection
needs the whole corpus: a surrogate is regenerated if it matches a real value or another entity's
surrogate. Only these few exceptions are joined back to the documents. Intermediate tables contain
keyed hashes and surrogates, never original values.
"""

from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.errors import ConfigurationError
from scorebook.llm.entities import find_mentions
from scorebook.llm.frames import (
    make_arrow_udf,
    digest,
    store_intermediate,
    make_text_udf,
    unique_column_name,
    sanitized_text,
    with_lookup,
)
from scorebook.llm.surrogates import Surrogates, generate_surrogate, format_surrogate

_ENTITY_TYPE = "struct<identity binary, kind string, surrogate string, claim binary>"
_ENTITY_FIELDS = pa.struct(
    {
        "identity": pa.binary(),
        "kind": pa.string(),
        "surrogate": pa.string(),
        "claim": pa.binary(),
    }
)
_REWRITTEN_TYPE = (
    "text string, entities array<struct<kind string, start long, length long>>"
)
_SPAN_FIELDS = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "length": pa.int64()}
)
_REWRITTEN_FIELDS = pa.struct({"text": pa.string(), "entities": pa.list_(_SPAN_FIELDS)})


def replace_personal_data(
    documents: DataFrame, key: bytes, spans_column: str | None = "entities"
) -> DataFrame:
    """Pseudonymize `text`, listing each surrogate's `kind`, `start` and `length` in `spans_column`.

    Replaces names, email addresses, phone, card, account and social security numbers, IPv4
    addresses, access keys and passwords. Distinct values get distinct surrogates. No surrogate
    matches a real value in the corpus, except for given names, which are only permuted.

    Each text is scanned in full. Text without mentions, including null or empty text, is unchanged.
    Ids are ignored and identical texts are rewritten identically, so duplicate rows are preserved.
    An existing `spans_column` is overwritten and all other columns are preserved. Empty input
    returns an empty result.
    """
    if not key:
        raise ConfigurationError("Surrogates need a secret key")
    spark = documents.sparkSession
    surrogates = Surrogates(key)
    detect = make_text_udf(
        spark, partial(_detect_entities, surrogates), f"array<{_ENTITY_TYPE}>"
    )
    detected = documents.select(
        digest(sanitized_text()), detect(sanitized_text())
    ).toDF("digest", "entities")
    mentions = store_intermediate(detected.select("digest", F.inline("entities"))).rows

    resolved = store_intermediate(
        _resolve_collisions(mentions.drop("digest").distinct(), surrogates)
    )
    exceptions = store_intermediate(
        mentions.select("digest", "identity")
        .join(resolved.broadcast_if_small(), "identity")
        .groupBy("digest")
        .agg(F.collect_set(F.struct("identity", "surrogate")).alias("redrawn"))
    )
    temp_col = unique_column_name(documents, "_rewritten")
    rewrite = make_text_udf(spark, partial(_rewrite_texts, surrogates), _REWRITTEN_TYPE)
    df = with_lookup(documents, digest(sanitized_text()), exceptions, temp_col)
    df = df.withColumn(temp_col, rewrite(sanitized_text(), F.col(temp_col)["redrawn"]))
    spans = {spans_column: F.col(temp_col)["entities"]} if spans_column else {}
    return df.withColumns(
        {"text": F.coalesce(F.col(temp_col)["text"], "text"), **spans}
    ).drop(temp_col)


def derive_corpus_key(documents: DataFrame) -> bytes:
    """Derive a secret key that can only be reproduced with access to all the original texts."""
    checksum = F.sha2(sanitized_text(), 256)
    parts = (F.conv(F.substring(checksum, start, 15), 16, 10) for start in (1, 16, 31))
    totals = documents.agg(*(F.sum(part.cast("decimal(28)")) for part in parts)).first()
    return ":".join(map(str, totals)).encode()


def _resolve_collisions(entities: DataFrame, surrogates: Surrogates) -> DataFrame:
    """Return the final `surrogate` for each `identity` whose initial one had to be regenerated.

    An entity's `claim` is the identity hash of its surrogate. Real values and claims from earlier
    attempts take precedence, and ties between new claims go to the smallest identity.
    """
    reserved = entities.select(F.col("identity").alias("claim"))
    retries = entities.withColumn("attempt", F.lit(0)).limit(0)
    for attempt in count(1):
        claims = entities.select("claim", "identity").union(
            reserved.select("claim", F.lit(b""))
        )
        winners = claims.groupBy("claim").agg(F.min("identity").alias("winner"))
        collisions = entities.join(winners, "claim").filter(
            F.col("winner") != F.col("identity")
        )
        regenerate = partial(_regenerate_surrogates, surrogates, attempt)
        regenerate_udf = make_arrow_udf(entities.sparkSession, regenerate, _ENTITY_TYPE)
        regenerated = collisions.select(
            regenerate_udf("identity", "kind", "surrogate").alias("new")
        ).select("new.*")
        pending = store_intermediate(regenerated)
        if pending.row_count == 0:
            break
        reserved = reserved.union(entities.select("claim"))
        entities = pending.rows
        retries = retries.unionByName(entities.withColumn("attempt", F.lit(attempt)))
    return retries.groupBy("identity").agg(
        F.max_by("surrogate", "attempt").alias("surrogate")
    )


def _detect_entities(surrogates: Surrogates, texts: pa.Array) -> pa.Array:
    def build_entity(kind: str, value: str) -> tuple:
        surrogate = surrogates.first(kind, value)
        claim = surrogates.identity(kind, surrogate)
        return surrogates.identity(kind, value), kind, surrogate, claim

    def extract_entities(text: str) -> list[tuple]:
        values = {(mention.kind, mention.value) for mention in find_mentions(text)}
        return [
            build_entity(kind, value) for kind, value in values if kind != "given_name"
        ]

    return pa.array(map(extract_entities, texts.to_pylist()), pa.list_(_ENTITY_FIELDS))


def _regenerate_surrogates(
    surrogates: Surrogates, attempt: int, *columns: pa.Array
) -> pa.Array:
    def regenerate(identity: bytes, kind: str, previous_surrogate: str) -> tuple:
        surrogate = generate_surrogate(kind, previous_surrogate, identity, attempt)
        return identity, kind, surrogate, surrogates.identity(kind, surrogate)

    return pa.array(
        map(regenerate, *(column.to_pylist() for column in columns)), _ENTITY_FIELDS
    )


def _rewrite_texts(
    surrogates: Surrogates, texts: pa.Array, exceptions: pa.Array
) -> pa.Array:
    def rewrite(
        text: str, text_exceptions: list[dict] | None
    ) -> tuple[str | None, list[tuple]]:
        overrides = {
            entry["identity"]: entry["surrogate"] for entry in text_exceptions or ()
        }
        parts, spans, cursor, length_delta = [], [], 0, 0
        for start, end, kind, value in find_mentions(text):
            surrogate = overrides.get(
                surrogates.identity(kind, value)
            ) or surrogates.first(kind, value)
            replacement = format_surrogate(kind, text[start:end], surrogate)
            parts += text[cursor:start], replacement
            spans.append((kind, start + length_delta, len(replacement)))
            cursor = end
            length_delta = length_delta + len(replacement) - (end - start)
        return "".join([*parts, text[cursor:]]) if parts else None, spans

    return pa.array(
        map(rewrite, texts.to_pylist(), exceptions.to_pylist()), _REWRITTEN_FIELDS
    )
