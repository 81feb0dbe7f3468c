"""Jobs that run each operator on the source tables with its production settings.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url).
"""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import pii, quality, toxicity
from scorebook.llm.decontamination import find_contamination
from scorebook.llm.frames import map_partitions
from scorebook.llm.near_duplicates import near_duplicate_groups
from scorebook.llm.packing import pack_along_curve
from scorebook.llm.repeats import find_repeats
from scorebook.llm.signatures import MinHash
from scorebook.llm.token_orc import read_tokens, write_tokens
from scorebook.llm.tokenizing import resolve_tokenizer_path
from scorebook.llm.url_filter import RULE_SCHEMA, classify_urls
from scorebook.sources.tables import Source, read_table
from scorebook.workspace import make_unique_path

# Rules keyed by domain and path prefix. These take precedence over all other rules.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Advertising, gambling, adult and pharmacy spam sites, and pages without prose content.
BLOCKED_WORDS = "ads adult bets betting casino pills poker porn spam viagra xxx".split()
BLOCKED_PATTERNS = (
    *(f"^{word}^" for word in BLOCKED_WORDS),
    "/checkout^",
    "/login^",
    "/wp-admin/",
    "/*.exe^",
)


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return counts and a checksum per document."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    checksum = F.sha2("kept_bytes", 256).alias("kept_sha256")
    cleaned = find_repeats(documents).remove()
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", checksum)


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page by its matching site `rule`, falling back to the blocklist."""
    rules = [(f"||{site}", verdict, 1, True) for site, verdict in SITE_RULES.items()]
    rules += [(pattern, "block", 0, False) for pattern in BLOCKED_PATTERNS]
    pages = read_table(spark, source, "pages").select("page_id", "url")
    classified = classify_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA))
    site = F.substr("pattern", F.lit(3))
    rule = F.when(site.isin(*SITE_RULES), site).alias("rule")
    return classified.select("page_id", "host", "path", rule, "verdict")


def near_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    documents = read_table(spark, source, "documents")
    return near_duplicate_groups(documents, MinHash(shingle_words=3, percent=85))


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1024 byte-level BPE tokens and return the pieces."""
    return pack_along_curve(
        documents, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def packed_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = build_training_pieces(read_table(spark, source, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def get_surrogate_key(documents: DataFrame) -> bytes:
    """Return SCOREBOOK_PII_KEY if set, otherwise a key derived from the corpus.

    Setting the environment variable keeps surrogates stable as the corpus grows.
    """
    return os.environ.get("SCOREBOOK_PII_KEY", "").encode() or pii.derive_corpus_key(
        documents
    )


def pseudonymous_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their spans."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    rewritten = pii.replace_personal_data(documents, get_surrogate_key(documents))
    return rewritten.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose toxicity labels form the test set."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the `held_out` labels."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(documents, read_training_labels(spark, source))
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id",
        F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that pass quality rules calibrated to reject at most 5% of good documents."""
    documents = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    calibration = quality.calibrate(documents, read_table(spark, source, "labels"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.apply_cutoffs(documents, calibration)
    return evaluated.select("doc_id", *metric_columns, "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and max similarity."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return find_contamination(documents, read_table(spark, source, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.zeroifnull(F.array_max("matches.similarity")).alias("similarity"),
        F.col("matches.item_id").alias("item_ids"),
    )


def stored_tokens(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC, read them back, and return their positions and checksums."""
    path = output_dir or make_unique_path(spark, "tokens")
    documents = read_table(spark, source, "documents")
    write_tokens(documents, path, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_partitions(read_tokens(spark, path), _checksum_ids, schema)


def _checksum_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        spans = pairwise(batch["ids"].offsets.to_pylist())
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in spans], pa.int64()
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)
