"""Find and remove maximal repeats in a corpus using a distributed enhanced suffix array.

1. Deduplicate the texts and reduce each distinct text to its anchors.
2. Count anchors to find where a maximal repeat can start: at an anchor that occurs at least twice
   with different preceding bytes.
3. Shuffle only those suffixes to their anchor's bucket, sort them, and scan for intervals whose
   left extensions differ (`anchors.py`, `interval_tree.py`).

A skewed anchor with too many occurrences for one task is salted across several buckets. Their
windows are then matched individually across buckets, so no repeated byte is missed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.errors import ConfigurationError
from scorebook.llm import anchors
from scorebook.llm.arrays import (
    binary_array,
    count_per_list,
    get_bytes_and_offsets,
    lengths_to_offsets,
    struct_array,
)
from scorebook.llm.frames import (
    digest,
    join_summary,
    map_groups,
    map_texts,
    store_intermediate,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)
from scorebook.llm.interval_tree import BLOCK_SCHEMA, scan_buckets


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for detecting repeats of at least `min_length` bytes.

    Suffix comparison stops after `horizon` anchors, each about `min_length / 4` bytes, to keep the
    work linear on periodic text. Buckets with more than `bucket_size` segments are split. These two
    settings only affect which repeats are reported in pieces, never which bytes count as repeated.
    """

    min_length: int = 200
    horizon: int = 64
    bucket_size: int = 2000

    def __post_init__(self) -> None:
        if min(self.min_length, self.horizon, self.bucket_size) < 1:
            raise ConfigurationError(f"All of {self} must be positive")


@dataclass(frozen=True)
class RepeatIndex:
    """Index of the maximal repeats in `documents`, materialized by `find_repeats`."""

    documents: DataFrame
    texts: DataFrame
    blocks: DataFrame

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence: `group_id`, `length`, `continued`, `doc_id`, `start`.

        `group_id` is a digest of the repeated substring. A repeat that exceeds the horizon or
        crosses a split bucket is reported as overlapping pieces, with `continued` set on all but
        the first. A fully duplicated text forms its own group.
        """
        group_columns = ["group_id", "length", "continued"]
        text_ids, starts = (
            F.slice(name, F.col("first") + 1, "count").alias(name[:-1])
            for name in ("text_ids", "starts")
        )
        in_bucket = self.blocks.select("text_ids", "starts", F.inline("groups")).select(
            *group_columns, F.inline(F.arrays_zip(text_ids, starts))
        )
        repeats = in_bucket.unionByName(self._across_buckets()).unionByName(
            self._copied_texts()
        )
        doc_digests = self.documents.select(
            "doc_id", digest(_text_bytes()).alias("digest")
        )
        text_repeats = repeats.distinct().join(
            self.texts.select("text_id", "digest"), "text_id"
        )
        return text_repeats.join(doc_digests, "digest").select(
            *group_columns, "doc_id", "start"
        )

    def remove(self) -> DataFrame:
        """Return the documents with every occurrence of every repeat removed.

        Adds `n_bytes` (original size), `n_removed`, `n_spans` (contiguous removed spans) and
        `kept_bytes`. `text` is replaced by the remaining bytes, with U+FFFD for partially removed
        characters; null text stays null. Output columns overwrite existing columns of the same
        name; all others are preserved.
        """
        span_cols = ["text_id", "start", "length"]
        longest = (
            self.blocks.filter(F.isnull("window"))
            .select(_explode_suffixes())
            .toDF(*span_cols)
        )
        spans = (
            longest.filter(F.col("length") > 0)
            .unionByName(self._across_buckets().select(*span_cols))
            .groupBy("text_id")
            .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
        )
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.col("n_bytes").alias("length"))
        )
        removals = self.texts.join(spans, "text_id", "left").select(
            "digest",
            F.when(F.col("copies") > 1, full_span)
            .otherwise(F.col("spans"))
            .alias("spans"),
        )
        temp_col = unique_column_name(self.documents, "_cuts")
        lookup = store_intermediate(removals.filter(F.isnotnull("spans")))
        df = with_lookup(self.documents, digest(_text_bytes()), lookup, temp_col)
        remove_udf = make_text_udf(df.sparkSession, _remove_spans, _SPAN_REMOVAL_TYPE)
        df = with_struct_fields(
            df, remove_udf(_text_bytes(), F.col(temp_col)["spans"])
        ).drop(temp_col)
        cleaned_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
        return df.withColumn("text", F.when(F.isnotnull("text"), cleaned_text))

    def _across_buckets(self) -> DataFrame:
        """Return windows that are unique within one salted bucket but also occur in another."""
        # A window has at most one row per salted bucket, regardless of how often it occurs.
        bucket_count = F.count("*").over(Window.partitionBy("window"))
        return (
            self.blocks.filter(F.isnotnull("window"))
            .withColumn("parts", bucket_count)
            .filter(F.col("parts") > 1)
            .select("window", F.lit(True), _explode_suffixes())
            .toDF("group_id", "continued", "text_id", "start", "length")
        )

    def _copied_texts(self) -> DataFrame:
        return (
            self.texts.filter(F.col("copies") > 1)
            .select("digest", F.lit(False), "text_id", F.lit(0), "n_bytes")
            .toDF("group_id", "continued", "text_id", "start", "length")
        )


def find_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> RepeatIndex:
    """Find every substring of at least `min_length` bytes that occurs more than once in the corpus.

    Texts are processed in full as UTF-8 bytes, with null treated as empty. Occurrences may be in
    the same text and may overlap, but never cross text boundaries. Ids are ignored, so they may be
    null or non-unique, and duplicate rows count as duplicate texts. Empty input has no repeats.
    """
    window = settings.min_length
    contents = documents.select(
        digest(_text_bytes()).alias("digest"), _text_bytes().alias("text")
    )
    contents = contents.filter(F.length("text") >= window)
    texts = store_intermediate(
        map_texts(
            contents, partial(anchors.sketch, window=window), anchors.SKETCH_SCHEMA
        )
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_bytes", "keys", "contexts")),
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    ).rows
    shared_anchors = _find_shared_anchors(texts, settings.bucket_size)
    lookup = store_intermediate(
        shared_anchors.join(texts.select("text_id", "digest"), "text_id")
    )

    candidates = contents.dropDuplicates(["digest"]).join(
        lookup.broadcast_if_small(), "digest"
    )
    extract_segments = partial(
        anchors.cut_segments, window=window, horizon=settings.horizon
    )
    segments = map_texts(candidates, extract_segments, anchors.SEGMENT_SCHEMA)
    blocks = map_groups(
        segments, "bucket", partial(scan_buckets, window=window), BLOCK_SCHEMA
    )
    return RepeatIndex(
        documents, texts.drop("keys", "contexts"), store_intermediate(blocks).rows
    )


def _find_shared_anchors(texts: DataFrame, bucket_size: int) -> DataFrame:
    """Return the non-unique anchors of each text in which a repeat can start."""
    positions = texts.select("text_id", F.posexplode("keys").alias("number", "key"))
    min_context = F.min("contexts")
    max_context = F.max("contexts")
    shared_anchors = (
        texts.select(F.inline(F.arrays_zip("keys", "contexts")))
        .groupBy(F.col("keys").alias("key"))
        .agg(
            F.count("*").alias("occurrences"),
            ((min_context != max_context) | (min_context == anchors.TEXT_START)).alias(
                "diverse"
            ),
        )
        .filter(F.col("occurrences") > 1)
        .select(
            "key", "diverse", F.ceil(F.col("occurrences") / bucket_size).alias("salts")
        )
    )
    return (
        join_summary(positions, shared_anchors, "key")
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("number", "diverse", "salts")).alias("shared"))
        .filter(F.array_contains("shared.diverse", True))
    )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def _explode_suffixes() -> Column:
    return F.inline(F.arrays_zip("text_ids", "starts", "lengths"))


_SPAN_REMOVAL_TYPE = "n_bytes long, n_removed long, n_spans long, kept_bytes binary"


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    flat_spans = spans.flatten()
    base_offsets = np.repeat(
        offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts = base_offsets + flat_spans.field("start").to_numpy()
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, np.int32(1))
    np.add.at(
        coverage_deltas, starts + flat_spans.field("length").to_numpy(), np.int32(-1)
    )
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    follows_removed = np.concatenate(([False], is_removed))
    follows_removed[offsets] = False
    n_bytes = np.diff(offsets)
    n_removed = count_per_list(is_removed, offsets)
    return struct_array(
        n_bytes=n_bytes,
        n_removed=n_removed,
        n_spans=count_per_list(is_removed & ~follows_removed[:-1], offsets),
        kept_bytes=binary_array(
            data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
        ),
    )
