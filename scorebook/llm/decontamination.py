"""Benchmark decontamination: detect documents that contain an evaluation benchmark item.

A SimHash fingerprint is computed for every item-sized window of every document. A multi-index
lookup returns all items within the Hamming radius, and each candidate window is then verified
against the item's weighted shingles (`simhash.py`). A truncated or edited copy may fall outside the
radius, but it must contain one of the item's rarest shingles, so the windows around those are also
checked and no match is missed. The benchmark is broadcast, so the documents are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import list_array, struct_array
from scorebook.llm.fingerprints import window_hashes
from scorebook.llm.frames import (
    store_intermediate,
    make_text_udf,
    unique_column_name,
    sanitized_text,
)
from scorebook.llm.simhash import (
    MATCH_TYPE,
    ItemIndex,
    MatchSettings,
    hash_normalized_words,
)

# The benchmark is indexed and broadcast in chunks of about this many words, one per corpus pass.
WORDS_PER_PASS = 2_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array of (`item_id`, `first_word`, `similarity`).

    `benchmark` must have `item_id` and `text` columns. Items with null text or no words never
    match. Items shorter than a shingle match wherever all their words appear consecutively. Items
    without an id are reported with a null id, and duplicate items count once.

    Each document row is checked independently on its full text, so duplicate rows get the same
    result. Null or empty documents are never flagged, and an empty benchmark flags nothing. For
    each item, the matching window with the smallest Hamming distance is reported, with ties going
    to the earliest. If none is within the radius, the most similar window of the first matching
    passage is reported instead.

    The two output columns overwrite existing columns of the same name, and all other columns are
    preserved. Empty input returns an empty result.
    """
    matches_df = _with_matches(documents, benchmark, settings, "matches")
    return matches_df.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    matches_col = unique_column_name(documents, "_matches")
    return (
        _with_matches(documents, benchmark, settings, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings, name: str
) -> DataFrame:
    spark = documents.sparkSession
    df = documents.withColumn(name, F.array().cast(MATCH_TYPE))
    for pass_number, index in enumerate(_build_item_indexes(benchmark, settings)):
        # Materialize the previous pass so that a task only needs one index at a time.
        df = store_intermediate(df).rows if pass_number else df
        search = partial(_search, spark.sparkContext.broadcast(index))
        new_matches = make_text_udf(spark, search, MATCH_TYPE)(sanitized_text())
        df = df.withColumn(name, F.sort_array(F.concat(name, new_matches)))
    return df


def _build_item_indexes(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[ItemIndex]:
    """Yield one index per pass, down-weighting common shingles such as shared instructions."""
    shingle_func = partial(_shingles, settings.shingle_words)
    shingle_udf = make_text_udf(
        benchmark.sparkSession, shingle_func, "words long, shingles array<long>"
    )
    items = store_intermediate(
        benchmark.select(F.col("item_id").cast("long"), sanitized_text().alias("text"))
        .distinct()
        .select(
            "*",
            F.monotonically_increasing_id().alias("item"),
            shingle_udf("text").alias("split"),
        )
        .filter(F.col("split.words") > 0),
        words=F.sum("split.words"),
    )
    if items.row_count == 0:
        return
    item_shingles = items.rows.select(
        "item", F.explode(F.array_distinct("split.shingles")).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count("*")))).alias("weight")
    )
    weighted_items = (
        item_shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
                "weighted"
            )
        )
        .join(items.rows, "item")
    )
    num_passes = -(-items.measured["words"] // WORDS_PER_PASS)
    for pass_number in range(num_passes):
        chunk = (
            weighted_items.filter(
                F.pmod(F.xxhash64("item"), F.lit(num_passes)) == pass_number
            )
            .select("item_id", "text", "weighted.shingle", "weighted.weight")
            .toDF("item_id", "text", "shingles", "weights")
            .toArrow()
        )
        if len(chunk):
            yield ItemIndex(pa.concat_batches(chunk.to_batches()), settings)


def _shingles(width: int, texts: pa.Array) -> pa.Array:
    words = hash_normalized_words(texts)
    hashes, offsets = words.shingles(width)
    # Hash short items without padding so that they match the same words inside a longer text.
    for word_count in range(1, width):
        short_items = np.flatnonzero(words.counts == word_count)
        hashes[offsets[short_items]] = window_hashes(words.hashes, word_count)[
            words.offsets[short_items]
        ]
    return struct_array(
        words=words.counts, shingles=list_array(hashes.view(np.int64), offsets)
    )


def _search(index: Broadcast, texts: pa.Array) -> pa.Array:
    return index.value.search(texts)
