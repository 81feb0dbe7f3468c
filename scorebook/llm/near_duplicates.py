"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) of its signature. Two sets are
candidates if they share `min_matches` posting lists, and are linked if their full shingle sets are
similar enough.

*Prefix filtering.* With posting lists ordered by length, a candidate pair must share a list in both
sets' prefixes: all of a set's lists except the longest `min_matches - 1`. Only those are merged.
Collisions in the long lists, which are dominated by boilerplate, are counted from the signatures.

*Skipping connected pairs.* Only the connected components are needed, so entries that are already
connected are skipped. Each set is first compared with the leader of its lists, which connects a
component of any size with one pair per member. Entries still outside a list's largest component
then probe that list, in tiles of bounded size.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.frames import (
    digest,
    join_summary,
    map_groups,
    map_texts,
    store_intermediate,
    make_text_udf,
    unique_column_name,
    sanitized_text,
)
from scorebook.llm.signatures import (
    CANDIDATE_PAIR_SCHEMA,
    SET_COLUMNS,
    SKETCH_COLUMNS,
    MinHash,
)
from scorebook.operators.graph import connected_components

logger = logging.getLogger(__name__)

# Approximate number of posting list entries on each side (probe and target) of a tile.
TILE_SIZE = 512

# Candidates verified per entry and tile in the first pass. Lists with more are merged again,
# skipping connected pairs and multiplying the limit by this factor, until no candidates remain.
PARTNERS = 16


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and is null only if all ids
    in the component are null. `kept` is true if the row's id equals its `component_id`.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a
    shingle forms a single shingle. Texts that are null or have no words are never linked. Links
    depend only on the text, so duplicate rows get the same result. Other columns are ignored, and
    empty input returns an empty result.
    """
    return _assign_duplicate_groups(documents, minhash).drop("row_key", "is_first")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. If ids tie or are all null, a hash of the text breaks the
    tie. Rows without words are all kept, except for exact duplicates.
    """
    key_col = unique_column_name(documents, "_row_key")
    duplicates = _assign_duplicate_groups(documents, minhash).filter(~F.col("is_first"))
    duplicate_keys = store_intermediate(
        duplicates.select(F.col("row_key").alias(key_col)).distinct()
    )
    distinct_docs = documents.withColumn(key_col, _row_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        duplicate_keys.broadcast_if_small(), key_col, "left_anti"
    ).drop(key_col)


def _row_key() -> Column:
    return digest(F.concat_ws(":", F.col("doc_id"), F.lit(""), sanitized_text()))


def _dedup_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last, with `row_key` as the tiebreaker."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")


def _assign_duplicate_groups(documents: DataFrame, minhash: MinHash) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"),
        _row_key().alias("row_key"),
        sanitized_text().alias("text"),
    )
    schema = f"doc_id long, row_key binary, {SKETCH_COLUMNS}"
    sketches = store_intermediate(map_texts(texts, minhash.sketch, schema)).rows
    shingle_sets = store_intermediate(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(
            F.min(_dedup_sort_key()).alias("least"),
            *(F.first(name).alias(name) for name in ("n_shingles", "signature")),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    ).rows

    labels = _label_components(
        _find_candidate_sets(shingle_sets, texts, minhash), minhash
    )
    labelled_sets = shingle_sets.select("set_digest", "set_id", "least").join(
        labels, "set_id"
    )
    components = labelled_sets.groupBy("label").agg(
        F.min("least").alias("least_linked")
    )
    linked_sets = join_summary(labelled_sets, components, "label").select(
        "set_digest", "least_linked"
    )
    min_keys_by_set = shingle_sets.select("set_digest", "least").join(
        linked_sets, "set_digest", "left"
    )
    canonical = F.coalesce("least_linked", "least", _dedup_sort_key())
    return join_summary(sketches, min_keys_by_set, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        canonical["doc_id"].eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
        (canonical["row_key"] == F.col("row_key")).alias("is_first"),
    )


def _find_candidate_sets(
    shingle_sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return sets in enough shared posting lists to match, with their `prefix` and full shingles.

    A set's `centrality` is the total length of its shared posting lists.
    """
    list_key = F.col("value").cast("long") * minhash.coordinates + F.col("coordinate")
    postings = shingle_sets.select(
        "set_id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("set_id", list_key.alias("list_key"))
    list_lengths = postings.groupBy("list_key").count().filter(F.col("count") > 1)
    prefix_size = F.size("lists") - minhash.min_matches + 1
    prefixes = store_intermediate(
        join_summary(postings, list_lengths, "list_key")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "list_key")))[
                "list_key"
            ].alias("lists"),
            F.sum("count").alias("centrality"),
        )
        .filter(prefix_size > 0)
        .select(
            "set_id", "centrality", F.slice("lists", 1, prefix_size).alias("prefix")
        )
        .join(shingle_sets.select("set_id", "least.row_key", "n_shingles"), "set_id")
    )
    deduped_texts = texts.drop("doc_id").dropDuplicates(["row_key"])
    candidate_texts = deduped_texts.join(prefixes.broadcast_if_small(), "row_key").drop(
        "row_key"
    )
    schema = f"set_id long, centrality long, prefix array<long>, n_shingles long, {SET_COLUMNS}"
    return store_intermediate(map_texts(candidate_texts, minhash.describe, schema)).rows


def _label_components(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each `set_id` a `label` that uniquely identifies its connected component."""
    postings = candidates.select(
        "set_id", "centrality", F.explode("prefix").alias("list_key")
    )
    edges = store_intermediate(
        _verify_pairs(_leader_pairs(postings), candidates, minhash)
    ).rows
    labels = store_intermediate(
        candidates.join(edges, F.col("set_id") == F.col("a"), "left").select(
            "set_id", F.coalesce("b", "set_id").alias("label")
        )
    ).rows
    sketches = candidates.select(
        "set_id", "n_shingles", "prefix", "signature", "parity"
    )
    pending_postings = postings
    candidate_limit = PARTNERS
    while True:
        tiles = _build_comparison_tiles(pending_postings.join(labels, "set_id")).join(
            sketches, "set_id"
        )
        propose_pairs = partial(minhash.propose, partners=candidate_limit)
        candidate_pairs = store_intermediate(
            map_groups(tiles, "tile", propose_pairs, CANDIDATE_PAIR_SCHEMA),
            cut_short=F.count_if("more"),
        )
        logger.info(
            "Merging with %d partners proposes %d pairs",
            candidate_limit,
            candidate_pairs.row_count,
        )
        pairs = candidate_pairs.rows.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        labels = _merge_components(
            labels,
            edges.unionByName(_verify_pairs(pairs.distinct(), candidates, minhash)),
        )
        if not candidate_pairs.measured["cut_short"]:
            return labels
        pending_lists = (
            candidate_pairs.rows.filter("more").select("list_key").distinct()
        )
        pending_postings = join_summary(postings, pending_lists, "list_key")
        edges = edges.limit(0)
        candidate_limit = candidate_limit * PARTNERS


def _leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set `a` with the set `b` that most often has the top centrality in its lists."""
    rank = F.struct("centrality", "set_id")
    leaders = postings.groupBy("list_key").agg(F.max(rank).alias("leader"))
    return (
        join_summary(postings, leaders, "list_key")
        .filter(F.col("set_id") != F.col("leader.set_id"))
        .groupBy(F.col("set_id").alias("a"))
        .agg(F.mode("leader.set_id", deterministic=True).alias("b"))
    )


def _build_comparison_tiles(postings: DataFrame) -> DataFrame:
    """Tile each list so entries outside its largest component are compared with the whole list."""
    list_stats = (
        postings.groupBy("list_key", "label")
        .count()
        .groupBy("list_key")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "label")).alias("largest"),
        )
        .filter(F.col("size") > F.col("largest.count"))
    )
    in_majority = F.col("label") == F.col("largest.label")
    num_rows = F.ceil((F.col("size") - F.col("largest.count")) / TILE_SIZE)
    num_cols = F.ceil(F.col("size") / TILE_SIZE)
    tile_row, tile_col = (
        F.pmod(F.xxhash64("set_id"), count) for count in (num_rows, num_cols)
    )

    def assign_tile(row: Column, col: Column, is_probe: bool) -> Column:
        tile = F.xxhash64("list_key", row, col)
        return F.struct(tile.alias("tile"), F.lit(is_probe).alias("probes"))

    target_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: assign_tile(row, tile_col, False),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), num_cols - 1), lambda col: assign_tile(tile_row, col, True)
    )
    assignments = F.when(in_majority, target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    return join_summary(postings, list_stats, "list_key").select(
        "list_key",
        "set_id",
        "label",
        in_majority.alias("in_majority"),
        F.inline(assignments),
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs (a, b) whose full shingle sets meet the similarity threshold."""
    for side in ("a", "b"):
        pairs = pairs.join(
            candidates.select("set_id", "shingles").toDF(side, f"{side}_set"), side
        )
    are_linked = make_text_udf(pairs.sparkSession, minhash.are_linked, "boolean")
    return pairs.filter(are_linked("a_set", "b_set")).select("a", "b")


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and return the updated labels."""
    for side in ("a", "b"):
        edges = edges.join(labels.toDF(side, f"{side}_label"), side)
    component_edges = (
        edges.select("a_label", "b_label")
        .toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
    )
    label_mapping = store_intermediate(
        connected_components(component_edges).toDF("label", "merged")
    )
    if label_mapping.row_count == 0:
        return labels
    relabelled = labels.join(label_mapping.broadcast_if_small(), "label", "left")
    label = F.coalesce("merged", "label").alias("label")
    return store_intermediate(relabelled.select("set_id", label)).rows
