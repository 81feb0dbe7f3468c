"""Test near-duplicate groups against the connected components of an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scorebook.errors import ConfigurationError
from scorebook.llm import near_duplicates
from scorebook.llm.binomial import binomial_cdf
from scorebook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from scorebook.llm.queries import near_copies
from scorebook.llm.signatures import MinHash
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal

STRICT_MINHASH = MinHash(shingle_words=3, percent=85)


def build_shingle_set(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    num_shingles = max(len(words) - shingle_size + 1, bool(words))
    return {tuple(words[i : i + shingle_size]) for i in range(num_shingles)}


def brute_force_near_duplicates(rows, minhash):
    shingle_sets = [build_shingle_set(text, minhash.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= minhash.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), min(
            member_ids, default=None
        ) == doc_id


def test_match_threshold_is_highest_within_false_negative_bound():
    min_matches = STRICT_MINHASH.min_matches
    assert (
        binomial_cdf(min_matches - 1, 128, 0.85)
        <= 1e-7
        < binomial_cdf(min_matches, 128, 0.85)
    )
    assert MinHash(percent=100).min_matches == 128
    with pytest.raises(ConfigurationError):
        MinHash(coordinates=4)


def test_minhash_collisions_follow_binomial_distribution():
    z_scores = []
    for seed in range(300):
        pair = [
            generate_text(seed, 150),
            replace_random_words(generate_text(seed, 150), seed, 4),
        ]
        left, right = (build_shingle_set(text, 3) for text in pair)
        jaccard = len(left & right) / len(left | right)
        signatures = STRICT_MINHASH.sketch(pa.record_batch({"text": pair}))[
            "signature"
        ].to_pylist()
        collisions = np.equal(*signatures).sum()
        z_scores.append(
            (collisions - 128 * jaccard) / (128 * jaccard * (1 - jaccard)) ** 0.5
        )
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15


def test_groups_chains_and_dense_clusters_near_threshold_with_small_tiles(
    large_spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SIZE", 16)
    monkeypatch.setattr(near_duplicates, "PARTNERS", 2)
    texts = [
        replace_random_words(generate_text(1, 200), seed, seed % 9)
        for seed in range(120)
    ]
    for seed in range(40):
        texts.append(replace_random_words(texts[-1], 1000 + seed, 1 + seed % 5))
    rows = [(doc_id * 37 % 163, text) for doc_id, text in enumerate(texts)]
    expected = list(brute_force_near_duplicates(rows, STRICT_MINHASH))
    assert 10 < sum(row[3] for row in expected) < 100
    assert_rows_equal(
        near_duplicate_groups(documents(large_spark, rows), STRICT_MINHASH), expected
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(204)]
    spans = [words[:102], words[:87], words[102:], words[102:188]]
    rows = [
        *make_edge_case_rows(),
        *enumerate(map(" ".join, spans)),
        (5, generate_text(9011, 60)),
    ]
    expected = list(brute_force_near_duplicates(rows, STRICT_MINHASH))
    assert [row[2] for row in expected[-5:]] == [0, 0, 2, 3, 5]
    docs_df = documents(spark, rows, "set_id", "label", "kept")
    assert_rows_equal(near_duplicate_groups(docs_df, STRICT_MINHASH), expected)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 2)),
        (2, replace_random_words(text, 1, 2)),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "_row_key", "kept"))
    assert deduplicated_df.columns == ["doc_id", "text", "_row_key", "kept"]
    assert_rows_equal(deduplicated_df, [(*row, "_row_key", "kept") for row in rows[2:]])


def test_keeps_one_document_per_group_with_duplicate_or_null_ids(spark):
    groups = {1: [7, 7, 8], 2: [None, None, None], 3: [None, 9]}
    rows = [
        (doc_id, replace_random_words(generate_text(topic, 300), seed, 1))
        for topic, doc_ids in groups.items()
        for seed, doc_id in enumerate(doc_ids)
    ]
    rows += [(10, "same words"), (10, "SAME  words")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(deduplicated_df.select("doc_id"), [(7,), (None,), (9,), (10,)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_copies_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        near_copies(spark, sample_dir),
        brute_force_near_duplicates(rows, STRICT_MINHASH),
    )
