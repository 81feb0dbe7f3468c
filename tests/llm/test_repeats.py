"""Test repeat detection and removal against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorebook.errors import ConfigurationError
from scorebook.llm.interval_tree import common_prefix_length, lcp_intervals
from scorebook.llm.queries import repeated_passages
from scorebook.llm.repeats import RepeatSettings, find_repeats
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

COUNT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"]


def brute_force_remove_repeats(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[i : i + size]) for _, text in texts for i in _starts(text, size)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in _starts(text, size):
            if counts[hash(text[i : i + size])] > 1:
                mask[i : i + size] = b"\1" * size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield doc_id, len(text), sum(mask), sum(
            flag for flag, _ in groupby(mask)
        ), kept_bytes


def brute_force_maximal_repeats(rows, size):
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        for start in _starts(text, size):
            for end in range(start + size, len(text) + 1):
                left = text[start - 1 : start] or doc_id
                right = text[end : end + 1] or doc_id
                occurrences[text[start:end]].append(((doc_id, start), left, right))
    for substring, matches in occurrences.items():
        positions, left_contexts, right_contexts = map(frozenset, zip(*matches))
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            yield len(substring), positions


def _starts(text, size):
    return range(len(text) - size + 1)


def collect_repeat_groups(index):
    groups = defaultdict(list)
    for row in index.occurrences().filter("NOT continued").collect():
        groups[row.group_id, row.length].append((row.doc_id, row.start))
    assert all(len(positions) == len(set(positions)) for positions in groups.values())
    return Counter(
        (length, frozenset(positions)) for (_, length), positions in groups.items()
    )


def make_repetitive_rows(seed):
    """Generate random and periodic texts over a three-letter alphabet, with varied repeats."""
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("abc", [5, 4, 1], k=rng.randrange(90))) for _ in range(40)
    ]
    texts += [texts[i][rng.randrange(20) :] + texts[i + 1][:50] for i in range(15)]
    texts += [
        "a" * 70,
        "ab" * 40,
        "abc" * 20 + "b",
        texts[0],
        texts[1],
        "c" + texts[1] + "c",
    ]
    return list(enumerate(texts))


@given(st.lists(st.text("ab", max_size=6).map(str.encode), min_size=1, max_size=12))
def test_lcp_intervals_match_brute_force(strings):
    strings.sort()
    expected = set()
    for prefix in filter(None, map(commonprefix, pairwise(strings))):
        indices = [i for i, string in enumerate(strings) if string.startswith(prefix)]
        expected.add((len(prefix), indices[0], indices[-1]))
    assert (
        set(lcp_intervals([common_prefix_length(*pair) for pair in pairwise(strings)]))
        == expected
    )


def test_groups_match_maximal_repeats_and_occurrences(spark):
    rows = make_repetitive_rows(1)
    index = find_repeats(
        documents(spark, rows), RepeatSettings(min_length=12, horizon=1000)
    )
    assert collect_repeat_groups(index) == Counter(
        brute_force_maximal_repeats(rows, 12)
    )


@pytest.mark.parametrize(
    ("size", "horizon", "bucket_size"), [(13, 2, 1000), (16, 3, 4), (9, 1, 1)]
)
def test_removal_is_exact_across_horizons_and_bucket_sizes(
    large_spark, size, horizon, bucket_size
):
    rows = make_repetitive_rows(size)
    index = find_repeats(
        documents(large_spark, rows), RepeatSettings(size, horizon, bucket_size)
    )
    assert_rows_equal(
        index.remove().select(COUNT_COLUMNS), brute_force_remove_repeats(rows, size)
    )


def test_frequent_passage_forms_one_group_across_split_buckets(spark):
    passage = generate_text(0, 90)
    rows = [
        (i, f"{generate_text(i, 30)}{passage}{generate_text(-i - 999, 30)}")
        for i in range(1, 301)
    ]
    index = find_repeats(documents(spark, rows), RepeatSettings(bucket_size=50))
    positions = frozenset(
        (doc_id, text.encode().index(passage.encode())) for doc_id, text in rows
    )
    assert (len(passage.encode()), positions) in collect_repeat_groups(index)
    assert index.blocks.selectExpr("max(size(starts))").first()[0] < 100
    assert_rows_equal(
        index.remove().select(COUNT_COLUMNS), brute_force_remove_repeats(rows, 200)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        *make_edge_case_rows(),
        (1, long_text),
        (2, replace_random_words(long_text, 2, 9)),
        (3, "la " * 50_000),
        (4, "z" * 201),
    ]
    result_df = find_repeats(
        documents(spark, rows, "digest", "_cuts", "n_spans", "a.b")
    ).remove()
    actual = result_df.collect()
    counts = [[row[name] for name in COUNT_COLUMNS] for row in actual]
    assert_rows_equal(counts, brute_force_remove_repeats(rows, 200))
    assert {(row.digest, row["_cuts"], row["a.b"]) for row in actual} == {
        ("digest", "_cuts", "a.b")
    }
    texts = {row.doc_id: row.text for row in actual}
    assert (texts[9001], texts[9004], texts[9008]) == (None, "one", "")


def test_handles_empty_input(spark):
    index = find_repeats(documents(spark, []))
    assert index.remove().collect() == index.occurrences().collect() == []


def test_settings_must_be_positive():
    with pytest.raises(ConfigurationError):
        RepeatSettings(horizon=0)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:4], sha256(row[4]).hexdigest())
        for row in brute_force_remove_repeats(rows, 200)
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)
