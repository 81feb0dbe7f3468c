"""Test SimHash fingerprints and their index against brute force, and benchmark leak detection."""

from collections import Counter

import numpy as np
import pytest

from scorebook.llm import decontamination
from scorebook.llm.decontamination import drop_contaminated, find_contamination
from scorebook.llm.fingerprints import mix64
from scorebook.llm.queries import benchmark_leaks
from scorebook.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def find_benchmark_matches(spark, texts, benchmark):
    rows = find_contamination(
        documents(spark, enumerate(texts)), items(spark, benchmark)
    ).collect()
    return [row.matches for row in sorted(rows, key=lambda row: row.doc_id)]


def brute_force_matching_windows(texts, benchmark):
    """Yield `{item_id: {start: similarity}}` per text, for every window with similarity >= 0.8."""

    def build_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingled_items = [
        (item_id, len(text.split()), build_shingles(text.split()))
        for item_id, text in benchmark
    ]
    counts = Counter(
        shingle for *_, item_shingles in shingled_items for shingle in item_shingles
    )
    weights = {shingle: 1 / (1 + np.log(count)) for shingle, count in counts.items()}
    for words in map(str.split, texts):
        matches, doc_shingles = {}, build_shingles(words)
        for item_id, length, item_shingles in shingled_items:
            for start in range(len(words) if item_shingles & doc_shingles else 0):
                overlap = item_shingles & build_shingles(words[start : start + length])
                similarity = sum(map(weights.get, overlap)) / sum(
                    map(weights.get, item_shingles)
                )
                if similarity >= 0.8:
                    matches.setdefault(item_id, {})[start] = similarity
        yield matches


@pytest.mark.parametrize("sizes", [[1, 6, 255], [7, 300], [6000]])
def test_fingerprints_match_bitwise_majority_vote(sizes):
    hashes = np.random.default_rng(1).integers(0, 9, 5000).astype(np.uint64)
    bits = np.unpackbits(mix64(hashes).view(np.uint8)).reshape(-1, 64)
    for size, actual in window_fingerprints(hashes, sizes).items():
        votes = [bits[i : i + size].sum(axis=0) for i in range(len(hashes) - size + 1)]
        assert actual.tobytes() == b"".join(
            np.packbits(2 * counts > size).tobytes() for counts in votes
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.append(mix64(np.arange(200)), np.uint64(2**64 - 1))
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 3000) ^ noise
    actual = np.concatenate(
        list(HammingIndex(fingerprints, radius).search(queries)), axis=1
    )
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(np.unique(actual[:2].T, axis=0), expected)


def test_detects_items_of_varying_length_across_multiple_passes(
    large_spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 4000)
    benchmark = [
        (length, generate_text(length, length)) for length in (*range(5, 70), 300, 7000)
    ]
    texts = [
        f"so it “{text.replace(' ', ', ').replace('a', 'A')}” three"
        for _, text in benchmark
    ]
    actual = find_benchmark_matches(large_spark, texts, benchmark)
    assert [[match.item_id for match in matches] for matches in actual] == [
        [item_id] for item_id, _ in benchmark
    ]
    assert actual[20] == [(25, 2, 1.0)]


def test_detects_lightly_edited_but_not_reversed_or_halved_items(spark):
    benchmark = [(item_id, generate_text(item_id, 80)) for item_id in range(40)]
    edited_texts = [
        f"{generate_text(99, 50)} {replace_random_words(text, item_id, 1)} {generate_text(98, 50)}"
        for item_id, text in benchmark
    ]
    words = benchmark[0][1].split()
    clean_texts = [
        " ".join(variant) for variant in (words[::-1], words[:40], words[40:])
    ]
    actual = find_benchmark_matches(spark, [*clean_texts, *edited_texts], benchmark)
    assert not any(actual[:3]) and sum(map(bool, actual[3:])) >= 38


def test_detection_of_truncated_and_edited_items_matches_brute_force(spark):
    benchmark = [(length, generate_text(length, length)) for length in range(15, 60)]
    benchmark += [
        (item_id, f"{generate_text(60, 20)} {generate_text(item_id, 15)}")
        for item_id in range(61, 65)
    ]
    benchmark.append((65, " ".join([generate_text(65, 8)] * 4)))
    # Build synthetic truncated and edited quotations of each item.
    texts = []
    for benchmark_id, text in benchmark:
        words = text.split()
        sizes = [round(fraction * len(words)) for fraction in (0.8, 0.85, 0.9)]
        quotes = [part for size in sizes for part in (words[:size], words[-size:])]
        quotes += [
            [*words[:9], generate_text(97, 3), *words[suffix_start:]]
            for suffix_start in (9, 12)
        ]
        quotes += [words[:9] + words[11:], words[: len(words) // 2] * 3]
        quotes.append([*words[:11], generate_text(96, 70), *words[7:]])
        for quote in map(" ".join, quotes):
            texts += [
                quote,
                f"{generate_text(99, 100 - benchmark_id)} {quote} {generate_text(98, 30)}",
            ]
    actual = find_benchmark_matches(spark, texts, benchmark)
    expected = list(brute_force_matching_windows(texts, benchmark))
    assert 0 < sum(map(bool, expected)) < len(texts)
    assert [[match.item_id for match in doc_matches] for doc_matches in actual] == list(
        map(sorted, expected)
    )
    for matches, windows in zip(actual, expected):
        for item_id, first_word, similarity in matches:
            assert similarity == pytest.approx(windows[item_id][first_word])


def test_instruction_shared_by_all_items_is_not_contamination(spark):
    instruction = generate_text(1, 90)
    benchmark = [
        (item_id, f"{instruction} {generate_text(item_id, 10)}")
        for item_id in range(2, 60)
    ]
    actual = find_benchmark_matches(
        spark, [f"{instruction} {generate_text(99, 40)}", benchmark[5][1]], benchmark
    )
    assert [[match.item_id for match in matches] for matches in actual] == [[], [7]]


def test_items_shorter_than_a_shingle_require_a_full_match(spark):
    benchmark = [(length, generate_text(length, length)) for length in range(1, 7)]
    contaminated_texts = [
        variant
        for _, text in benchmark
        for variant in (text, f"So: {text.replace(' ', ', ')} it")
    ]
    words = benchmark[3][1].split()
    clean_texts = [" ".join(variant) for variant in (words[:3], words[3:], words[::-1])]
    actual = find_benchmark_matches(
        spark, [*contaminated_texts, *clean_texts], [*benchmark, (7, "?!")]
    )
    assert (
        actual
        == [
            [(item_id, first_word, 1.0)]
            for item_id, _ in benchmark
            for first_word in (0, 1)
        ]
        + [[]] * 3
    )


def test_detects_items_in_languages_without_spaces(spark):
    # The questions and the sentences that quote them are synthetic.
    questions = [
        "哪支球队赢得了冠军，比分是多少？",
        "どのチームが優勝しましたか",
        "ทีมไหนชนะ",
        "投手",
    ]
    texts = [f"他问{question}（没人知道）" for question in questions]
    actual = find_benchmark_matches(
        spark, [*texts, "哪支球队输了？", "手投"], enumerate(questions)
    )
    assert actual == [[(item_id, 2, 1.0)] for item_id in range(4)] + [[]] * 2


def test_handles_edge_case_rows_items_and_empty_tables(spark):
    item_rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(9011, 30)),
        *[(4, generate_text(9008, 20))] * 2,
    ]
    docs_df = documents(spark, make_edge_case_rows(), "matches", "_matches")
    benchmark_df = items(spark, item_rows)
    contaminated_df = find_contamination(docs_df, benchmark_df).filter("contaminated")
    expected = [(9004, [3]), (9005, [3]), (9008, [4]), (9008, [4]), (None, [None])]
    assert_rows_equal(contaminated_df.select("doc_id", "matches.item_id"), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df).select("matches", "_matches")
    assert_rows_equal(
        clean_df, [("matches", "_matches")] * (len(make_edge_case_rows()) - 5)
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        make_edge_case_rows()
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_benchmark_leaks_on_sample_data(spark, larger_dir):
    benchmark = (
        spark.read.parquet(f"{larger_dir}/benchmark.parquet")
        .orderBy("item_id")
        .collect()
    )
    expected = [
        (row.doc_id, [item.item_id for item in benchmark if item.text in row.text])
        for row in spark.read.parquet(f"{larger_dir}/documents.parquet").collect()
    ]
    assert_rows_equal(
        benchmark_leaks(spark, larger_dir).select("doc_id", "item_ids"), expected
    )
