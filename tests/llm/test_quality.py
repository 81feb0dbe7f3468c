"""Test text statistics against a Python reference, and cutoff risk bounds on held-out documents."""

import random
import re
from collections import Counter
from math import comb

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from scorebook.llm.quality import apply_cutoffs, calibrate
from scorebook.llm.queries import quality_verdicts
from scorebook.llm.text_statistics import text_statistics
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_rows_equal

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(text):
    num_words, *_, num_repeated = plain_counts(text)
    return num_words < 50 or 100 * num_repeated > 50 * num_words


def make_labelled_documents(spark, first_id, stratum_sizes):
    """Generate documents: good "code" has as many symbols as bad "prose"; "mixed" classes overlap."""
    symbol_ranges = {
        "prose": [(20, 30), (0, 3)],
        "code": [(80, 99), (20, 30)],
        "mixed": [(9, 60), (0, 30)],
    }
    rng, rows = random.Random(first_id), []
    for stratum, size in stratum_sizes.items():
        for doc_id in range(first_id + len(rows), first_id + len(rows) + size):
            quality = int(rng.random() < 0.6)
            symbols = "#" * rng.randint(
                *symbol_ranges.get(stratum, symbol_ranges["prose"])[quality]
            )
            rows.append(
                (doc_id, f"{generate_text(doc_id, 60)} {symbols}", stratum, quality)
            )
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )


@given(
    st.lists(
        st.text("ab \n\t\x0b\x1c#é\u00a0\x00", max_size=40) | st.text(), min_size=1
    )
)
def test_counts_match_python_reference(texts):
    actual = text_statistics(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in actual] == list(
        map(plain_counts, texts)
    )


def test_binomial_bounds_are_exact():
    assert binomial_cdf(3, 40, 0.2) == pytest.approx(
        sum(comb(40, k) * 0.2**k * 0.8 ** (40 - k) for k in range(4))
    )
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert binomial_cdf(
        700, 10**6, clopper_pearson_upper_bound(700, 10**6, 0.01)
    ) == pytest.approx(0.01)
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(5, 5, 0.05)
        == 1
    )


def test_calibrates_cutoffs_per_stratum_within_risk_bound(large_spark):
    stratum_sizes = {"prose": 600, "code": 600, "mixed": 2400, None: 600, "rare": 60}
    train_df = make_labelled_documents(large_spark, 0, stratum_sizes)
    holdout_df = make_labelled_documents(large_spark, 10_000, stratum_sizes)
    calibration_df = calibrate(train_df, train_df)
    calibration_by_stratum = {row.stratum: row for row in calibration_df.collect()}
    assert calibration_by_stratum.keys() == {"prose", "code", "mixed", None}
    for row in calibration_by_stratum.values():
        corrected_bound = clopper_pearson_upper_bound(
            row.good_rejected, row.good_tested, 0.05 / 15
        )
        assert (
            row.risk_bound == pytest.approx(corrected_bound) and corrected_bound <= 0.05
        )

    grouped = apply_cutoffs(holdout_df, calibration_df).groupBy("lang", "quality")
    pass_rates = {
        row[:2]: row[2]
        for row in grouped.agg(F.avg(F.col("kept").cast("int"))).collect()
    }
    assert all(pass_rates[stratum, 1] >= 0.95 for stratum in stratum_sizes)
    assert (
        max(pass_rates["prose", 0], pass_rates["code", 0], pass_rates[None, 0]) < 0.02
    )
    assert pass_rates["mixed", 0] < 0.6 and pass_rates["rare", 0] == 1


def test_handles_edge_case_rows_labels_and_empty_tables(spark):
    docs_df = documents(
        spark,
        make_edge_case_rows(),
        "lang",
        "scores",
        "kept",
        "stratum",
        "_calibration",
    )
    label_rows = [(9008, 1), (9008, 0), (None, 1), (9009, None), (9001, 0)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    result_df = apply_cutoffs(docs_df, calibrate(docs_df, labels_df))
    expected = [
        (doc_id, *plain_counts(text), not fails_base_rules(text), "scores")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "kept", "scores"), expected
    )
    assert (
        apply_cutoffs(
            docs_df.limit(0), calibrate(docs_df.limit(0), labels_df.limit(0))
        ).collect()
        == []
    )


def test_score_equal_to_cutoff_passes(spark):
    texts = [" ".join(f"{i:03d}{suffix}" for i in range(60)) for suffix in ("#", "##")]
    schema = "stratum string, cutoffs map<string, double>"
    calibration_df = spark.createDataFrame([("lang", {"symbols": 0.25})], schema)
    result_df = apply_cutoffs(
        documents(spark, enumerate(texts), "lang"), calibration_df
    )
    assert_rows_equal(
        result_df.select("doc_id", "broken_rules"), [(0, []), (1, ["symbols"])]
    )


def test_quality_verdicts_on_sample_data(spark, larger_dir):
    rows = spark.read.parquet(f"{larger_dir}/documents.parquet").collect()
    actual = quality_verdicts(spark, larger_dir).collect()
    expected = [
        (row.doc_id, *plain_counts(row.text), fails_base_rules(row.text))
        for row in rows
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert not any(row.kept and row.base_failed for row in actual)
