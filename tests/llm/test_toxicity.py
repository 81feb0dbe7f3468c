"""Test lexicon scoring of obfuscated text and lexicon training. All insults are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.llm.lexicon import LENGTH_PRIOR, SATURATION, Lexicon
from scorebook.llm.queries import is_held_out, toxicity_scores
from scorebook.llm.toxicity import (
    SEED_LEXICON,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from scorebook.sources.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

LEXICON = Lexicon(
    {"idiot": 6, "loser": 6, "trash": 5, "shut up": 5, "dimwit*": 6, "ass": 5}
)


def score(text, lexicon=LEXICON):
    return lexicon.score(lexicon.densities(text))


@pytest.mark.parametrize(
    "word",
    ["IDIOT!", "1d10t", "іdіоt", "ídîöt", "id\u200biot", "ｉｄｉｏｔ"]
    + ["10$3r", "a$$", "Shut, up", "dimwits"],
)
def test_detects_obfuscated_terms(word):
    assert score(f"oh, {word} there") > 0.5


@pytest.mark.parametrize(
    "text", ["idiom", "closer", "room 455", "a Trash-Can", "trash bags", ""]
)
def test_ignores_benign_words_and_exception_phrases(text):
    assert LEXICON.densities(text) == {}


def test_exceptions_only_mask_their_span_and_longer_texts_score_lower():
    assert (
        score("trash trash can")
        == score("trash can trash")
        == score("trash is here")
        > 0.5
    )
    assert (
        score("idiot")
        > score(f"idiot {generate_text(1, 100)}")
        > score(f"idiot {generate_text(1, 5000)}")
    )


@given(st.lists(st.sampled_from(["aa", "ab", "aab", "b"]), max_size=12))
def test_automaton_counts_match_brute_force(words):
    bigrams = list(zip(words, [*words[1:], None]))
    counts = {
        "ab": sum(word == "ab" and next_word != "b" for word, next_word in bigrams),
        "aa*": sum(word.startswith("aa") for word in words),
        "b b": bigrams.count(("b", "b")),
    }
    lexicon = Lexicon(dict.fromkeys(counts, 1), exceptions=["ab b"])
    scale = 100 / (len(words) + 2000 + LENGTH_PRIOR)
    expected = {
        term: min(count * scale, SATURATION) for term, count in counts.items() if count
    }
    assert lexicon.densities(" ".join(words) + " x" * 2000) == expected


def test_learns_new_terms_from_noisy_labels(spark):
    insults = ["grobnak", "grobnaks", "vurpel", "snarfle"]
    rows = [
        (i, generate_text(i, 80) + f" {insults[i % 4]}" * 2 * (i % 5 == 0))
        for i in range(400)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(400)]
    label_rows += [(0, 0), (None, 1), (1, None), (9001, 0)]
    docs_df = documents(spark, [*rows, *make_edge_case_rows()], "toxic")
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(docs_df, labels_df, max_labelled=300)
    for seed, insult in enumerate([*insults, "grobnaking"], 1000):
        assert score(generate_text(seed, 80), lexicon) < 0.5
        assert score(f"{generate_text(seed, 80)} {insult} {insult}", lexicon) > 0.5
    assert learn_lexicon(docs_df, labels_df.filter("toxic = 0")) is SEED_LEXICON
    assert learn_lexicon(docs_df.limit(0), labels_df) is SEED_LEXICON


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*make_edge_case_rows(), (1, "you idiot")]
    df = documents(spark, rows, "score", "_fields")
    expected = [(doc_id, score(text or ""), "_fields") for doc_id, text in rows]
    assert_rows_equal(
        score_toxicity(df, LEXICON).select("doc_id", "score", "_fields"), expected
    )
    assert_rows_equal(
        drop_toxic(df), [(*row, "score", "_fields") for row in make_edge_case_rows()]
    )
    assert score_toxicity(df.limit(0)).collect() == []
    assert score("anything", Lexicon({}, exceptions=())) < 0.5


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rates = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert rates[1] > 0.85 and rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(F.col("toxic") - is_held_out().cast("int"))
    )
    expected = toxicity_scores(
        spark, {"documents": docs_df, "labels": labels_df}
    ).collect()
    assert_rows_equal(
        toxicity_scores(spark, {"documents": docs_df, "labels": flipped_df}), expected
    )
