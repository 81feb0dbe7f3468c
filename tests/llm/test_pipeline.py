"""Test that each stage's changes reach the packed output. The insult and email are synthetic."""

from collections import defaultdict

import numpy as np

from corpus_pipeline import STAGES, run
from scorebook.workspace import materialize
from tests.llm.corpus import replace_random_words, make_edge_case_rows, generate_text
from tests.llm.test_tokens import BYTES, loaded

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
EMAIL_ADDRESS = "nobody@mail.example.org"


def write_source(spark, folder, rows):
    document_rows = [
        (doc_id, text, None, "web", len(text or ""), "x") for doc_id, text in rows
    ]
    tables = {
        "documents": (document_rows, SCHEMA),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, generate_text(77, 30))], "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        spark.createDataFrame(table_rows, schema).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_or_modifies_only_targeted_documents(spark, tmp_path):
    input_texts = {
        1: generate_text(1, 300),
        2: "what a stupid m0r0n",
        3: replace_random_words(generate_text(1, 300), 3, 2),
        4: f"{generate_text(4, 100)} {generate_text(77, 30)}",
        5: f"{generate_text(5, 100)} {EMAIL_ADDRESS}",
    }
    source = write_source(
        spark, tmp_path, [*input_texts.items(), *make_edge_case_rows()]
    )
    docs_df = original_df = spark.read.parquet(f"{source}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        STAGES[:-1], [{2}, {3, 9005}, {4}, set()], strict=True
    ):
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, source))
        assert docs_df.dtypes == original_df.dtypes
        assert {row[0] for row in previous_df.collect()} - {
            row[0] for row in docs_df.collect()
        } == dropped_ids
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    token_ids_by_doc = defaultdict(list)
    for piece in STAGES[-1][1](spark, docs_df, source).orderBy("start").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {
        doc_id: loaded(BYTES)[0].decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (texts[1], texts[9001], texts[9008]) == (
        input_texts[1],
        "",
        generate_text(9008, 80),
    )
    assert (
        texts[5].startswith(generate_text(5, 100))
        and "@" in texts[5]
        and EMAIL_ADDRESS not in texts[5]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, write_source(spark, tmp_path, [])).collect() == []
