"""Test that per-word encoding matches the reference tokenizer and IDs round-trip through ORC."""

import json
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorebook.llm import tokenizing
from scorebook.llm.queries import stored_tokens
from scorebook.llm.token_orc import OrcLayout, read_tokens, write_tokens
from scorebook.llm.tokenizing import WordEncoder, resolve_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, get_physical_plan

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000\u0301.,'!?1aSéΣ日",
    "'s",
    "ll",
    "<|endoftext|>",
]


@cache
def loaded(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), WordEncoder(tokenizer_json)


def encode_text(text, name=WORDS):
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=25).map("".join)
        | st.text()
    )
)
@example(["\n\n", "0", "\n\n<|endoftext|>"])
def test_word_splitting_preserves_token_ids(name, texts):
    encoder = loaded(name)[1]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.cuts_words
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [encode_text(text, name) for text in texts]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_character_level_encoding_preserves_token_ids(name):
    letters = list(filter(str.isalpha, map(chr, range(0x600))))
    text = " ".join(
        f"{first}{second} a{first}{first}"
        for first in letters
        for second in letters[::40]
    )
    assert loaded(name)[1].encode(pa.array([text]))[0].tolist() == encode_text(
        text, name
    )


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    for text in (generate_text(seed, 500) for seed in range(4)):
        assert loaded(BYTES)[1].encode(pa.array([text]))[0].tolist() == encode_text(
            text, BYTES
        )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(loaded(BYTES)[0].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordEncoder(json.dumps(config))
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(["So, it is."]))[0].tolist() == encode_text(
        " So, it is.", BYTES
    )


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    large_spark, tmp_path
):
    rows = [*make_edge_case_rows(), *((-i, generate_text(i, i)) for i in range(50))]
    df = documents(large_spark, rows, "ids", "origin", "shard")
    write_tokens(df, str(tmp_path), resolve_tokenizer_path(WORDS), end_id=2)
    actual = sorted(
        read_tokens(large_spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*encode_text(text), 2]) for doc_id, text in rows]
    assert_rows_equal([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(len(r.ids) for r in actual)
    ]
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1


def test_orc_files_have_stripes_rle_indexes_and_bloom_filters(spark, tmp_path):
    rows = [(2 * i, generate_text(i, 100)) for i in range(6000)]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    layout = OrcLayout(stripe_bytes=100_000)
    write_tokens(
        documents(session, rows),
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        2,
        layout,
    )

    orc = spark._jvm.org.apache.orc
    hadoop = spark._jvm.org.apache.hadoop
    (path,) = tmp_path.glob("tokens/*.orc")
    options = orc.OrcFile.readerOptions(hadoop.conf.Configuration())
    reader = orc.OrcFile.createReader(hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    session.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    tokens_df = read_tokens(session, str(tmp_path))
    assert (
        tokens_df.select(F.spark_partition_id()).distinct().count()
        == len(reader.getStripes())
        > 3
    )
    filtered_df = tokens_df.filter("doc_id = 5000")
    assert "EqualTo(doc_id,5000)" in get_physical_plan(filtered_df)
    assert filtered_df.first().ids == [*encode_text(generate_text(2500, 100)), 2]


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_tokens(documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORDS), 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            documents(spark, [(1, "a")]),
            str(tmp_path),
            resolve_tokenizer_path(WORDS),
            2,
        )


def test_job_matches_reference_tokenizer_on_sample_data(spark, sample_dir):
    expected, start = [], 0
    for row in (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array([*encode_text(row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(stored_tokens(spark, sample_dir), expected)
