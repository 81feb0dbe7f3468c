"""Test that sequence packing is lossless and orders documents along a valid Hilbert curve."""

import zlib
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from scorebook.llm.curve import hilbert_index
from scorebook.llm.packing import assemble_sequences, pack_along_curve
from scorebook.llm.queries import packed_pieces
from scorebook.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import BYTES, encode_text
from tests.support import assert_rows_equal


def sort_and_check_contiguous(pieces_df, sequence_length):
    """Return the sorted pieces, asserting that they fill sequences in curve order without gaps."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    assert all(
        prev.curve_key <= curr.curve_key for prev, curr in pairwise(sorted_pieces)
    )
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_index(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_edge_case_rows_and_many_duplicates_losslessly(large_spark):
    duplicate_rows = [(7, "the same " * 3000)] * 100
    rows = [
        *make_edge_case_rows(),
        *((i, generate_text(i, i)) for i in range(60)),
        *duplicate_rows,
    ]
    docs_df = documents(large_spark, rows, "range", "ids", "row_number")
    pieces_df = pack_along_curve(
        docs_df, resolve_tokenizer_path(BYTES), end_id=70_000, sequence_length=100
    )
    sorted_pieces = sort_and_check_contiguous(pieces_df, 100)
    reconstructed = []
    for piece in sorted_pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    encoded = [(doc_id, [*encode_text(text, BYTES), 70_000]) for doc_id, text in rows]
    assert_rows_equal(
        reconstructed,
        [(doc_id, len(token_ids), token_ids) for doc_id, token_ids in encoded],
    )
    assert (
        pieces_df.filter("doc_id = 7")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )

    sequences = assemble_sequences(pieces_df, 5, 100).orderBy("sequence_id").collect()
    token_bytes = b"".join(piece.ids for piece in sorted_pieces)
    assert {len(row.ids) for row in sequences} == {400}
    padding = b"\5\0\0\0" * (-len(token_bytes) % 400 // 4)
    assert b"".join(row.ids for row in sequences) == token_bytes + padding


def test_balances_tokens_across_partitions_when_long_documents_cluster(large_spark):
    rows = [
        (i, generate_text(0, 500) if i < 50 else generate_text(i, 3))
        for i in range(1000)
    ]
    pieces_df = pack_along_curve(
        documents(large_spark, rows), resolve_tokenizer_path(BYTES), end_id=0
    )
    by_partition = pieces_df.selectExpr(
        "spark_partition_id() AS task", "length"
    ).groupBy("task")
    token_counts = [
        num_tokens for _, num_tokens in by_partition.sum("length").collect()
    ]
    assert len(token_counts) == 5
    assert (
        max(token_counts)
        <= sum(token_counts) / 5 + len(encode_text(generate_text(0, 500), BYTES)) + 1
    )


def test_packs_documents_on_the_same_topic_together(spark):
    rows = [
        (i, replace_random_words(generate_text(i % 10, 400), i, 1)) for i in range(200)
    ]
    pieces_df = pack_along_curve(
        documents(spark, rows), resolve_tokenizer_path(BYTES), end_id=0
    )
    topics = [piece.doc_id % 10 for piece in sort_and_check_contiguous(pieces_df, 1024)]
    assert len(list(groupby(topics))) < 70


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_along_curve(
            documents(spark, []), resolve_tokenizer_path(BYTES), 0
        ).collect()
        == []
    )


def test_packed_pieces_on_sample_data(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    token_ids_by_doc = {
        row.doc_id: np.array([*encode_text(row.text, BYTES), 0], "<u4") for row in rows
    }
    pieces = sort_and_check_contiguous(packed_pieces(spark, sample_dir), 1024)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
