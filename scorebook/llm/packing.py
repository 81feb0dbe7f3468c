"""Sequence packing that places similar documents next to each other.

Documents are concatenated in Hilbert key order (`curve.py`) and the token stream is split into
sequences, so only the last one needs padding. Balanced key ranges and their start offsets are
computed first from token counts alone, so the token ids are shuffled only once.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer

from scorebook.errors import ConfigurationError
from scorebook.llm.arrays import binary_array, get_bytes_and_offsets, slice_by_bytes
from scorebook.llm.curve import compute_curve_keys
from scorebook.llm.frames import (
    map_partitions,
    map_texts,
    store_intermediate,
    sanitized_text,
)
from scorebook.llm.tokenizing import ENCODING_BYTES, encode, broadcast_tokenizer
from scorebook.operators.ranking import with_running_total
from scorebook.workspace import StoredTable

_ENCODED_SCHEMA = (
    "curve_key long, doc_id long, text_hash long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, curve_key long"
)
_ORDER = ["curve_key", "doc_id", "text_hash", "row_number"]


def pack_along_curve(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1024,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and split them at sequence boundaries.

    Each output row is a piece of document `doc_id`: `length` of its `doc_tokens` tokens, beginning
    at `start`. The piece is placed at `offset` in sequence `sequence_id`, and `ids` holds its token
    ids as little-endian 32-bit integers.

    Null or empty text encodes to just `end_id`, and long text can span any number of sequences.
    Ties on `curve_key` are ordered by id, nulls first, and duplicate rows are each packed. Other
    columns are ignored. Empty input returns an empty result.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 31:
        raise ConfigurationError(
            "Packing needs a positive length and 1 to 31 dimensions"
        )
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = np.min_scalar_type(max_token_id)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    encode_batch = partial(
        _encode_with_curve_keys, definition, end_id, id_type, dimensions
    )
    tokenized = map_texts(texts, encode_batch, _ENCODED_SCHEMA, ENCODING_BYTES)
    tokenized = tokenized.withColumn("row_number", F.monotonically_increasing_id())
    encoded = store_intermediate(tokenized, tokens=F.zeroifnull(F.sum("doc_tokens")))

    ranges = _compute_key_ranges(encoded)
    key_type = encoded.rows.select(*_ORDER).schema
    ordered = (
        encoded.rows.withColumn(
            "range", _find_range_index([row.first for row in ranges], key_type)
        )
        .repartitionById(max(len(ranges), 1), "range")
        .sortWithinPartitions(*_ORDER)
    )
    split_range = partial(
        _split_range, [row.start for row in ranges], sequence_length, id_type
    )
    return map_partitions(ordered, split_range, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Return each sequence's padded `ids`, with the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", padded_ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def _encode_with_curve_keys(
    definition: Broadcast,
    end_id: int,
    id_type: np.dtype,
    dimensions: int,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    ids, offsets = encode(definition, batch["text"], end_id)
    return pa.record_batch(
        {
            "curve_key": compute_curve_keys(ids, offsets, dimensions),
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "doc_tokens": np.diff(offsets),
            "ids": binary_array(ids.astype(id_type), offsets),
        }
    )


def _compute_key_ranges(encoded: StoredTable) -> list[Row]:
    """Return the `first` sort key of each range and its `start` offset in the token stream.

    There is at most one range per shuffle partition. Long documents tend to cluster, so ranges are
    balanced by token count: any excess over the target is smaller than the range's first document.
    """
    num_partitions = int(
        encoded.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tokens_per_range = encoded.measured["tokens"] // num_partitions + 1
    doc_tokens = F.col("doc_tokens")
    boundaries = (
        with_running_total(
            encoded.rows.select(*_ORDER, doc_tokens), [], _ORDER, doc_tokens
        )
        .withColumn("start", F.col("running_total") - doc_tokens)
        .filter(F.pmod(-F.col("start"), F.lit(tokens_per_range)) < doc_tokens)
        .select(F.struct(*_ORDER).alias("first"), "start")
    )
    return sorted(boundaries.collect(), key=lambda row: row.start)


def _find_range_index(min_keys: list[Row], key_type: StructType) -> Column:
    """Binary search `min_keys` for the index of the last key at or before the row's sort key."""
    bounds = F.from_json(
        F.lit(json.dumps([key.asDict() for key in min_keys])), ArrayType(key_type)
    )
    steps = F.lit([1 << power for power in range(len(min_keys).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(bounds, index + step) <= F.struct(*_ORDER)
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _split_range(
    range_starts: list[int],
    size: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split a sorted range at document boundaries and sequence boundaries (every `size` tokens)."""
    tokens_processed = 0
    for documents in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["ids"])
    ):
        stream_offset = range_starts[documents["range"][0].as_py()] + tokens_processed
        data, byte_offsets = get_bytes_and_offsets(documents["ids"])
        ids = data.view(id_type)
        offsets = byte_offsets // id_type.itemsize
        boundaries = np.union1d(
            offsets, np.arange(-stream_offset % size, len(ids), size)
        )
        piece_starts = boundaries[:-1]
        doc_indices = np.searchsorted(offsets, piece_starts, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_indices),
                "start": piece_starts - offsets[doc_indices],
                "length": np.diff(boundaries),
                "ids": binary_array(ids.astype("<u4"), boundaries),
                "doc_tokens": documents["doc_tokens"].take(doc_indices),
                "sequence_id": (stream_offset + piece_starts) // size,
                "offset": (stream_offset + piece_starts) % size,
                "curve_key": documents["curve_key"].take(doc_indices),
            }
        )
        tokens_processed += len(ids)
