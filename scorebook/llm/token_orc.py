"""Read and write token ids as ORC files sorted by document id.

ORC stores a stripe's token ids as one run-length encoded integer stream, and each stripe can be
read by a separate task. Because the documents are sorted, the min/max values in the stripe
statistics and row indexes prune most data in a document id lookup. Bloom filters also skip row
groups whose range covers an id they do not contain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.arrays import list_array, slice_by_bytes
from scorebook.llm.frames import map_partitions, sanitized_text
from scorebook.llm.tokenizing import ENCODING_BYTES, encode, broadcast_tokenizer

_TOKEN_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, documents long, tokens long, tokens_before long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings: stripe size, row index stride and Bloom filter false positive rate."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            # Format version 0.12 uses the more compact RLE v2 encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_index_entry),
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to `path`.

    `path` must be new. One file per `doc_id` range is written under `tokens`, followed by a shard
    manifest under `shards`. Reads require the manifest, so an interrupted write is never visible.

    A null or empty text encodes to just `end_id`. Null ids sort first, and ties are broken by a
    hash of the text. Duplicate rows are preserved and other columns are ignored. Empty input
    produces a directory that reads as empty.
    """
    spark = documents.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text")]
    # Salt with the source partition id so that heavily duplicated rows do not cause skew.
    sorted_df = (
        documents.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    encode_shard = partial(
        _encode_shard, broadcast_tokenizer(spark, tokenizer_path), end_id
    )
    tokens_df = map_partitions(sorted_df, encode_shard, _TOKEN_SCHEMA)
    tokens_df.write.options(**layout.options()).orc(f"{path}/tokens")

    # The unpartitioned window is safe because it has only one row per file.
    tokens_before = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards_df = (
        _read_token_shards(spark, path)
        .groupBy("shard")
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    )
    shards_df.withColumn("tokens_before", tokens_before).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    shards_df = spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
    global_offset = F.col("tokens_before") + F.col("shard_start")
    # Broadcast the shard manifest, which has only one row per file.
    joined_df = _read_token_shards(spark, path).join(F.broadcast(shards_df), "shard")
    return joined_df.select("doc_id", global_offset.alias("start"), "n_tokens", "ids")


def _read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], ENCODING_BYTES):
            ids, offsets = encode(definition, batch["text"][row_slice], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": np.full(len(offsets) - 1, shard_id, np.int32),
                    "shard_start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(ids, offsets),
                }
            )
            token_offset += len(ids)
