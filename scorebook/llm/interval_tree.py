"""Enhanced suffix array and longest common prefix (LCP) interval tree for buckets of segments.

Based on Abouelhoda, Kurtz and Ohlebusch (2004). An LCP interval of the suffix array contains all
occurrences of a right-maximal repeat, a string that cannot be extended to the right. The repeat is
maximal if it is also left-diverse, meaning its occurrences are not all preceded by the same byte.

Only intervals with an LCP of at least one window matter, so the array is partitioned into blocks of
suffixes that start with the same window. Each block is sorted and scanned independently.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from scorebook.llm.anchors import BYTE_HASHES, TEXT_START
from scorebook.llm.arrays import (
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from scorebook.llm.fingerprints import mix64, window_hashes

# One row per block. `text_ids` and `starts` are its slice of the suffix array, and `lengths` is the
# longest repeat length among `groups` at each suffix. A group spans `count` suffixes starting at
# index `first`. A row without groups represents one `window` of an oversized (`crowded`) bucket,
# and includes the window's occurrence if it is the only one in that bucket.
BLOCK_SCHEMA = (
    "window binary, text_ids array<long>, starts array<int>, lengths array<int>, "
    "groups array<struct<group_id binary, length int, first int, count int, continued boolean>>"
)
_GROUP_FIELDS = pa.struct(
    {
        "group_id": pa.binary(),
        "length": pa.int32(),
        "first": pa.int32(),
        "count": pa.int32(),
        "continued": pa.bool_(),
    }
)


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    differing_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (differing_bits.bit_length() + 7) // 8


def lcp_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (length, first, last) for each LCP interval in post-order (children first).

    `lcp[i]` is the length of the longest common prefix of sorted suffixes i and i + 1.
    """
    stack = [(0, 0)]
    for position, length in enumerate([*lcp, 0]):
        first = position
        while length < stack[-1][0]:
            depth, first = stack.pop()
            yield depth, first, position
        if length > stack[-1][0]:
            stack.append((length, first))


def scan_buckets(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Scan complete buckets of segments for repeats and return their blocks in `BLOCK_SCHEMA`."""
    suffixes = _Suffixes(segments, window)
    order, block_offsets = suffixes.blocks()
    block_starts = block_offsets[:-1]
    block_sizes = np.diff(block_offsets)

    # A block whose suffixes all follow the same byte has no left-diverse interval, so skip sorting
    # it unless more than one of its suffixes has `resumes` set.
    preceding_bytes = suffixes.lefts[order]
    is_left_diverse = np.minimum.reduceat(
        preceding_bytes, block_starts
    ) != np.maximum.reduceat(preceding_bytes, block_starts)
    needs_scan = is_left_diverse | (
        np.add.reduceat(suffixes.resumes[order], block_starts) > 1
    )
    suffix_ids, lengths, groups = [], [], []
    for start, size in zip(
        block_starts[needs_scan].tolist(), block_sizes[needs_scan].tolist()
    ):
        sorted_ids, max_lengths, block_groups = suffixes.scan(
            order[start : start + size]
        )
        suffix_ids += sorted_ids
        lengths += max_lengths
        groups.append(block_groups)
    block_rows = suffixes.rows(
        [None] * len(groups), block_sizes[needs_scan], suffix_ids, lengths, groups
    )

    in_oversized_bucket = suffixes.crowded[order[block_starts]]
    representatives = order[block_starts[in_oversized_bucket]]
    is_singleton = block_sizes[in_oversized_bucket] == 1
    digests = suffixes.window_digests(representatives)
    window_rows = suffixes.rows(
        digests,
        is_singleton,
        representatives[is_singleton],
        [window] * is_singleton.sum(),
        [None] * len(digests),
    )
    return pa.concat_batches([block_rows, window_rows])


def _digest(data: bytes) -> bytes:
    """Return the same 128-bit hash that `frames.digest` computes for a full text."""
    return sha256(data).digest()[:16]


class _Suffixes:
    """The suffixes of a batch of segments, indexed in batch order."""

    def __init__(self, segments: pa.RecordBatch, window: int):
        def get_column(name: str) -> np.ndarray:
            return segments[name].to_numpy(zero_copy_only=False)

        self._window = window
        self._counts = get_column("windows")
        self._buckets = get_column("bucket")
        self._data, self._offsets = get_bytes_and_offsets(segments["content"])
        self._content = self._data.tobytes()
        self._segment, self._shift = parent_indices(
            lengths_to_offsets(self._counts)
        ), concat_ranges(0, self._counts)
        self._begins = self._offsets[self._segment] + self._shift
        self._text_ids = get_column("text_id")
        self._starts = segments["starts"]
        self._weights = self._starts.value_lengths().to_numpy()[self._segment]

        is_first = self._shift == 0
        preceding_bytes = get_column("left")
        self.lefts = self._data[self._begins - 1].astype(np.int64)
        self.lefts[is_first] = np.where(
            preceding_bytes == TEXT_START,
            -1 - np.arange(len(preceding_bytes)),
            preceding_bytes,
        )
        self.resumes = (is_first & get_column("resumes")[self._segment]).astype(
            np.int64
        )
        self.crowded = get_column("crowded")[self._segment]

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return suffix indices grouped by bucket and first window, and the block offsets."""
        span_lengths = self._counts + self._window - 1
        prefix_bytes = self._data[concat_ranges(self._offsets[:-1], span_lengths)]
        hashes = window_hashes(BYTE_HASHES.take(prefix_bytes), self._window)
        hashes = hashes[
            concat_ranges(lengths_to_offsets(span_lengths)[:-1], self._counts)
        ]
        hashes ^= mix64(self._buckets)[self._segment]
        order = np.argsort(hashes)
        boundaries = np.flatnonzero(np.diff(hashes[order])) + 1
        return order, np.concatenate(([0], boundaries, [len(order)]))

    def scan(self, block: np.ndarray) -> tuple[list[int], list[int], list[tuple]]:
        """Return a block's sorted suffix indices, longest repeat length per suffix, and groups."""
        ends = self._offsets[self._segment[block] + 1]
        spans = zip(self._begins[block].tolist(), ends.tolist())
        suffixes = [self._content[start:end] for start, end in spans]
        order = sorted(range(len(block)), key=suffixes.__getitem__)
        suffixes, block = [suffixes[index] for index in order], block[order]

        preceding_bytes = self.lefts[block].tolist()
        cum_changes = [
            0,
            *accumulate(prev != curr for prev, curr in pairwise(preceding_bytes)),
        ]
        cum_resumes = [0, *accumulate(self.resumes[block].tolist())]
        cum_occurrences = [0, *accumulate(self._weights[block].tolist())]
        intervals = list(
            lcp_intervals([common_prefix_length(*pair) for pair in pairwise(suffixes)])
        )

        max_lengths = np.zeros(len(block), np.int32)
        groups = []
        for length, first, last in reversed(intervals):
            is_left_diverse = cum_changes[last] > cum_changes[first]
            if length >= self._window and (
                is_left_diverse or cum_resumes[last + 1] - cum_resumes[first] > 1
            ):
                max_lengths[first : last + 1] = length
                group_id = _digest(suffixes[first][:length])
                count = cum_occurrences[last + 1] - cum_occurrences[first]
                groups.append(
                    (
                        group_id,
                        length,
                        cum_occurrences[first],
                        count,
                        not is_left_diverse,
                    )
                )
        return block.tolist(), max_lengths.tolist(), groups

    def window_digests(self, suffix_ids: np.ndarray) -> list[bytes]:
        starts = self._begins[suffix_ids].tolist()
        return [
            _digest(self._content[start : start + self._window]) for start in starts
        ]

    def rows(
        self,
        digests: list,
        block_sizes: np.ndarray,
        suffix_ids: Sequence,
        lengths: list,
        groups: list,
    ) -> pa.RecordBatch:
        """Build one row per block, expanding each suffix to every occurrence of its segment."""
        suffix_ids = np.asarray(suffix_ids, np.int64)
        segments = self._segment[suffix_ids]
        occurrence_counts = self._weights[suffix_ids]
        offsets = lengths_to_offsets(occurrence_counts)[lengths_to_offsets(block_sizes)]
        starts = self._starts.take(segments).flatten().to_numpy()
        starts = starts + np.repeat(self._shift[suffix_ids], occurrence_counts).astype(
            np.int32
        )
        return pa.record_batch(
            {
                "window": pa.array(digests, pa.binary()),
                "text_ids": list_array(
                    np.repeat(self._text_ids[segments], occurrence_counts), offsets
                ),
                "starts": list_array(starts, offsets),
                "lengths": list_array(
                    np.repeat(np.array(lengths, np.int32), occurrence_counts), offsets
                ),
                "groups": pa.array(groups, pa.list_(_GROUP_FIELDS)),
            }
        )
