"""Vectorized 64-bit hashing of words and sliding windows over batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from scorebook.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `values`."""
    lookup_table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts. `offsets` marks where each text starts in `hashes`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        """Tokenize and hash `texts`. A word is a maximal run of bytes not in `separators`."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_separator = bytes_isin(data, separators)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] != is_separator[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        lengths = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1 - starts
        return cls(
            _span_hashes(data, starts, lengths), np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets.

        A text with at least one word but fewer than `width` produces a single padded shingle.
        """
        counts = self.counts
        starts = lengths_to_offsets(counts + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = self.hashes
        window_counts = np.maximum(counts - width + 1, counts > 0)
        return window_hashes(padded, width)[
            concat_ranges(starts[:-1], window_counts)
        ], lengths_to_offsets(window_counts)


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks. Most words fit in the first chunk."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def load_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (8 * np.maximum(8 - remaining, 0)).astype(
            np.uint64
        )

    hashes = mix64(load_chunks(starts, lengths)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunk_hashes = mix64(
            load_chunks(
                starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
            )
            + mix64(byte_offsets)
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
    return hashes
