"""Minimizer anchors, used to partition the suffixes of a corpus across tasks for sorting.

A window is a substring of the minimum repeat length. Its anchor is the half-length substring with
the smallest hash (a minimizer). Identical windows have the same anchor, so all suffixes that share
a window can be compared within that anchor's bucket. Adjacent windows usually share an anchor, so
their suffixes are shuffled together as a single text segment.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from scorebook.llm.arrays import list_array, lengths_to_offsets
from scorebook.llm.fingerprints import mix64, window_hashes

# Sentinel for the left context at the start of a text. It never counts as a match, even to itself.
TEXT_START = -1

SKETCH_SCHEMA = "digest binary, n_bytes int, keys array<long>, contexts array<long>"

# Suffixes start at the first `windows` positions of `content`, and `left` is the preceding byte.
# `starts` lists the segment's offsets in its text. `resumes` marks a segment where a repeat that
# began earlier may have been matched only up to this point.
SEGMENT_SCHEMA = (
    "bucket long, crowded boolean, resumes boolean, left int, windows int, content binary, "
    "text_id long, starts array<int>"
)
_SEGMENT_FIELDS = pa.struct(
    {
        "bucket": pa.int64(),
        "crowded": pa.bool_(),
        "resumes": pa.bool_(),
        "left": pa.int32(),
        "windows": pa.int32(),
        "content": pa.binary(),
        "text_id": pa.int64(),
        "starts": pa.list_(pa.int32()),
    }
)

BYTE_HASHES = mix64(np.arange(256))

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Anchors:
    """A text's anchors. Anchor i has hash `keys[i]` and covers windows `firsts[i]:firsts[i + 1]`.

    `contexts[i]` hashes the bytes from just before its first window up to the anchor. If all
    occurrences of an anchor share this context, every repeat in its windows extends further left.
    """

    firsts: np.ndarray
    keys: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, text: bytes, window: int) -> Self:
        data = np.frombuffer(text, np.uint8)
        anchor_width = window // 2 + 1
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
            offset = max(start - 1, 0)
            chunk = data[offset : start + _WINDOW_BATCH_SIZE + window - 1]
            hashes = window_hashes(BYTE_HASHES.take(chunk), anchor_width)
            argmins = _sliding_argmin(hashes, window - anchor_width + 1)
            firsts = np.flatnonzero(
                np.concatenate(([start == 0], argmins[1:] != argmins[:-1]))
            )
            positions = argmins[firsts]
            contexts = (hashes[firsts - 1] >> 1).view(np.int64) ^ (positions - firsts)
            contexts[firsts == 0] = TEXT_START
            results.append(
                np.array((firsts + offset, hashes[positions].view(np.int64), contexts))
            )
        return cls(*np.concatenate(results, axis=1))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of every `width` consecutive hashes, by their upper 32 bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def sketch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Compute the anchors of each `text` and return a batch with `SKETCH_SCHEMA`."""
    texts = batch["text"].to_pylist()
    anchors = [Anchors.of(text, window) for text in texts]
    offsets = lengths_to_offsets(np.array([len(a.keys) for a in anchors]))
    return pa.record_batch(
        {
            "digest": batch["digest"],
            "n_bytes": pa.array(map(len, texts), pa.int32()),
            "keys": list_array(np.concatenate([a.keys for a in anchors]), offsets),
            "contexts": list_array(
                np.concatenate([a.contexts for a in anchors]), offsets
            ),
        }
    )


def cut_segments(batch: pa.RecordBatch, window: int, horizon: int) -> pa.RecordBatch:
    """Extract the segments of each `text` that need sorting, based on its `shared` anchors."""
    rows = [
        segment
        for text_id, text, shared in zip(
            batch["text_id"], batch["text"], batch["shared"]
        )
        for segment in _iter_segments(
            text_id.as_py(), text.as_py(), shared.values, window, horizon
        )
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, _SEGMENT_FIELDS))


def _iter_segments(
    text_id: int, text: bytes, shared_anchors: pa.StructArray, window: int, horizon: int
) -> Iterator[tuple]:
    anchors = Anchors.of(text, window)
    indices = np.arange(len(anchors.keys))
    salt_counts = np.zeros_like(indices)
    context_varies = np.zeros(len(indices), bool)
    shared_indices = shared_anchors.field("number").to_numpy()
    salt_counts[shared_indices] = shared_anchors.field("salts").to_numpy()
    context_varies[shared_indices] = shared_anchors.field("diverse").to_numpy(
        zero_copy_only=False
    )
    salted = salt_counts > 1

    # A window with a unique anchor can't be part of a repeat, so suffixes are truncated there.
    unique_indices = np.append(np.flatnonzero(salt_counts == 0), len(indices))
    run_ends = unique_indices[np.searchsorted(unique_indices, indices)]

    # When a repeat extends past the horizon, matching restarts at the smallest anchor within it,
    # which is the same for all occurrences. It also restarts after a salted anchor, since salting
    # may have split the occurrences across buckets.
    restarts = np.zeros(len(indices), bool)
    argmins = _sliding_argmin(anchors.keys.view(np.uint64), horizon)
    restarts[argmins[(run_ends - indices >= horizon)[: len(argmins)]]] = True
    restarts[1:] |= salted[:-1] & (salt_counts[1:] == 1)

    boundaries = np.append(anchors.firsts, len(text) - window + 1)
    end_indices = np.minimum(
        run_ends, indices + np.where(context_varies | restarts, horizon, 1)
    )
    salt = xxh32_intdigest(text_id.to_bytes(8)) % np.maximum(salt_counts, 1)
    columns = (
        anchors.keys ^ salt,
        salted,
        restarts | salted,
        np.diff(boundaries),
        anchors.firsts,
    )
    mask = context_varies | restarts | salted

    starts_by_segment = defaultdict(list)
    selected = (
        col[mask].tolist() for col in (*columns, boundaries[end_indices] + window - 1)
    )
    for bucket, is_salted, resumes, num_windows, start, end in zip(*selected):
        left = text[start - 1] if start else TEXT_START
        starts_by_segment[
            bucket, is_salted, resumes, left, num_windows, text[start:end]
        ].append(start)
    # Periodic text produces the same segment many times. Two rows are enough to detect the repeat.
    for segment, starts in starts_by_segment.items():
        yield *segment, text_id, starts[:1]
        if len(starts) > 1:
            yield *segment, text_id, starts[1:]
