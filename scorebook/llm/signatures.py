"""Shingle sets, MinHash signatures and task-local similarity comparisons."""

from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from scorebook.errors import ConfigurationError
from scorebook.llm.arrays import (
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    iter_key_runs,
)
from scorebook.llm.binomial import binomial_cdf
from scorebook.llm.fingerprints import HashedWords, mix64

SKETCH_COLUMNS = "set_digest binary, n_shingles long, signature array<int>"
SET_COLUMNS = "shingles binary, signature binary, parity binary"
CANDIDATE_PAIR_SCHEMA = "list_key long, a long, b long, more boolean"

_CANDIDATE_PAIR_FIELDS = pa.struct(
    {"list_key": pa.int64(), "a": pa.int64(), "b": pa.int64(), "more": pa.bool_()}
)


@dataclass(frozen=True)
class MinHash:
    """Match sets of `shingle_words`-word shingles with a Jaccard similarity of at least `percent`.

    Each signature has `coordinates` values. For two sets exactly at the threshold, the probability
    that fewer than `min_matches` values agree is at most `miss_probability`. It is far lower for
    more similar sets.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.coordinates) < 1 or not 0 < self.percent <= 100:
            raise ConfigurationError(
                f"{self} needs positive sizes and 1 to 100 percent"
            )
        if self.min_matches < 1:
            raise ConfigurationError(
                f"{self} needs more coordinates to miss so few links"
            )

    @cached_property
    def min_matches(self) -> int:
        return sum(
            binomial_cdf(matches, self.coordinates, self.percent / 100)
            <= self.miss_probability
            for matches in range(self.coordinates)
        )

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace `text` with `SKETCH_COLUMNS`. An empty shingle set has an empty signature."""
        shingle_sets = self._sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = self._signatures(shingle_sets).view(np.int32).ravel()
        return _replace_text(
            batch,
            set_digest=pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
            ),
            n_shingles=pa.array(sizes),
            signature=list_array(
                values, lengths_to_offsets((sizes > 0) * self.coordinates)
            ),
        )

    def describe(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace `text` with `SET_COLUMNS`. Each text must contain at least one word."""
        shingle_sets = self._sets(batch["text"])
        return _replace_text(
            batch,
            shingles=pa.array([shingles.tobytes() for shingles in shingle_sets]),
            signature=pa.array(
                [sig.tobytes() for sig in self._signatures(shingle_sets)]
            ),
            parity=pa.array([_parity_bitmap(shingles) for shingles in shingle_sets]),
        )

    def are_linked(self, left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        """Return whether the exact Jaccard similarity of each pair meets the threshold."""
        linked = []
        for left, right in zip(left_sets, right_sets):
            merged = np.sort(
                np.frombuffer(left.as_py() + right.as_py(), np.uint64), kind="stable"
            )
            overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
            linked.append(100 * overlap >= self.percent * (len(merged) - overlap))
        return pa.array(linked, pa.bool_())

    def propose(self, tiles: pa.RecordBatch, partners: int) -> pa.RecordBatch:
        """Return the top `partners` candidate pairs for each probe row within its tile.

        `more` is true when the row has additional candidates beyond that limit.
        """
        ids, labels, sizes, keys, is_probe, in_majority, prefixes = (
            tiles[name].to_numpy(zero_copy_only=False)
            for name in "set_id label n_shingles list_key probes in_majority prefix".split()
        )
        signatures = (
            get_bytes_and_offsets(tiles["signature"])[0]
            .view(np.int32)
            .reshape(len(tiles), -1)
        )
        bitmaps = [
            np.frombuffer(bitmap, np.uint64) for bitmap in tiles["parity"].to_pylist()
        ]
        pairs = []
        for tile in iter_key_runs(tiles["tile"].to_numpy()):
            rows = np.arange(tile.start, tile.stop)
            targets = rows[~is_probe[tile]]
            by_coordinate = signatures[targets].T.copy()
            bounds = _DifferenceBounds([bitmaps[row] for row in targets])
            for row in rows[is_probe[tile]].tolist():
                # Compare each pair once: in its first shared posting list, and from one side only.
                prior_coords = (
                    prefixes[row][: np.argmax(prefixes[row] == keys[row])]
                    % self.coordinates
                )
                seen = (
                    by_coordinate[prior_coords] == signatures[row, prior_coords, None]
                ).any(axis=0)
                owns_pair = in_majority[targets] | (ids[targets] < ids[row])
                candidates = np.flatnonzero(
                    owns_pair & ~seen & (labels[targets] != labels[row])
                )
                match_counts = (signatures[targets[candidates]] == signatures[row]).sum(
                    axis=1
                )
                candidates = candidates[match_counts >= self.min_matches]
                if len(candidates):
                    max_diff = self._allowed_difference(
                        sizes[targets[candidates]] + sizes[row]
                    )
                    size_diff = abs(sizes[targets[candidates]] - sizes[row])
                    excess = (
                        np.maximum(size_diff, bounds.against(bitmaps[row], candidates))
                        - max_diff
                    )
                    ranked = candidates[
                        np.argsort(excess, kind="stable")[: np.sum(excess <= 0)]
                    ]
                    for target_id in ids[targets[ranked[:partners]]].tolist():
                        pairs.append(
                            (keys[row], ids[row], target_id, len(ranked) > partners)
                        )
        return pa.RecordBatch.from_struct_array(pa.array(pairs, _CANDIDATE_PAIR_FIELDS))

    def _allowed_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference size that meets the similarity threshold."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = HashedWords.of(pc.ascii_lower(texts)).shingles(
            self.shingle_words
        )
        hashes, spans = mix64(hashes), list(pairwise(offsets.tolist()))
        for start, end in spans:
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return [hashes[start:end][is_new[start:end]] for start, end in spans]

    def _signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a signature per non-empty set. Each coordinate permutes by an odd multiplier."""
        starts = lengths_to_offsets(np.array([len(s) for s in shingle_sets if len(s)]))[
            :-1
        ]
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        multipliers = mix64(np.arange(self.coordinates)).astype(np.uint32) | 1
        return np.stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers], 1
        )


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which a bit is set if an odd number of shingles hash to it.

    Uses two to four bits per shingle, with a minimum of 512 bits.
    """
    n_bits = max(512, 2 << (len(shingles) - 1).bit_length())
    counts = np.bincount(
        (shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits
    )
    return np.packbits((counts & 1).astype(bool)).tobytes()


class _DifferenceBounds:
    """Guaranteed lower bounds on the symmetric difference size of two sets (Sandes et al., 2020).

    Each differing parity bit implies at least one shingle that is in only one of the sets. This
    still holds when a longer bitmap is XOR-folded to the width of a shorter one.
    """

    def __init__(self, bitmaps: list[np.ndarray]):
        self._parities = bitmaps
        self._widths = np.array([len(bitmap) for bitmap in bitmaps])
        self._at_width = cache(self._fold_all)

    def against(self, bitmap: np.ndarray, indices: np.ndarray) -> np.ndarray:
        width = min(len(bitmap), int(self._widths[indices].min()))
        rows, folded = self._at_width(width)
        differing_bits = folded[rows[indices]] ^ _fold_bitmap(bitmap, width)
        return np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int64)

    def _fold_all(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        folded = [
            _fold_bitmap(bitmap, width)
            for bitmap in self._parities
            if len(bitmap) >= width
        ]
        return np.cumsum(self._widths >= width) - 1, np.array(folded)


def _fold_bitmap(bitmap: np.ndarray, width: int) -> np.ndarray:
    return (
        bitmap
        if len(bitmap) == width
        else np.bitwise_xor.reduce(bitmap.reshape(-1, width))
    )


def _replace_text(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    other_columns = {name: batch[name] for name in batch.schema.names if name != "text"}
    return pa.record_batch(other_columns | columns)
