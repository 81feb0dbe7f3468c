"""SimHash fingerprints of sliding word windows, and an index to find benchmark items in texts."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.errors import ConfigurationError
from scorebook.llm.arrays import lengths_to_offsets, concat_ranges, iter_key_runs
from scorebook.llm.fingerprints import HashedWords, mix64, window_hashes

MATCH_TYPE = "array<struct<item_id long, first_word long, similarity double>>"
_MATCH_FIELDS = pa.struct(
    {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Latin-1 symbols, general punctuation and spaces, and CJK and full-width punctuation.
_OTHER_SEPARATORS = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{30FB}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# Scripts written without spaces between words, plus the Japanese long vowel mark.
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\x{30FC}]"
)

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WINDOW_BATCH_SIZE = 1 << 12
_WINDOWS_PER_ITEM = 3
# Tolerance on similarity bounds, so that rounding errors never prune a matching window.
_EPSILON = 1e-9

# Text index, item index, and the word positions at which to test for the item, best first.
_Candidate = tuple[int, int, Iterable[int]]


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching text windows against benchmark items.

    A window matches an item if it contains at least `min_similarity` of the item's shingle weight.
    Every window within Hamming distance `radius` of an item's fingerprint is tested. Item lengths
    are rounded down to window sizes that grow by a factor of `size_step`, so that items of similar
    length share one pass over a text; at 1, every length has its own pass. Windows outside the
    radius are found by their shingles, so these two settings never affect whether a text matches
    an item. An item shorter than `shingle_words` words is one shingle and must match in full.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    size_step: float = 1.2

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.size_step) < 1 or self.radius < 0:
            raise ConfigurationError(
                f"{self} needs sizes and steps from 1, and a radius from 0"
            )

    def shingle_size(self, item_length: int) -> int:
        return min(self.shingle_words, item_length)

    def window_size(self, item_length: int) -> int:
        size = self.shingle_size(item_length)
        while (next_size := max(size + 1, int(size * self.size_step))) <= item_length:
            size = next_size
        return size


def hash_normalized_words(texts: pa.Array) -> HashedWords:
    """Hash the words of each text, ignoring case and punctuation.

    In scripts written without spaces, each character counts as a word.
    """
    spaced = pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
    spaced = pc.replace_substring_regex(spaced, _UNSPACED, r" \0 ")
    return HashedWords.of(pc.utf8_lower(spaced), _SEPARATORS)


def window_fingerprints(hashes: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """Return each window's SimHash (the bitwise majority of its word hashes), by window size."""
    counter_dtype = np.min_scalar_type(max(sizes))
    parts_by_size = {size: [np.empty(0, np.uint64)] for size in sizes}
    step = max(_WINDOW_BATCH_SIZE, *sizes)
    for start in range(0, len(hashes), step):
        chunk = mix64(hashes[start : start + step + max(sizes) - 1])
        bits = np.unpackbits(chunk.view(np.uint8)).astype(counter_dtype, copy=False)
        # Pack several counters into each 64-bit word. Carries cancel when subtracting prefix sums.
        lanes = bits.view(np.uint64).reshape(len(chunk), -1)
        prefix_sums = np.zeros((len(chunk) + 1, lanes.shape[1]), np.uint64)
        np.cumsum(lanes, axis=0, out=prefix_sums[1:])
        for size in sizes:
            end_sums = prefix_sums[size : size + step]
            bit_counts = (end_sums - prefix_sums[: len(end_sums)]).view(counter_dtype)
            parts_by_size[size].append(
                np.packbits(bit_counts > size // 2).view(np.uint64)
            )
    return {size: np.concatenate(parts) for size, parts in parts_by_size.items()}


class HammingIndex:
    """Multi-index hashing for Hamming radius search (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within `radius` bits differ by at most `radius // 4` bits in one of their four
    blocks, so each fingerprint is indexed under every value within that distance of each block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        masks = masks[np.bitwise_count(masks) <= radius // _BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays with rows: query index, fingerprint index, distance. Pairs may repeat."""
        for block, (is_occupied, offsets, entries) in zip(
            _blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.int64)
            counts = offsets[keys + 1] - offsets[keys]
            query_idx = np.repeat(hits, counts)
            fp_idx = entries[concat_ranges(offsets[keys], counts)]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[fp_idx]
            )
            in_radius = distances <= self._radius
            yield np.array(
                (query_idx[in_radius], fp_idx[in_radius], distances[in_radius])
            )


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


class ShingleIndex:
    """Exact-match index of shingle hashes. A prefilter on the leading bits rejects most queries."""

    def __init__(self, shingles: np.ndarray):
        self._order = np.argsort(shingles)
        self._sorted = shingles[self._order]
        prefix_bits = max(16, (16 * len(shingles)).bit_length())
        self._shift = 64 - prefix_bits
        self._is_used = np.zeros(1 << prefix_bits, bool)
        self._is_used[shingles >> self._shift] = True

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and shingle index of each matching pair."""
        hits = np.flatnonzero(
            self._is_used.take((queries >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self._sorted, queries[hits])
        counts = np.searchsorted(self._sorted, queries[hits], side="right") - starts
        return np.repeat(hits, counts), self._order[concat_ranges(starts, counts)]


class ItemIndex:
    """Index of a batch of benchmark items: `item_id`, `text`, sorted `shingles` and `weights`."""

    def __init__(self, items: pa.RecordBatch, settings: MatchSettings):
        self._matching = settings
        self._ids = items["item_id"].to_pylist()
        self._shingles = items["shingles"].flatten().to_numpy()
        self._weights = items["weights"].flatten().to_numpy()
        self._offsets = lengths_to_offsets(items["shingles"].value_lengths().to_numpy())
        words = hash_normalized_words(items["text"])
        self._lengths = words.counts

        entries_by_size = defaultdict(list)
        anchors_by_width = defaultdict(list)
        for item_idx, (start, length) in enumerate(
            zip(words.offsets, self._lengths.tolist())
        ):
            size = settings.window_size(length)
            fingerprints = window_fingerprints(
                words.hashes[start : start + length], [size]
            )[size]
            for shift in set(
                np.linspace(0, length - size, _WINDOWS_PER_ITEM, dtype=int).tolist()
            ):
                entries_by_size[size].append(
                    (fingerprints.view(np.int64)[shift], item_idx, shift)
                )
            for shingle in self._anchors_of(item_idx).tolist():
                anchors_by_width[settings.shingle_size(length)].append(
                    (shingle, item_idx)
                )
        self._rungs = {}
        for size, entries in entries_by_size.items():
            fingerprints, item_indices, shifts = np.array(entries, np.int64).T.copy()
            index = HammingIndex(fingerprints.view(np.uint64), settings.radius)
            self._rungs[size] = index, item_indices, shifts
        self._anchors = {}
        for width, entries in anchors_by_width.items():
            shingles, item_indices = np.array(entries, np.int64).T.copy()
            self._anchors[width] = ShingleIndex(shingles.view(np.uint64)), item_indices

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, return one matching window per item it contains, as `MATCH_TYPE`."""
        words = hash_normalized_words(texts)
        matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, starts in chain(
            self._near_windows(words), self._anchored_windows(words)
        ):
            if item_idx in matches[text_idx]:
                continue
            hashes = words.hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            for start in starts:
                similarity = self._similarity(
                    item_idx, hashes[start : start + self._lengths[item_idx]]
                )
                if similarity >= self._matching.min_similarity:
                    matches[text_idx][item_idx] = self._ids[item_idx], start, similarity
                    break
        return pa.array(
            [list(by_item.values()) for by_item in matches], pa.list_(_MATCH_FIELDS)
        )

    def _near_windows(self, words: HashedWords) -> Iterator[_Candidate]:
        """Yield the windows whose fingerprint is within the Hamming radius of an item's."""
        candidates = self._candidates(words)
        for run in iter_key_runs(candidates[:, 0] * len(self._ids) + candidates[:, 1]):
            text_idx, item_idx = candidates[run.start, :2].tolist()
            yield text_idx, item_idx, dict.fromkeys(candidates[run, 3].tolist())

    def _candidates(self, words: HashedWords) -> np.ndarray:
        """Return sorted rows of (text index, item index, Hamming distance, implied start word)."""
        parts = []
        for size, fingerprints in window_fingerprints(
            words.hashes, list(self._rungs)
        ).items():
            index, item_indices, shifts = self._rungs[size]
            for positions, entries, distances in index.search(fingerprints):
                text_indices = (
                    np.searchsorted(words.offsets, positions, side="right") - 1
                )
                starts = np.maximum(
                    positions - shifts[entries] - words.offsets[text_indices], 0
                )
                rows = np.stack(
                    (text_indices, item_indices[entries], distances, starts), axis=1
                )
                parts.append(rows[positions + size <= words.offsets[text_indices + 1]])
        return np.unique(np.concatenate(parts), axis=0)

    def _anchors_of(self, item_idx: int) -> np.ndarray:
        """Return enough of the item's rarest shingles that every match must contain one."""
        shingles, weights = self._weighted_shingles(item_idx)
        order = np.argsort(weights, kind="stable")
        cumulative_weights = np.cumsum(weights[order]) / weights.sum()
        return shingles[
            order[cumulative_weights >= self._matching.min_similarity - _EPSILON]
        ]

    def _anchored_windows(self, words: HashedWords) -> Iterator[_Candidate]:
        """Yield all matching windows, as each has an anchor. Scan each item-sized tile once."""
        for width, (index, item_indices) in self._anchors.items():
            positions, entries = index.search(window_hashes(words.hashes, width))
            text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
            tiles = (positions - words.offsets[text_indices]) // self._lengths[
                item_indices[entries]
            ]
            rows = np.stack((text_indices, item_indices[entries], tiles), axis=1)
            for text_idx, item_idx, tile in np.unique(rows, axis=0).tolist():
                hashes = words.hashes[
                    words.offsets[text_idx] : words.offsets[text_idx + 1]
                ]
                yield text_idx, item_idx, self._scan(item_idx, hashes, tile)

    def _scan(self, item_idx: int, hashes: np.ndarray, tile: int) -> Iterator[int]:
        """Yield the start positions of the matching windows around a tile, most similar first."""
        shingles, weights = self._weighted_shingles(item_idx)
        length = self._lengths[item_idx]
        offset = max(tile - 1, 0) * length
        width = self._matching.shingle_size(length)
        text_shingles = window_hashes(hashes[offset : (tile + 2) * length], width).view(
            np.int64
        )
        shingle_indices = np.searchsorted(shingles[:-1], text_shingles)
        hits = np.flatnonzero(shingles[shingle_indices] == text_shingles)
        hits = hits[np.argsort(shingle_indices[hits], kind="stable")]
        # Count only the first occurrence of each shingle within a window.
        first_windows = np.maximum(hits - (length - width), 0)
        repeats = np.flatnonzero(np.diff(shingle_indices[hits]) == 0) + 1
        first_windows[repeats] = np.maximum(
            first_windows[repeats], hits[repeats - 1] + 1
        )
        deltas = weights[shingle_indices[hits]] / weights.sum()
        size = len(text_shingles) + 1
        scores = np.cumsum(
            np.bincount(first_windows, deltas, size)
            - np.bincount(hits + 1, deltas, size)
        )
        starts = np.flatnonzero(scores >= self._matching.min_similarity - _EPSILON)
        yield from (
            offset + starts[np.argsort(-scores[starts], kind="stable")]
        ).tolist()

    def _weighted_shingles(self, item_idx: int) -> tuple[np.ndarray, np.ndarray]:
        item_slice = slice(self._offsets[item_idx], self._offsets[item_idx + 1])
        return self._shingles[item_slice], self._weights[item_slice]

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        shingles, weights = self._weighted_shingles(item_idx)
        width = self._matching.shingle_size(self._lengths[item_idx])
        window_shingles = window_hashes(window, width).view(np.int64)
        return float(weights[np.isin(shingles, window_shingles)].sum() / weights.sum())
