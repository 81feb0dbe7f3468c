"""Text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa

from scorebook.llm.arrays import (
    count_per_list,
    get_bytes_and_offsets,
    parent_indices,
    struct_array,
)
from scorebook.llm.fingerprints import (
    WHITE_SPACE,
    HashedWords,
    bytes_isin,
    mix64,
    window_hashes,
)

STATISTICS_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long"
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def text_statistics(texts: pa.Array) -> pa.Array:
    """Return a `STATISTICS_TYPE` struct for each text. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    a word trigram that occurs more than once in the text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    words = HashedWords.of(texts)
    line_counts = np.array(
        [_line_counts(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    return struct_array(
        n_words=words.counts,
        word_chars=count_per_list(
            ~bytes_isin(data, WHITE_SPACE + _CONTINUATION_BYTES), offsets
        ),
        n_symbols=count_per_list(bytes_isin(data, SYMBOLS), offsets),
        n_dup_lines=line_counts[:, 0] - line_counts[:, 1],
        n_repeat_words=_count_repeated_words(words),
        n_lines=line_counts[:, 0],
        n_capitals=count_per_list(bytes_isin(data, _CAPITALS), offsets),
    )


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(set(lines))


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    text_indices = parent_indices(words.offsets)
    ngram_hashes = window_hashes(words.hashes, REPEAT_WORDS)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WORDS - 1 :]
    )
    keys = ngram_hashes[starts] ^ mix64(text_indices[starts])
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate((duplicates, duplicates + 1))]]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return count_per_list(is_covered, words.offsets)
