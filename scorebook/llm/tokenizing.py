"""Tokenization with the `tokenizers` library, caching the token ids of each distinct word."""

import os
import re
from functools import lru_cache
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scorebook.errors import ConfigurationError
from scorebook.llm.arrays import binary_array, get_bytes_and_offsets, slice_by_bytes
from scorebook.llm.fingerprints import bytes_isin

# Bytes of text encoded per batch. Larger batches need fewer word lookups overall.
ENCODING_BYTES = 8 << 20

# Size limit of each worker's cache of words and their token ids.
MEMORY_BYTES = 64 << 20

_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())
_STOPS = b".,;:!?"
# Every Unicode whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

# Latin, Greek and Cyrillic letters, which normalizers never combine with adjacent letters.
_ALPHABETS = [chr(code) for code in range(0x500) if category(chr(code)) in ("Lu", "Ll")]

_PROBE_TEXT = (
    'Of the sea, it\'s  said:\n\n  "Été 1999 – ΟΔΟΣ..."\nNo!\nend.x, é ́ 日本 '
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"Name the folder of {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition to the executors. Its size does not depend on the data."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode(
    definition: Broadcast, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, with `end_id` after each text, and the per-text offsets."""
    ids, offsets = _get_encoder(definition.value).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class WordEncoder:
    """Splits texts at the tokenizer's own word boundaries and caches each word's token ids.

    An uncached word of plain letters goes directly to the tokenizer's model. A per-letter
    translation table replaces the normalizer and pre-tokenizer, which cost more than the model.

    This works for tokenizers that split before a word's leading space and between a letter and a
    punctuation mark. If it changes the encoding of a probe text, texts are encoded whole instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

        self._model = self._tokenizer.model
        letters = [
            letter for letter in _ALPHABETS if len(self._pre_tokens(letter)) == 1
        ]
        self._spelling = {
            ord(letter): self._pre_tokens(letter)[0] for letter in letters
        }
        self._spelling[ord(" ")] = "".join(self._pre_tokens(" a")).removesuffix("a")
        lowercase = "".join(filter(str.islower, letters))
        self._is_plain = re.compile(f" ?[{''.join(letters)}][{lowercase}]*").fullmatch

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Whitespace before an added token is encoded as if the text ended there.
        self._no_word_start = _WHITESPACE_LEAD_BYTES + b"".join(
            token.encode()[:1] for token in added_tokens
        )
        probe = _PROBE_TEXT.join(["", *added_tokens, ""])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self.cuts_words = True
        self.cuts_words = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_words and len(data):
            is_boundary[:-2] = bytes_isin(data[:-1], b" \n") & ~bytes_isin(
                data[1:], self._no_word_start
            )
            is_boundary[1:-1] |= bytes_isin(data[:-1], _LETTERS) & bytes_isin(
                data[1:], _STOPS
            )
            # Do not split at a text's last byte: the lookahead byte belongs to the next text.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return ids.flatten().to_numpy(), offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `words`, tokenizing any cache misses."""
        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]

        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = [
            self._tokenize(new_words[chunk]) for chunk in slice_by_bytes(new_words)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        def encode_word(word: str) -> list[int]:
            if self.cuts_words and self._is_plain(word):
                return [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        strings = words.cast(pa.string()).to_pylist()
        return pa.array(map(encode_word, strings), self._ids.type, size=len(strings))

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)
