"""Weighted lexicon scoring using Aho-Corasick matching on deobfuscated text."""

import math
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick

# Cyrillic, Greek and variant Latin letters that look like an ASCII letter.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒЬ",
    "c": "Ссϲ",
    "d": "ԁđ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнΗһ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏł",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟοø",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}

# Digits and symbols used as letter substitutes within a word.
LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

# Allowlist of harmless phrases containing words that are insults in other contexts.
EXCEPTIONS = (
    "circus clown",
    "class clown",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Smoothing term added to the word count, so one hit in a short text does not give an extreme score.
LENGTH_PRIOR = 100

# Cap on each term's hits per 100 words, regardless of how often the text repeats it.
SATURATION = 1.0


class _CharFoldingTable(dict):
    """Lazily built translation table that folds code points to plain lowercase or a space."""

    _LATIN = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def __missing__(self, code: int) -> str:
        glyph = self._LATIN.get(chr(code), chr(code))
        self[code] = "".join(map(self._plain, unicodedata.normalize("NFKD", glyph)))
        return self[code]

    def _plain(self, char: str) -> str:
        if unicodedata.category(char) in ("Mn", "Mc", "Me", "Cf"):
            return ""
        if not char.isalnum() and ord(char) not in LEETSPEAK_TABLE:
            return " "
        return self._LATIN.get(char) or self._LATIN.get(char.lower()) or char.lower()


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def folded_words(text: str) -> list[str]:
    """Tokenize `text`, normalizing case, accents, invisible characters and look-alikes."""
    words = text.translate(_CHAR_FOLDING_TABLE).split()
    return [word if word.isalpha() else _decode_leetspeak(word) for word in words]


def _decode_leetspeak(word: str) -> str:
    """Convert leetspeak digits and symbols to letters, except numbers and decorative symbols."""
    if not any(map(str.isalpha, word)):
        return word
    word = word.strip("!").rstrip("@")
    return (word.rstrip("$") if word.endswith("$$$") else word).translate(
        LEETSPEAK_TABLE
    )


def _skeleton(words: Sequence[str]) -> str:
    # The digit 1 can mean either i or l, so treat the two letters as equivalent.
    return f" {' '.join(words)} ".replace("l", "i")


@dataclass(frozen=True)
class Lexicon:
    """Scores text as the logistic function of `bias` plus the weighted hits per 100 words.

    A term is a word or phrase, and a trailing `*` makes it a prefix match. Hits inside a phrase
    listed in `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTIONS

    def densities(self, text: str) -> dict[str, float]:
        """Return the smoothed, capped hits per 100 words for each term found in `text`."""
        words = folded_words(text)
        hits = []
        matches = self._automaton.iter(_skeleton(words)) if len(self._automaton) else ()
        # Scan right to left, longest match first, so an exception precedes the hits it contains.
        exception_start = math.inf
        for end, (length, is_exception, term) in sorted(matches, reverse=True):
            if is_exception:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                hits.append(term)
        scale = 100 / (len(words) + LENGTH_PRIOR)
        return {
            term: min(count * scale, SATURATION)
            for term, count in Counter(hits).items()
        }

    def score(self, densities: Mapping[str, float]) -> float:
        logit = self.bias + sum(
            self.weights[term] * value for term, value in densities.items()
        )
        return (1 + math.tanh(logit / 2)) / 2

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for is_exception, terms in enumerate((self.weights, self.exceptions)):
            for term in filter(folded_words, terms):
                pattern = _skeleton(folded_words(term))
                pattern = pattern.rstrip() if term.endswith("*") else pattern
                automaton.add_word(pattern, (len(pattern), is_exception, term))
        automaton.make_automaton()
        return automaton
