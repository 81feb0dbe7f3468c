"""Keyed surrogate values that preserve the type, script and format of the PII they replace."""

import hmac
import random
import re
import string
import unicodedata
from dataclasses import dataclass, field
from functools import cache
from itertools import zip_longest

from scorebook.llm.entities import GIVEN_NAME_POOLS, iban_remainder

# Characters are replaced within their class: digits, or the vowels or consonants of a script.
CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)

# Slavic and Greek surname suffixes that indicate gender.
_GENDERED_ENDING = re.compile(
    "(?<=..)(?:[oe]va?|ová|sk[ai]|[оеё]ва?|ина?|ск(?:ая|ий)|[οό]ς|ο[υύ]|[ηήαά]ς?)$"
)

# A format can run out of unused values, so add a character after this many collisions.
ATTEMPTS_PER_LENGTH = 12


@dataclass(frozen=True)
class Surrogates:
    """Derives surrogates and identity hashes that cannot be traced to a value without `key`."""

    key: bytes = field(repr=False)

    def identity(self, kind: str, value: str) -> bytes:
        return hmac.digest(self.key, f"{kind}:{value}".encode(), "sha256")[:16]

    def first(self, kind: str, value: str) -> str:
        """Return the first candidate surrogate for a value, which is used unless it collides."""
        if kind == "given_name":
            # A keyed cyclic permutation: no name maps to itself, and no two names collide.
            cycle = sorted(
                GIVEN_NAME_POOLS[value], key=lambda name: self.identity(kind, name)
            )
            return cycle[cycle.index(value) - 1]
        return generate_surrogate(kind, value, self.identity(kind, value), 0)


def generate_surrogate(kind: str, model: str, identity: bytes, attempt: int) -> str:
    """Generate a value in the format of `model`, either the original or an earlier surrogate."""
    rng = random.Random(identity + attempt.to_bytes(4))
    if attempt and attempt % ATTEMPTS_PER_LENGTH == 0:
        model = model + model[-1] if kind in ("iban", "phone") else model[0] + model
    return _GENERATORS.get(kind, _randomize_characters)(model, rng)


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format a surrogate to match the case and separators of `mention`."""
    if kind in ("given_name", "surname") and mention.isupper():
        return surrogate.upper()
    if kind == "given_name":
        return surrogate.title()
    if kind in ("surname", "email"):
        pairs = zip_longest(surrogate, mention, fillvalue="")
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    if kind in ("ip", "secret"):
        return surrogate
    remaining = iter(surrogate)
    return "".join(
        [*(next(remaining) if char.isalnum() else char for char in mention), *remaining]
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


@cache
def _get_character_class(char: str) -> str:
    if not char.isalnum():
        return char
    base_char = unicodedata.normalize("NFD", char.casefold())[0]
    for char_class in CHARACTER_CLASSES:
        if base_char in char_class:
            return char_class.upper() if char.isupper() else char_class
    block_start = ord(char) & ~127
    category = unicodedata.category(char)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        other for other in block_chars if unicodedata.category(other) == category
    )


def _randomize_characters(model: str, chance: random.Random) -> str:
    return "".join(chance.choice(_get_character_class(char)) for char in model)


def _generate_email(model: str, chance: random.Random) -> str:
    prefix, _, tld = model.rpartition(".")
    return f"{_randomize_characters(prefix, chance)}.{tld}"


def _generate_surname(model: str, chance: random.Random) -> str:
    suffix_match = _GENDERED_ENDING.search(model)
    stem_length = suffix_match.start() if suffix_match else len(model)
    return _randomize_characters(model[:stem_length], chance) + model[stem_length:]


def _generate_phone(model: str, chance: random.Random) -> str:
    first_digit = "0" if model[0] == "0" else chance.choice("23456789")
    return first_digit + _randomize_characters(model[1:], chance)


def _generate_card(model: str, chance: random.Random) -> str:
    """Generate a card number that preserves the leading network digit and Luhn validity."""
    payload = model[0] + _randomize_characters(model[1:-1], chance)
    return f"{payload}{(luhn_remainder(model) - luhn_remainder(payload + '0')) % 10}"


def _generate_iban(model: str, chance: random.Random) -> str:
    country = model[:2]
    account = _randomize_characters(model[4:], chance)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _generate_ip(model: str, chance: random.Random) -> str:
    def generate_octet(n_digits: int) -> int:
        return chance.randrange(
            10 ** (n_digits - 1), 256 if n_digits == 3 else 10**n_digits
        )

    return ".".join(str(generate_octet(len(octet))) for octet in model.split("."))


def _generate_secret(model: str, chance: random.Random) -> str:
    for hex_digits in ("0123456789abcdef", "0123456789ABCDEF"):
        if not model.isdigit() and not model.strip(hex_digits):
            return "".join(chance.choices(hex_digits, k=len(model)))
    return _randomize_characters(model, chance)


_GENERATORS = {
    "card": _generate_card,
    "email": _generate_email,
    "iban": _generate_iban,
    "ip": _generate_ip,
    "phone": _generate_phone,
    "secret": _generate_secret,
    "surname": _generate_surname,
}
