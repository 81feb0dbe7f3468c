"""Detection of personally identifiable information (PII) and secrets in text."""

import re
from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple

# Common given names by script and gender. Surrogates are always drawn from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice amanda anna barbara carmen catherine charlotte claire elena elizabeth emily emma "
        "hannah helen isabel jane jennifer jessica julia karen laura linda lisa lucia margaret "
        "maria marie mary monika nancy olivia patricia petra rachel sarah sophie susan ursula"
    ),
    ("latin", "male"): (
        "andrew antonio brian carlos charles daniel david edward francisco george hans henry "
        "jacques james javier john joseph juan kevin klaus louis matthew michael miguel nicolas "
        "pablo paul peter philippe pierre richard robert stefan steven thomas william wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил павел сергей",
    ("greek", "female"): "αικατερίνη βασιλική δήμητρα ειρήνη ελένη μαρία σοφία",
    ("greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
}
GIVEN_NAME_POOLS = {
    name: names.split() for names in GIVEN_NAMES.values() for name in names.split()
}

TITLES = frozenset(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sra".split()
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SECRET_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-")

# In each pattern, the last matched capture group holds the value.
_EMAIL = re.compile(r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})")
_PREFIXED_KEY = re.compile(rf"\b(?:{'|'.join(_KEY_PREFIXES)})([A-Za-z0-9-]{{16,}})")
_ASSIGNED_SECRET = re.compile(
    rf"(?ai)(?:{'|'.join(_SECRET_NAMES)})[\"']? ?(?:= ?|: ?(?=[\"']|[a-z]*+\d))[\"']?"
    r"([\w+/=!@#$%-]{5,}[a-z0-9])"
)
_NUMERIC_ID_PATTERNS = {
    "iban": re.compile(
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b"
    ),
    "ip": re.compile(rf"(?<![\w.])((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.[0-9])"),
    "card": re.compile(
        r"(?<![\w+])(?<![0-9][.,])"
        r"([0-9]{16}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5})\b"
    ),
    "ssn": re.compile(r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    "phone": re.compile(
        r"(?<![\w+])(?:(?:\+1[ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})"
        r"|\+(?:[17]|[0-9]{2,3}?)[ .-]?([0-9](?:[ .-]?[0-9]){6,11}))\b"
    ),
}
_SEVERAL_DIGITS = re.compile(r"[0-9](?:[ .-]?[0-9A-Z]){3}")

_CAPITAL = "[A-ZÀ-ÖØ-ÞЁА-ЯΆ-Ω]"
_SMALL = "[a-zß-öø-žа-яёά-ώ]"
_NAME = rf"{_CAPITAL}(?<!\w.)(?:'|{_SMALL}++)(?:-?{_CAPITAL}{_SMALL}++)*+(?<!')(?!\w)"
_NAME_WORD = re.compile(_NAME)
_CAPITALS_WORD = re.compile(rf"(?<!\w){_CAPITAL}'?\w++(?:-{_CAPITAL}\w++)*+")
_NEXT_NAME = re.compile(rf" (?:{_CAPITAL}\. )?({_NAME})")
_NAME_AFTER_TITLE = re.compile(rf"\.?{_NEXT_NAME.pattern}")
# A longer run of capitalised words is more likely a heading than a name.
_REST_OF_NAME = re.compile(rf"(?:{_NEXT_NAME.pattern}){{1,2}}+(?! {_NAME})")


class Mention(NamedTuple):
    """An entity at `text[start:end]`. `value` normalizes insignificant case and formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping mentions, sorted by start offset."""
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_identifiers(text), *_find_names(text)], key=lambda m: m.start
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 checksum, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_identifiers(text: str) -> Iterator[Mention]:
    for kind, pattern in _candidate_patterns(text):
        for match in pattern.finditer(text):
            value = match[match.lastindex]
            if kind in _NUMERIC_ID_PATTERNS and kind != "ip":
                value = "".join(filter(str.isalnum, value))
            if kind != "iban" or iban_remainder(value) == 1:
                value = value.lower() if kind == "email" else value
                yield Mention(*match.span(match.lastindex), kind, value)


def _candidate_patterns(text: str) -> Iterator[tuple[str, re.Pattern]]:
    if "@" in text:
        yield "email", _EMAIL
    if any(prefix in text for prefix in _KEY_PREFIXES):
        yield "secret", _PREFIXED_KEY
    if "=" in text or ":" in text:
        yield "secret", _ASSIGNED_SECRET
    if _SEVERAL_DIGITS.search(text):
        yield from _NUMERIC_ID_PATTERNS.items()


def _find_names(text: str) -> Iterator[Mention]:
    """Detect names after a title or known given name, and yield every occurrence of their parts.

    A name may extend up to two more words, excluding words that also appear in lowercase in the
    text. Once a name is found, its parts are also matched in uppercase. Standalone known given
    names in that text are matched too, as they could otherwise be confused with a surrogate.
    """
    capitalized_words = list(_NAME_WORD.finditer(text))
    names, candidate_parts = set(), set()
    for word in capitalized_words:
        value, end = word[0].lower(), word.end()
        if value in GIVEN_NAME_POOLS and (next_name := _NEXT_NAME.match(text, end)):
            names.update((word[0], next_name[1]))
        elif value in TITLES and (next_name := _NAME_AFTER_TITLE.match(text, end)):
            names.add(next_name[1])
        else:
            continue
        if rest := _REST_OF_NAME.match(text, next_name.end()):
            candidate_parts.update(_NAME_WORD.findall(rest[0]))
    if candidate_parts:
        vocabulary = {word.strip(punctuation) for word in text.split()}
        names.update(part for part in candidate_parts if part.lower() not in vocabulary)
    if not names:
        return
    names.update(
        word[0] for word in capitalized_words if word[0].lower() in GIVEN_NAME_POOLS
    )
    normalized_names = {
        spelling: name.lower()
        for name in sorted(names)
        for spelling in (name, name.upper())
    }
    uppercase_words = (
        word for word in _CAPITALS_WORD.finditer(text) if word[0].isupper()
    )
    for word in (*capitalized_words, *uppercase_words):
        if (value := normalized_names.get(word[0])) and value not in TITLES:
            yield Mention(
                *word.span(),
                "given_name" if value in GIVEN_NAME_POOLS else "surname",
                value,
            )
