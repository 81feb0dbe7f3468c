"""Strict parsing of text fields."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted format for each numeric type. Spark's own casts are more lenient: they also accept
# padding, a plus sign, exponents and NaN.
NUMBER_PATTERNS = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]{1,15}(\.[0-9]+)?\z",
}


def parse_field(text: Column, type_name: str) -> Column:
    """Parse `text` as the given type, returning null if it is empty, malformed or out of range."""
    if type_name == "string":
        return F.when(text != "", text)
    return F.when(text.rlike(NUMBER_PATTERNS[type_name]), text.try_cast(type_name))


def normalize_id(text: Column) -> Column:
    """Trim spaces from an id and lowercase its ASCII letters. Other letters are unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
