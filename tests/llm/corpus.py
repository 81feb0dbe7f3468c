"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñ ß".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "Ünï\u00a0cödé 日本語 \U0001f600 nul\x00byte"),
        (9007, generate_text(9007, 120_000)),
        (9008, generate_text(9008, 80)),
        (9008, generate_text(9008, 80)),
        (9009, generate_text(9009, 70)),
        (9009, generate_text(9010, 70)),
        (None, generate_text(9011, 60)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, filling each extra column with its own name."""
    schema = "doc_id long, text string" + "".join(
        f", `{name}` string" for name in extra_columns
    )
    return spark.createDataFrame(
        [(*row, *extra_columns) for row in rows], schema
    ).coalesce(3)
