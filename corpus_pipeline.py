"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, never truncates a text, and returns an
empty result for empty input. The logic depends only on `doc_id` and `text`. Every stage but the
last preserves its input columns, including nulls and columns named like an operator's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.decontamination import drop_contaminated
from scorebook.llm.near_duplicates import drop_near_duplicates
from scorebook.llm.pii import replace_personal_data
from scorebook.llm.queries import (
    get_surrogate_key,
    read_training_labels,
    build_training_pieces,
)
from scorebook.llm.toxicity import drop_toxic, learn_lexicon
from scorebook.sources.tables import read_table
from scorebook.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the `labels` table.

    Null and empty texts have no matches, and a score equal to the threshold is rejected. Duplicate
    rows are kept or dropped together. Falls back to a list of common insults unless both classes
    have labelled documents.
    """
    return drop_toxic(docs, learn_lexicon(docs, read_training_labels(spark, sf_dir)))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle similarity).

    Null ids sort last, and ties on id are broken by text hash. Null and empty texts are never
    clustered and are kept. At most one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept, and null and empty items match nothing. Duplicate rows are kept
    or dropped together, regardless of their ids.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` if present.

    No rows are dropped, and identical texts get identical output. A null text keeps its `n_chars`.
    """
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_key(docs), spans_column=None
    )
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into pieces that pack into full sequences.

    A null or empty text yields only the end token, and a long text spans several sequences. Ties on
    the Hilbert curve key are broken by id, nulls first. Every copy of a duplicate row is packed.
    """
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
