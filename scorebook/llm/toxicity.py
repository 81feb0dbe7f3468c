"""Score toxicity with a weighted lexicon (`lexicon.py`), and learn that lexicon from labels."""

from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.frames import (
    map_texts,
    store_intermediate,
    make_text_udf,
    sanitized_text,
    with_struct_fields,
)
from scorebook.llm.lexicon import Lexicon, folded_words

THRESHOLD = 0.5

# Common English insults, used as the default until a lexicon is learned from labels.
INSULTS = (
    "asshole bastard bitch cretin dumbass fuck* halfwit idiot idiots imbecile jerk moron morons "
    "scum scumbag shithead slut stupid whore"
).split()
SEED_LEXICON = Lexicon(dict.fromkeys(INSULTS, 5.0))

# Word prefixes of these lengths are also candidate terms, to catch unseen inflections.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A candidate term must be at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 8

_SCORE_FIELDS = pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})
_HIT_FIELDS = pa.struct({"term": pa.int32(), "density": pa.float32()})


def score_toxicity(documents: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the matched `terms`.

    Each row is scored independently on its full text, so duplicate rows get the same score. A null
    or empty text has no hits and gets the lowest score a learned lexicon can give. Empty input
    gives empty output. Existing `score` and `terms` columns are overwritten; others are preserved.
    """
    return with_struct_fields(documents, _toxicity_column(documents, lexicon))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, unchanged."""
    return documents.filter(_toxicity_column(documents, lexicon)["score"] < threshold)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_labelled: int = 50_000,
    max_terms: int = 2000,
) -> Lexicon:
    """Extend and reweight `seed_lexicon` using document `labels` (doc_id, toxic 0 or 1).

    Spark counts terms in a hash-based sample of at most `max_labelled` labelled documents and
    selects the `max_terms` most predictive of toxicity. Their weights are then fitted jointly, so
    a word that merely co-occurs with insults gets a low weight.

    Null ids and labels are ignored, an id with conflicting labels is toxic, and duplicate rows
    count once. Returns `seed_lexicon` unless the sample has both toxic and clean documents.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled = store_intermediate(
        documents.select("doc_id", sanitized_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text")),
        toxic=F.count_if("toxic"),
    )
    n_toxic = labelled.measured["toxic"]
    if n_toxic in (0, labelled.row_count):
        return seed_lexicon

    terms = _select_discriminative_terms(
        labelled.rows, n_toxic, labelled.row_count - n_toxic, max_terms
    )
    candidates = replace(
        seed_lexicon, weights=dict.fromkeys(terms, 0.0) | dict(seed_lexicon.weights)
    )
    hit_type = "array<struct<term int, density float>>"
    hits_udf = make_text_udf(
        documents.sparkSession, partial(_extract_hit_features, candidates), hit_type
    )
    sample = labelled.rows.select(
        "doc_id", "toxic", hits_udf("text").alias("hits")
    ).toArrow()
    return _fit_lexicon(candidates, sample.sort_by("doc_id"))


def _select_discriminative_terms(
    labelled_df: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    counts_df = map_texts(
        labelled_df, _count_terms, "term string, toxic long, clean long", 2 << 20
    )
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    ranked_df = (
        counts_df.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") > 1) & (lift >= MIN_LIFT))
        .orderBy(F.desc(F.col("toxic") * F.log(lift)), "term")
    )
    return [row.term for row in ranked_df.take(max_terms)]


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic and clean texts in a batch that contain each word and stem."""
    toxic_counts, clean_counts = Counter(), Counter()
    for text, is_toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
        words = set(filter(str.isalpha, folded_words(text)))
        stems = {
            word[:size] for size in STEM_LENGTHS for word in words if len(word) >= size
        }
        (toxic_counts if is_toxic else clean_counts).update(
            [*words, *(stem + "*" for stem in stems)]
        )
    terms = list(toxic_counts.keys() | clean_counts.keys())
    return pa.record_batch(
        {
            "term": pa.array(terms, pa.string()),
            "toxic": pa.array(
                [toxic_counts.get(term, 0) for term in terms], pa.int64()
            ),
            "clean": pa.array(
                [clean_counts.get(term, 0) for term in terms], pa.int64()
            ),
        }
    )


def _extract_hit_features(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    term_indices = {term: index for index, term in enumerate(lexicon.weights)}
    densities = map(lexicon.densities, texts.to_pylist())
    rows = [
        [(term_indices[term], value) for term, value in hits.items()]
        for hits in densities
    ]
    return pa.array(rows, pa.list_(_HIT_FIELDS))


def _fit_lexicon(
    lexicon: Lexicon, sample: pa.Table, l2: float = 0.02, l1: float = 0.1
) -> Lexicon:
    """Fit an elastic-net logistic regression with non-negative weights by coordinate descent."""
    hits = sample["hits"].combine_chunks()
    target = sample["toxic"].to_numpy().astype(float)
    terms, densities = (field.to_numpy() for field in hits.flatten().flatten())
    order = np.argsort(terms, kind="stable")
    boundaries = np.searchsorted(terms[order], np.arange(1, len(lexicon.weights)))
    rows_by_term = np.split(hits.value_parent_indices().to_numpy()[order], boundaries)
    densities_by_term = np.split(densities[order].astype(float), boundaries)

    prior = np.array(list(lexicon.weights.values()))
    weights, bias = np.zeros(len(prior)), lexicon.bias
    logits = np.full(len(target), bias)
    # Clip steps to a decaying limit so that the descent always terminates.
    step_limit, largest_step = 1.0, 1.0
    while largest_step > 0.005:
        probs = (1 + np.tanh(logits / 2)) / 2
        step = np.clip(
            (target - probs).sum() / (probs @ (1 - probs) + 1), -step_limit, step_limit
        )
        bias = bias + step
        logits = logits + step
        largest_step = abs(step)
        for term, (weight, rows, density) in enumerate(
            zip(weights, rows_by_term, densities_by_term)
        ):
            probs = (1 + np.tanh(logits[rows] / 2)) / 2
            gradient = (
                (target[rows] - probs) @ density - l2 * (weight - prior[term]) - l1
            )
            step = gradient / (density**2 @ (probs * (1 - probs)) + l2)
            step = max(min(step, step_limit), -step_limit, -weight)
            weights[term] += step
            logits[rows] += step * density
            largest_step = max(largest_step, abs(step))
        step_limit *= 0.95
    nonzero_weights = {
        term: weight
        for term, weight in zip(lexicon.weights, weights.tolist())
        if weight > 0
    }
    return replace(lexicon, weights=nonzero_weights, bias=float(bias))


def _toxicity_column(documents: DataFrame, lexicon: Lexicon) -> Column:
    result_type = "score double, terms array<string>"
    score_udf = make_text_udf(
        documents.sparkSession, partial(_score_texts, lexicon), result_type
    )
    return score_udf(sanitized_text())


def _score_texts(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    densities = map(lexicon.densities, texts.to_pylist())
    return pa.array(
        [(lexicon.score(hits), sorted(hits)) for hits in densities], _SCORE_FIELDS
    )
