"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Implements "learn then test" (Angelopoulos et al., 2021). A third of the labelled documents are used
to fit a few candidate cutoff sets per stratum, from aggressive to conservative. The rest form the
holdout, which gives each set an exact binomial upper bound on the combined false rejection rate of
its rules. The bounds are Bonferroni-corrected across all strata and sets, so they hold
simultaneously and each stratum can use the best-performing set whose bound meets the target.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.errors import ConfigurationError
from scorebook.llm.binomial import clopper_pearson_upper_bound
from scorebook.llm.frames import (
    make_arrow_udf,
    store_intermediate,
    make_text_udf,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    with_lookup,
)
from scorebook.llm.text_statistics import STATISTICS_TYPE, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Cost of rejecting a good document relative to keeping a bad one. Each yields one cutoff set.
FALSE_REJECTION_PENALTIES = (1, 8, 64)

# Rule scores are rounded to this many decimals, which bounds the size of their histograms.
DECIMALS = 3


@dataclass(frozen=True)
class QualityGuarantee:
    """Limit every `stratum` to a false rejection rate of `max_false_rejection`, with `confidence`.

    The rate is measured over good documents that pass the base rules. The guarantee assumes that
    the distinct labelled texts are a random sample of their stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ConfigurationError(f"The rates of {self} must lie between 0 and 1")


def rule_scores() -> dict[str, Column]:
    """Return each rule's score expression, from 0 to 1. A score above the rule's cutoff fails."""

    def ratio(numerator: Column | str, denominator: Column | str) -> Column:
        return F.round(F.zeroifnull(F.try_divide(numerator, denominator)), DECIMALS)

    chars_with_spaces = F.col("word_chars") + F.col("n_words")
    return {
        "capitals": ratio("n_capitals", "word_chars"),
        "duplicate_lines": ratio("n_dup_lines", "n_lines"),
        "long_words": ratio("word_chars", chars_with_spaces),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "short_words": ratio("n_words", chars_with_spaces),
        "symbols": ratio("n_symbols", "word_chars"),
    }


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the `text_statistics` counts and a `base_failed` flag for short or repetitive text."""
    stats_udf = make_text_udf(documents.sparkSession, text_statistics, STATISTICS_TYPE)
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(documents, stats_udf(sanitized_text())).withColumn(
        "base_failed", failed
    )


def calibrate(
    documents: DataFrame,
    labels: DataFrame,
    guarantee: QualityGuarantee = QualityGuarantee(),
) -> DataFrame:
    """Return the certified rule `cutoffs`, their `risk_bound` and holdout counts per `stratum`.

    `labels` has columns `doc_id` and `quality` (1 means good). Null ids and labels are ignored,
    texts are deduplicated, and a text with conflicting labels counts as good. Null is treated as a
    regular stratum. Strata with too few labels to certify any cutoff set are omitted.
    """
    texts = documents.select("doc_id", "text", _stratum_key(guarantee).alias("stratum"))
    scored = with_quality_metrics(texts).filter(~F.col("base_failed"))
    examples = store_intermediate(
        scored.select(
            "doc_id",
            "stratum",
            F.xxhash64("text").alias("text_hash"),
            _rule_score_map(),
        )
        .join(labels.select("doc_id", "quality").dropna().distinct(), "doc_id")
        .groupBy("stratum", "text_hash")
        .agg((F.max("quality") == 1).alias("good"), F.first("scores").alias("scores"))
        .withColumn("proposes", F.pmod("text_hash", F.lit(3)) == 0)
    ).rows
    candidates = store_intermediate(_propose_cutoffs(examples.filter("proposes")))

    is_rejected = F.size("broken_rules") > 0
    is_good = F.col("good")
    alpha = (1 - guarantee.confidence) / max(candidates.row_count, 1)
    bound_udf = make_arrow_udf(
        documents.sparkSession, partial(_upper_bounds, alpha), "double"
    )
    holdout_results = (
        examples.filter(~F.col("proposes"))
        .join(candidates.broadcast_if_small(), "stratum")
        .withColumn("broken_rules", _failed_rules(F.col("scores"), F.col("cutoffs")))
        .groupBy("stratum", "wariness")
        .agg(
            F.first("cutoffs").alias("cutoffs"),
            F.count_if(is_good).alias("good_tested"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
        .withColumn("risk_bound", bound_udf("good_rejected", "good_tested"))
    )
    ranking_key = F.struct(F.col("bad_rejected") - F.col("good_rejected"), "wariness")
    summary = F.struct(
        "cutoffs", "risk_bound", "good_tested", "good_rejected", "bad_rejected"
    )
    return (
        holdout_results.filter(F.col("risk_bound") <= guarantee.max_false_rejection)
        .groupBy("stratum")
        .agg(F.max_by(summary, ranking_key).alias("best"))
        .select(F.col("stratum")[0].alias("stratum"), "best.*")
    )


def apply_cutoffs(
    documents: DataFrame,
    calibration: DataFrame,
    guarantee: QualityGuarantee = QualityGuarantee(),
) -> DataFrame:
    """Add the `with_quality_metrics` columns, `broken_rules` and a `kept` flag.

    Each row is evaluated independently on its full text, and `kept` is true if it passes both the
    base and calibrated rules. Null or empty text has no words and fails the base rules. A score
    equal to its cutoff passes, and strata without cutoffs use only the base rules.

    Duplicate rows get the same result, and empty input returns an empty result. Output columns
    overwrite existing columns of the same name; all others are preserved.
    """
    temp_col = unique_column_name(documents, "_calibration")
    lookup = store_intermediate(
        calibration.select(F.array("stratum").alias("stratum"), "cutoffs")
    )
    df = with_quality_metrics(
        with_lookup(documents, _stratum_key(guarantee), lookup, temp_col)
    )
    df = df.withColumn(
        "broken_rules", _failed_rules(_rule_score_map(), F.col(temp_col)["cutoffs"])
    )
    return df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    ).drop(temp_col)


def _stratum_key(guarantee: QualityGuarantee) -> Column:
    """Wrap the stratum in an array to make a null-safe join key."""
    return F.array(F.col(guarantee.stratum).cast("string"))


def _rule_score_map() -> Column:
    scores = rule_scores()
    return F.map_from_arrays(F.lit(list(scores)), F.array(*scores.values())).alias(
        "scores"
    )


def _failed_rules(scores: Column, cutoffs: Column) -> Column:
    failed = F.map_filter(
        scores, lambda rule, score: score > F.try_element_at(cutoffs, rule)
    )
    return F.map_keys(failed)


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Select each rule's highest-gain cutoff per stratum and false rejection penalty (`wariness`).

    Candidate cutoffs are the midpoints between adjacent scores.
    """
    histogram = (
        examples.select("stratum", "good", F.explode("scores").alias("rule", "score"))
        .groupBy("stratum", "rule", "score")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    score_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("score"))
    gain = F.col("caught") - F.col("wariness") * F.col("lost")
    return (
        histogram.withColumns(
            {
                "caught": F.sum("bad").over(score_window),
                "lost": F.sum("good").over(score_window),
                "cutoff": (F.col("score") + F.lead("score").over(score_window)) / 2,
            }
        )
        .withColumn("wariness", F.explode(F.lit(list(FALSE_REJECTION_PENALTIES))))
        .filter((gain > 0) & F.isnotnull("cutoff"))
        .groupBy("stratum", "wariness", "rule")
        .agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))
        .groupBy("stratum", "wariness")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
                "cutoffs"
            )
        )
    )


def _upper_bounds(error: float, rejected: pa.Array, totals: pa.Array) -> pa.Array:
    counts = zip(rejected.to_pylist(), totals.to_pylist())
    return pa.array(
        [clopper_pearson_upper_bound(*pair, error) for pair in counts], pa.float64()
    )
