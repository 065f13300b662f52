"""Filter out per-language perplexity outliers using a language model trained on trusted text."""

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    lit,
    percentile,
    pmod,
    sqrt,
    xxhash64,
)

from firstspin.llm.corpus import filter_by_doc_ids, text_or_empty
from firstspin.llm.kneser_ney import train_language_model
from firstspin.llm.perplexity import perplexities
from firstspin.operators.joins import skew_join
from firstspin.operators.keys import union_rows
from firstspin.runtime.staging import stage, staged_result

# Quantiles are computed from a histogram of all log-perplexities, rounded to this many decimals.
_DECIMALS = 2


class PerplexityThresholds(NamedTuple):
    """Settings for the perplexity cutoff, relative to a per-language ``quantile``.

    Text counts as garbled only if it exceeds the quantile by more than a factor of ``tolerance``,
    so a clean corpus does not lose a fixed fraction of its documents. A mean over few tokens is
    noisy, so the cutoff is raised by ``noise / sqrt(n_tokens)`` nats.
    ``PerplexityThresholds(0.9, 1, 0)`` simply drops the worst 10% of each language.
    """

    quantile: float = 0.6
    tolerance: float = 8.0
    noise: float = 8.0


@staged_result
def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    fences: PerplexityThresholds = PerplexityThresholds(),
    order: int = 3,
) -> DataFrame:
    """Return ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity``, ``kept`` per ``doc_id``.

    Scoring a model on its own training data would bias the quantiles downward. Texts are therefore
    hashed into two folds, and each fold is scored by a Kneser-Ney model trained on all ``trusted``
    texts in the other fold, or in its own if the other has none. Every document contributes to the
    quantile for its ``lang``, with null as a separate group. The cutoff is inclusive.

    Texts are never truncated. Null, empty or blank texts are rejected and excluded from the
    quantiles. Rows with the same id, including null, are classified together under their minimum
    ``lang``. Other columns are not read. Without trusted text, all words are equally likely and few
    non-blank texts are rejected. Empty input returns no rows.
    """
    fold_scores = union_rows(
        *(_score_fold(docs, trusted, fold, order) for fold in (0, 1))
    )
    scores = fold_scores.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        expr("sum(n_tokens * log_perplexity) / sum(n_tokens) AS log_perplexity"),
    )
    doc_metadata = docs.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.min("lang").cast("string").alias("lang"), count("*").alias("rows")
    )
    scored = stage(skew_join(doc_metadata, scores, "doc_id"))

    rounded_score = F.round("log_perplexity", _DECIMALS)
    has_words = col("n_tokens") > col("rows")
    histogram = (
        scored.filter(has_words).groupBy("lang", rounded_score.alias("level")).count()
    )
    lang_quantile = percentile("level", float(fences.quantile), col("count")).alias(
        "usual"
    )
    cutoff = col("usual") + log(fences.tolerance) + fences.noise / sqrt("n_tokens")
    return skew_join(
        scored, stage(histogram.groupBy("lang").agg(lang_quantile)), "lang", "left"
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        exp("log_perplexity").alias("perplexity"),
        exp(cutoff).alias("max_perplexity"),
        (has_words & (rounded_score <= cutoff)).alias("kept"),
    )


def text_fold() -> Column:
    """Hash the text into fold 0 or 1, so that exact duplicates share a fold."""
    return pmod(xxhash64(text_or_empty()), lit(2))


@staged_result
def _score_fold(
    docs: DataFrame, trusted: DataFrame, fold: int, order: int
) -> DataFrame:
    model = train_language_model(trusted.filter(text_fold() != fold), order)
    if model.smoothing.symbols == 1 and not trusted.isEmpty():
        model = train_language_model(trusted, order)
    return perplexities(docs.filter(text_fold() == fold), model)


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    fences: PerplexityThresholds = PerplexityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``classify_quality``, unchanged."""
    return filter_by_doc_ids(
        docs, classify_quality(docs, trusted, fences).filter("NOT kept"), "left_anti"
    )
