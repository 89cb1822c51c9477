"""Bernoulli Naive Bayes on word presence (McCallum and Nigam, 1998).

Fitting reuses the document frequencies computed for vocabulary selection, so it needs no
additional pass over the documents.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import LABELS
from moodmill.models.base import with_prediction
from moodmill.models.word_model import WordModel
from moodmill.operators.vocabulary import Vocabulary, select_vocabulary
from moodmill.operators.word_counts import (
    DEFAULT_RULE,
    ClassSizes,
    SelectionRule,
    WordCounts,
)

SMOOTHING = 1.0


def _presence_weight(counts: WordCounts, alpha: float) -> Column:
    """Return the change in log-odds when a word is present rather than absent."""

    def word_log_odds(doc_freq: Column, size: int) -> Column:
        return F.log((doc_freq + alpha) / (size - doc_freq + alpha))

    pos_doc_freq, neg_doc_freq, sizes = counts
    return word_log_odds(pos_doc_freq, sizes.pos) - word_log_odds(
        neg_doc_freq, sizes.neg
    )


def _absence_weight(counts: WordCounts, alpha: float) -> Column:
    """Return an absent word's log-odds contribution. The bias includes this for every word."""

    def log_prob_absent(doc_freq: Column, size: int) -> Column:
        return F.log1p(-(doc_freq + alpha) / (size + 2 * alpha))

    pos_doc_freq, neg_doc_freq, sizes = counts
    return log_prob_absent(pos_doc_freq, sizes.pos) - log_prob_absent(
        neg_doc_freq, sizes.neg
    )


def _log_prior_odds(sizes: ClassSizes) -> float:
    sizes.require_both()
    return math.log(sizes.pos / sizes.neg)


def model_from_counts(
    vocabulary: Vocabulary, sizes: ClassSizes, alpha: float = SMOOTHING
) -> WordModel:
    """Build a model from a vocabulary's ``pos_df`` and ``neg_df``, with empirical class priors."""
    counts = WordCounts.plain(sizes)
    bias = (
        _log_prior_odds(sizes) + vocabulary.totals([_absence_weight(counts, alpha)])[0]
    )
    return WordModel(
        vocabulary.with_column("weight", _presence_weight(counts, alpha)), bias, sizes
    )


def fit_bernoulli_nb(
    train: DataFrame,
    stop_words: DataFrame,
    rule: SelectionRule = DEFAULT_RULE,
    alpha: float = SMOOTHING,
) -> WordModel:
    """Select a vocabulary and fit the model. With an empty vocabulary, only the priors are used."""
    return model_from_counts(*select_vocabulary(train, stop_words, rule), alpha)


def word_probability(
    doc_freq: Column, class_size: Column | int, alpha: float = SMOOTHING
) -> Column:
    """Return the smoothed probability that a document of a given class contains a word."""
    return (doc_freq + alpha) / (class_size + 2 * alpha)


def parameter_table(model: WordModel, alpha: float = SMOOTHING) -> DataFrame:
    """Return one row per label and word, with the word ``probability`` and the class ``prior``."""
    counts = [F.col(f"{label}_df").alias(label) for label in LABELS]
    class_size = model.sizes.of_label()
    return model.vocabulary.table.unpivot("word", counts, "label", "df").select(
        "label",
        "word",
        "df",
        word_probability(F.col("df"), class_size, alpha).alias("probability"),
        (class_size / sum(model.sizes)).alias("prior"),
    )


class ModelVariant(NamedTuple):
    """A model over a shared vocabulary, defined by its counts and the feature mask ``uses``."""

    counts: WordCounts
    uses: Column


def score_variants(
    features: DataFrame,
    vocabulary: Vocabulary,
    variants: Sequence[ModelVariant],
    only: Column | None = None,
) -> DataFrame:
    """Score all variants in one pass, returning a row per document and zero-based ``variant``.

    If ``only`` is given, each document is scored by just the variant at that index.
    """

    def mask_weights(weight_fn: Callable) -> list[Column]:
        return [
            F.when(mask, weight_fn(counts, SMOOTHING)).otherwise(0.0)
            for counts, mask in variants
        ]

    absence_totals = vocabulary.totals(mask_weights(_absence_weight))
    sums = {
        f"sum_{i}": weight for i, weight in enumerate(mask_weights(_presence_weight))
    }
    log_odds = [
        F.col(name) + (_log_prior_odds(variant.counts.sizes) + absence_total)
        for name, variant, absence_total in zip(sums, variants, absence_totals)
    ]
    if only is None:
        output_cols = [F.posexplode(F.array(*log_odds)).alias("variant", "log_odds")]
    else:
        selected_score = F.coalesce(
            *(F.when(only == i, score) for i, score in enumerate(log_odds))
        )
        output_cols = [only.alias("variant"), selected_score.alias("log_odds")]
    scored = vocabulary.sum_present(features, sums).select(
        *features.columns, *output_cols
    )
    return with_prediction(scored, F.col("log_odds"))
