"""Self-training and vocabulary drift detection on unlabelled statuses."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.instants import hour_start
from moodmill.functions.polarity import (
    LABELS,
    LOG_ODDS_TOLERANCE,
    is_polar,
    lexicon_label,
)
from moodmill.models.bernoulli import model_from_counts
from moodmill.models.word_model import WordModel
from moodmill.operators.lexicon import Lexicon, score_lexicon
from moodmill.operators.statuses import deduplicate_statuses
from moodmill.operators.vocabulary import Vocabulary, count_patterns, vectorize_binary
from moodmill.operators.word_counts import ClassSizes, class_totals
from moodmill.workspace import cached, materialize

# Sentinel indices, aggregated alongside the word indices to compute totals in the same pass.
ALL_STATUSES_IDX = -1
NO_FEATURES_IDX = -2


class RefitResult(NamedTuple):
    """A model and the number of pseudo-labelled statuses per class added to its training set."""

    model: WordModel
    added: ClassSizes


def assign_weak_labels(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return deduplicated polar statuses as training documents labelled by the lexicon."""
    polar = score_lexicon(statuses, lexicon).filter(is_polar())
    return deduplicate_statuses(polar, lexicon_label().alias("label"), "text")


def _refit(base_model: WordModel, pseudo_labeled: DataFrame) -> RefitResult:
    """Refit ``base_model`` with the ``pseudo_labeled`` patterns added to its training counts."""
    words = pseudo_labeled.withColumn(
        "idx", F.explode(F.array_append("present", ALL_STATUSES_IDX))
    )
    with cached(
        words.groupBy("idx").agg(*class_totals("predicted", "n_docs"))
    ) as new_counts:
        totals = (
            new_counts.filter(F.col("idx") == ALL_STATUSES_IDX)
            .select(*LABELS)
            .collect()
        )
        added = ClassSizes(*totals[0]) if totals else ClassSizes(0, 0)
        counts = [(F.col(f"{c}_df") + F.zeroifnull(c)).alias(f"{c}_df") for c in LABELS]
        merged = base_model.vocabulary.table.join(new_counts, "idx", "left").select(
            "word", *counts
        )
        sizes = ClassSizes(
            base_model.sizes.pos + added.pos, base_model.sizes.neg + added.neg
        )
        return RefitResult(model_from_counts(Vocabulary.of(merged), sizes), added)


def self_train(
    base_model: WordModel,
    statuses: DataFrame,
    iterations: int = 3,
    confidence: float = 0.9,
) -> list[RefitResult]:
    """Iteratively refit Naive Bayes on its training set plus high-confidence predictions.

    Each iteration reselects the statuses using the previous model. The vocabulary is fixed, so
    they are vectorized only once. Returns ``base_model`` followed by each iteration's model.
    """
    features = deduplicate_statuses(
        vectorize_binary(statuses, base_model.vocabulary), "present"
    )
    patterns = materialize(count_patterns(features), "patterns")
    is_confident = (
        F.abs("log_odds")
        >= math.log(confidence / (1 - confidence)) - LOG_ODDS_TOLERANCE
    )
    refits = [RefitResult(base_model, ClassSizes(0, 0))]
    for _ in range(iterations):
        refits.append(
            _refit(base_model, refits[-1].model.score(patterns).filter(is_confident))
        )
    return refits


def compute_vocabulary_drift(
    statuses: DataFrame, vocabulary: Vocabulary, sizes: ClassSizes
) -> DataFrame:
    """Compute the hourly mean absolute difference from the training relative document frequencies.

    A word absent from an hour contributes its training frequency. The sum therefore starts from
    all training frequencies and is corrected for observed words, avoiding an hour-word cross join.
    """
    features = deduplicate_statuses(
        vectorize_binary(statuses, vocabulary), hour_start(), "present"
    )
    indices = F.when(F.size("present") > 0, F.col("present")).otherwise(
        F.lit([NO_FEATURES_IDX])
    )
    idx, count = F.col("idx"), F.col("count")
    words = features.withColumn(
        "idx", F.explode(F.array_append(indices, ALL_STATUSES_IDX))
    )
    train_freq = (F.col("pos_df") + F.col("neg_df")) / max(sum(sizes), 1)
    correction = F.abs(count / F.col("n_statuses") - train_freq) - train_freq
    l1_dist = vocabulary.totals([train_freq])[0] + F.zeroifnull(F.sum(correction))
    return (
        words.groupBy("hour_start", "idx")
        .count()
        .join(vocabulary.table, "idx", "left")
        .withColumn("n_statuses", F.max(count).over(Window.partitionBy("hour_start")))
        .groupBy("hour_start", "n_statuses")
        .agg(
            F.sum(F.when(idx == NO_FEATURES_IDX, count).otherwise(0)).alias(
                "n_featureless"
            ),
            F.try_divide(F.greatest(l1_dist, F.lit(0.0)), F.lit(vocabulary.size)).alias(
                "drift"
            ),
        )
    )
