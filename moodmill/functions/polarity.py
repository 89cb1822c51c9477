"""Sentiment labels and metrics derived from lexicon hit counts and model scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lexicon polarities, also used as the names of the hit count columns in every scored table.
POLARITIES = ("positive", "negative")
# The classes and splits of a labelled corpus.
LABELS = ("pos", "neg")
SPLITS = ("train", "test")

# Log-odds this close to a threshold are treated as equal to it, to allow for floating-point error.
LOG_ODDS_TOLERANCE = 1e-11


def mood() -> Column:
    """Label a scored row ``positive`` or ``negative`` by majority of hits, or ``neutral`` if tied."""
    margin = F.col("positive") - F.col("negative")
    sentiment = F.when(margin > 0, "positive").when(margin < 0, "negative")
    return sentiment.otherwise("neutral").alias("mood")


def is_polar() -> Column:
    """Return whether a scored row is non-neutral."""
    return F.col("positive") != F.col("negative")


def lexicon_label() -> Column:
    """Return ``pos`` if a scored row has more positive than negative hits, otherwise ``neg``."""
    return F.when(F.col("positive") > F.col("negative"), "pos").otherwise("neg")


def hit_sum_aggregates() -> list[Column]:
    """Return sum aggregates for the positive and negative hit count columns."""
    return [F.sum(polarity).alias(polarity) for polarity in POLARITIES]


def positive_share() -> Column:
    """Return the fraction of hits that are positive, or null if there are no hits."""
    return F.try_divide("positive", F.col("positive") + F.col("negative")).alias(
        "positive_share"
    )


def snap_log_odds_to_zero(log_odds: Column) -> Column:
    """Round near-zero log-odds to exactly 0, so ties do not depend on summation order."""
    return F.when(F.abs(log_odds) < LOG_ODDS_TOLERANCE, 0.0).otherwise(log_odds)


def predicted_label(log_odds: Column) -> Column:
    """Return the more probable class. Ties resolve to ``neg``."""
    return F.when(log_odds > 0, "pos").otherwise("neg")


def probability(log_odds: Column) -> Column:
    """Convert log-odds to the probability of ``pos`` with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of ``label``, numerically stable for extreme log-odds."""
    neg_margin = F.when(label == "pos", -log_odds).otherwise(log_odds)
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
