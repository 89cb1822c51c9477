"""Per-class document frequencies and feature selection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.errors import MissingClassError
from moodmill.functions.polarity import LABELS
from moodmill.functions.text import split_document, is_document_token

# Sentinel word added to every document, so the same pass also yields the class sizes.
ALL_DOCUMENTS_KEY = ""


class ClassSizes(NamedTuple):
    """The number of documents in each class, including blank documents."""

    pos: int
    neg: int

    def require_both(self) -> "ClassSizes":
        """Return these sizes, or raise ``MissingClassError`` if a class is empty."""
        missing = [label for label, size in self._asdict().items() if not size]
        if missing:
            raise MissingClassError(
                f"No training document is labelled {' or '.join(missing)}."
            )
        return self

    def of_label(self) -> Column:
        """Return the class size for each row's ``label``."""
        return (
            F.when(F.col("label") == "pos", self.pos).otherwise(self.neg).cast("long")
        )


class WordCounts(NamedTuple):
    """The document frequency columns and class sizes of one training set."""

    pos_df: Column
    neg_df: Column
    sizes: ClassSizes

    @classmethod
    def plain(cls, sizes: ClassSizes) -> "WordCounts":
        """Create counts from the default ``pos_df`` and ``neg_df`` columns."""
        return cls(F.col("pos_df"), F.col("neg_df"), sizes)


@dataclass(frozen=True)
class SelectionRule:
    """Feature selection thresholds: minimum ``support`` in a class and ``ratio`` between classes.

    Support is rounded down to whole documents, and the ratio compares raw counts, not rates. By
    default, words seen in only one class are excluded. The number of frequent words per class is
    at most about ``2 / support`` times its mean document length, regardless of corpus size.
    """

    support: float = 0.01
    ratio: float = 2
    require_both_classes: bool = True

    def min_documents(self, sizes: ClassSizes) -> ClassSizes:
        """Return the minimum document frequency that meets ``support`` in each class."""
        support = Fraction(str(self.support))
        return ClassSizes(*(max(1, math.floor(support * size)) for size in sizes))

    def leans(self, pos_df: Column, neg_df: Column) -> Column:
        """Return the class where the word is at least ``ratio`` times as frequent, or ``none``."""
        pos_case = F.when(pos_df >= self.ratio * neg_df, "pos")
        return pos_case.when(neg_df >= self.ratio * pos_df, "neg").otherwise("none")

    def admits(self, counts: WordCounts) -> Column:
        """Return a predicate that is true for words selected as features."""
        pos_df, neg_df, sizes = counts
        min_docs = self.min_documents(sizes)
        frequent = (pos_df >= min_docs.pos) | (neg_df >= min_docs.neg)
        selected = frequent & (self.leans(pos_df, neg_df) != "none")
        return (
            selected & (pos_df > 0) & (neg_df > 0)
            if self.require_both_classes
            else selected
        )


DEFAULT_RULE = SelectionRule()


def _count_labels(suffix: str) -> list[Column]:
    return [
        F.count_if(F.col("label") == label).alias(label + suffix) for label in LABELS
    ]


def class_totals(label: str, value: str) -> list[Column]:
    """Return ``pos`` and ``neg`` aggregates that sum ``value`` by the class in ``label``."""
    return [
        F.sum(F.when(F.col(label) == c, F.col(value)).otherwise(0)).alias(c)
        for c in LABELS
    ]


def class_sizes(docs: DataFrame) -> ClassSizes:
    """Count the documents of each class."""
    return ClassSizes(*docs.agg(*_count_labels("")).first())


def count_documents(
    docs: DataFrame, words: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pos_df`` and ``neg_df`` for each word in ``words`` and for ALL_DOCUMENTS_KEY."""
    unique_words = F.array_distinct(
        F.array_append(F.coalesce(words, F.array()), ALL_DOCUMENTS_KEY)
    )
    occurrences = docs.select(*by, "label", F.explode(unique_words).alias("word"))
    return occurrences.groupBy(*by, "word").agg(*_count_labels("_df"))


def word_frequencies(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply ``count_documents`` to the tokens of ``text``."""
    counts = count_documents(docs, split_document(F.col("text")), by)
    return counts.filter(
        is_document_token(F.col("word")) | (F.col("word") == ALL_DOCUMENTS_KEY)
    )


def class_sizes_from_counts(frequencies: DataFrame) -> ClassSizes:
    """Read the class sizes from the ALL_DOCUMENTS_KEY row of ``frequencies``."""
    totals = (
        frequencies.filter(F.col("word") == ALL_DOCUMENTS_KEY)
        .select("pos_df", "neg_df")
        .collect()
    )
    return ClassSizes(*totals[0]) if totals else ClassSizes(0, 0)


def content_words(frequencies: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Remove stop words and the ALL_DOCUMENTS_KEY sentinel from ``frequencies``."""
    words = frequencies.filter(F.col("word") != ALL_DOCUMENTS_KEY)
    return words if stop_words is None else words.join(stop_words, "word", "left_anti")


def class_document_frequency(
    train: DataFrame, stop_words: DataFrame, rule: SelectionRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``df``, ``class_size`` and ``frequent`` for each content word in each class."""
    sizes = class_sizes(train)
    count_cols = [F.col(f"{label}_df").alias(label) for label in LABELS]
    return (
        content_words(word_frequencies(train), stop_words)
        .unpivot("word", count_cols, "label", "df")
        .filter(F.col("df") > 0)
        .select("label", "word", "df", sizes.of_label().alias("class_size"))
        .withColumn("frequent", F.col("df") >= rule.min_documents(sizes).of_label())
    )


def filter_min_support(class_frequencies: DataFrame) -> DataFrame:
    """Return the ``label`` and ``word`` pairs that meet the minimum support."""
    return class_frequencies.filter("frequent").select("label", "word")


def shared_words(
    frequencies: DataFrame, rule: SelectionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the words that occur in both classes, with their dominant class in ``leans``."""
    shared = frequencies.filter(F.least("pos_df", "neg_df") > 0)
    return shared.withColumn("leans", rule.leans(F.col("pos_df"), F.col("neg_df")))


def filter_discriminative(shared: DataFrame) -> DataFrame:
    """Keep the shared words that have a dominant class."""
    return shared.filter(F.col("leans") != "none")
