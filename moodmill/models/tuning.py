"""Hyperparameter tuning. Texts are tokenized only twice, however many settings are evaluated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import log_loss
from moodmill.models.base import with_prediction
from moodmill.models.bernoulli import ModelVariant, score_variants
from moodmill.models.logistic import fit_word_logistic
from moodmill.models.word_model import WordModel
from moodmill.operators.corpus import held_out, training
from moodmill.operators.vocabulary import (
    Vocabulary,
    select_vocabulary,
    materialize_examples,
    vectorize_binary,
)
from moodmill.operators.word_counts import (
    DEFAULT_RULE,
    ALL_DOCUMENTS_KEY,
    ClassSizes,
    SelectionRule,
    WordCounts,
    content_words,
    class_sizes_from_counts,
    word_frequencies,
)
from moodmill.session import keys_frame
from moodmill.workspace import cached


def value_for_variant(values: Sequence[int]) -> Column:
    """Return the element of ``values`` at each row's ``variant`` index."""
    return F.lit(list(values))[F.col("variant")]


def score_models(features: DataFrame, models: Sequence[WordModel]) -> DataFrame:
    """Score models that share a vocabulary, returning a row per document and ``variant``."""
    scored = features
    score_cols = [f"log_odds_{i}" for i in range(len(models))]
    for name, model in zip(score_cols, models):
        scored = model.score(scored).select(
            *scored.columns, F.col("log_odds").alias(name)
        )
    exploded_scores = F.posexplode(F.array(*score_cols)).alias("variant", "log_odds")
    return with_prediction(
        scored.select(*features.columns, exploded_scores), F.col("log_odds")
    )


def variant_accuracy(predictions: DataFrame, n_variants: int) -> DataFrame:
    """Compute ``n_docs``, ``n_correct`` and ``accuracy`` per ``variant``, including empty ones."""
    is_correct = (F.col("label") == F.col("predicted")).alias("correct")
    variant_keys = keys_frame(predictions.sparkSession, "variant", range(n_variants))
    return (
        predictions.select("variant", is_correct)
        .unionByName(variant_keys, allowMissingColumns=True)
        .groupBy("variant")
        .agg(
            F.count("correct").alias("n_docs"), F.count_if("correct").alias("n_correct")
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n_docs"))
    )


def _union_vocabulary(
    variants: Sequence[ModelVariant], frequencies: DataFrame, stop_words: DataFrame
) -> tuple[Vocabulary, Column]:
    """Return the union of the variants' vocabularies and a per-variant vocabulary size column."""
    is_used = F.array_contains(F.array(*(variant.uses for variant in variants)), True)
    vocabulary = Vocabulary.of(content_words(frequencies.filter(is_used), stop_words))
    sizes = vocabulary.totals([variant.uses.cast("long") for variant in variants])
    return vocabulary, value_for_variant([int(size) for size in sizes]).cast("long")


def _count_out_of_fold(docs: DataFrame, n_folds: int) -> DataFrame:
    """Compute per-word ``pos_df`` and ``neg_df`` arrays whose n-th element excludes fold n."""

    def sum_out_of_fold(col: str) -> Column:
        in_fold = [
            F.when(F.col("fold") == i, F.col(col)).otherwise(0) for i in range(n_folds)
        ]
        return F.array(
            *(F.sum(col) - F.sum(fold_count) for fold_count in in_fold)
        ).alias(col)

    per_fold = word_frequencies(docs, by=["fold"])
    return per_fold.groupBy("word").agg(
        sum_out_of_fold("pos_df"), sum_out_of_fold("neg_df")
    )


def cross_validate(
    train: DataFrame,
    stop_words: DataFrame,
    n_folds: int = 5,
    rule: SelectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Cross-validate feature selection and Naive Bayes, returning the accuracy per ``fold``.

    Document counts are additive, so each fold is counted once and each model sums the other folds.
    """
    docs = train.withColumn("fold", F.pmod("doc_id", F.lit(n_folds)).cast("int"))
    with cached(_count_out_of_fold(docs, n_folds)) as frequencies:
        totals = frequencies.filter(F.col("word") == ALL_DOCUMENTS_KEY).collect()
        variants = []
        for fold in range(n_folds):
            n_docs = (
                (totals[0].pos_df[fold], totals[0].neg_df[fold]) if totals else (0, 0)
            )
            sizes = ClassSizes(*n_docs).require_both()
            counts = WordCounts(F.col("pos_df")[fold], F.col("neg_df")[fold], sizes)
            variants.append(ModelVariant(counts, rule.admits(counts)))
        vocabulary, vocabulary_size = _union_vocabulary(
            variants, frequencies, stop_words
        )
    features = vectorize_binary(docs, vocabulary)
    predictions = score_variants(features, vocabulary, variants, only=F.col("fold"))
    results = variant_accuracy(predictions, n_folds).withColumn(
        "vocabulary_size", vocabulary_size
    )
    return results.withColumnRenamed("variant", "fold")


def sweep_rules(
    corpus: DataFrame, stop_words: DataFrame, rules: Sequence[SelectionRule]
) -> DataFrame:
    """Compute vocabulary size and Naive Bayes test accuracy per rule, indexed by ``variant``."""
    with cached(word_frequencies(training(corpus))) as frequencies:
        counts = WordCounts.plain(class_sizes_from_counts(frequencies).require_both())
        variants = [ModelVariant(counts, rule.admits(counts)) for rule in rules]
        vocabulary, vocabulary_size = _union_vocabulary(
            variants, frequencies, stop_words
        )
    features = vectorize_binary(held_out(corpus), vocabulary)
    results = variant_accuracy(
        score_variants(features, vocabulary, variants), len(rules)
    )
    return results.withColumn("vocabulary_size", vocabulary_size)


def sweep_penalties(
    corpus: DataFrame, stop_words: DataFrame, penalties: Sequence[int]
) -> DataFrame:
    """Compute the mean train and test log loss of logistic regression for each ``penalty``."""
    vocabulary, sizes = select_vocabulary(training(corpus), stop_words)
    examples = materialize_examples(corpus, vocabulary, sizes)
    models = fit_word_logistic(training(examples), vocabulary, sizes, penalties)
    loss = log_loss(F.col("log_odds"), F.col("label"))

    def mean_loss(split: str) -> Column:
        n_docs = F.when(F.col("split") == split, F.col("n_docs"))
        return (F.sum(n_docs * loss) / F.sum(n_docs)).alias(f"{split}_loss")

    by_penalty = score_models(examples, models).groupBy(
        value_for_variant(penalties).alias("penalty")
    )
    return by_penalty.agg(mean_loss("train"), mean_loss("test"))
