"""Reports that apply and adapt the post classifier to the unlabelled status archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.polarity import mood
from moodmill.jobs.archive import score_archive
from moodmill.models import adaptation
from moodmill.models.bernoulli import fit_bernoulli_nb
from moodmill.models.tuning import value_for_variant, score_models, variant_accuracy
from moodmill.operators.corpus import held_out, training
from moodmill.operators.evaluation import confusion_counts, n_correct
from moodmill.operators.lexicon import score_lexicon
from moodmill.operators.statuses import deduplicate_statuses
from moodmill.operators.vocabulary import select_vocabulary, vectorize_binary
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import (
    read_english_statuses,
    naive_bayes,
    save_model,
    word_lists,
)
from moodmill.sources.tables import read_table, read_texts
from moodmill.workspace import new_scratch_path


def score_archive_with_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score English statuses with the saved post classifier and write them partitioned by day."""
    model_path = save_model(naive_bayes(spark, data_dir, "labeled_posts"))
    output = output or new_scratch_path(spark, "predictions")
    return score_archive(
        read_english_statuses(spark, data_dir), model_path, output
    ).drop("day")


STATUS_PREDICTIONS_SQL = f"""
WITH {sql.naive_bayes(sql.union_posts_with(sql.ENGLISH_STATUSES))}
SELECT status_id, {sql.utc_timestamp("ts")} AS ts, predicted, log_odds
FROM predictions WHERE split = 'live'"""


def lexicon_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses for each combination of lexicon mood and classifier prediction."""
    scored = score_lexicon(
        read_english_statuses(spark, data_dir), word_lists(spark, data_dir)
    )
    model = naive_bayes(spark, data_dir, "labeled_posts")
    predictions = model.predict(scored.select("status_id", mood(), "text"))
    grouped = deduplicate_statuses(predictions, "mood", "predicted").groupBy(
        "mood", "predicted"
    )
    return grouped.agg(F.count("*").alias("n_statuses"))


AGREEMENT_SQL = f"""
WITH {sql.SCORED_STATUSES}, {sql.naive_bayes(sql.union_posts_with("scored"))}
SELECT mood, predicted, count(*) AS n_statuses FROM predictions WHERE split = 'live' GROUP BY ALL"""


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly drift in feature word frequencies between statuses and training posts."""
    train = training(read_texts(spark, data_dir, "labeled_posts"))
    vocabulary, class_sizes = select_vocabulary(
        train, read_table(spark, data_dir, "stop_words")
    )
    return adaptation.compute_vocabulary_drift(
        read_english_statuses(spark, data_dir), vocabulary, class_sizes
    )


DRIFT_SQL = f"""
WITH {sql.naive_bayes(sql.union_posts_with(sql.ENGLISH_STATUSES))},
live AS (
    SELECT {sql.HOUR_START} AS hour_start, present
    FROM docs LEFT JOIN evidence USING (doc_no) WHERE split = 'live'),
hours AS (
    SELECT 0 AS variant, hour_start, count(*) AS n_statuses,
        count(*) FILTER (present IS NULL) AS n_featureless
    FROM live GROUP BY ALL),
seen AS (
    SELECT hour_start, idx, count(*) AS n
    FROM (SELECT hour_start, unnest(present) AS idx FROM live) GROUP BY ALL)
SELECT hour_start, n_statuses, n_featureless,
    avg(abs(coalesce(n, 0) / n_statuses - (pos_df + neg_df) / (n_pos + n_neg))) AS drift
FROM hours LEFT JOIN vocabulary USING (variant) LEFT JOIN seen USING (hour_start, idx)
GROUP BY ALL"""


def weak_label_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on statuses weakly labelled by the lexicon and evaluate on hand-labelled posts."""
    train = adaptation.assign_weak_labels(
        read_english_statuses(spark, data_dir), word_lists(spark, data_dir)
    )
    model = fit_bernoulli_nb(train, read_table(spark, data_dir, "stop_words"))
    test = held_out(read_texts(spark, data_dir, "labeled_posts"))
    return confusion_counts(model.predict(test)).select(
        F.lit(model.sizes.pos).cast("long").alias("train_pos"),
        F.lit(model.sizes.neg).cast("long").alias("train_neg"),
        F.lit(model.vocabulary.size).cast("long").alias("vocabulary_size"),
        n_correct(),
        "accuracy",
    )


WEAKLY_LABELED_DOCS_SQL = f"""
{sql.POSTS} WHERE split = 'test'
UNION ALL SELECT 0, status_id, 'train', mood[:3], text FROM scored WHERE mood <> 'neutral'"""
WEAK_LABEL_ACCURACY_SQL = f"""
WITH {sql.SCORED_STATUSES}, {sql.naive_bayes(WEAKLY_LABELED_DOCS_SQL)}
SELECT n_pos AS train_pos, n_neg AS train_neg, vocabulary_size,
    count(*) FILTER (split = 'test' AND label = predicted) AS n_correct,
    n_correct / nullif(count(*) FILTER (split = 'test'), 0) AS accuracy
FROM predictions GROUP BY n_pos, n_neg, vocabulary_size"""


def self_train_naive_bayes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Self-train the post classifier on statuses, save it and report accuracy per iteration."""
    output = output or new_scratch_path(spark, "model")
    base_model = naive_bayes(spark, data_dir, "labeled_posts")
    models, added_sizes = zip(
        *adaptation.self_train(base_model, read_english_statuses(spark, data_dir))
    )
    models[-1].save(output)
    test = held_out(read_texts(spark, data_dir, "labeled_posts"))
    predictions = score_models(vectorize_binary(test, base_model.vocabulary), models)
    return variant_accuracy(predictions, len(models)).select(
        F.col("variant").alias("iteration"),
        value_for_variant([sizes.pos for sizes in added_sizes])
        .cast("long")
        .alias("added_pos"),
        value_for_variant([sizes.neg for sizes in added_sizes])
        .cast("long")
        .alias("added_neg"),
        "accuracy",
    )
