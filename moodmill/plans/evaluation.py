"""Reports for classifier evaluation, explanation and hyperparameter tuning."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.polarity import probability
from moodmill.jobs.classify import fit_word_models
from moodmill.models.tuning import (
    cross_validate,
    value_for_variant,
    sweep_penalties,
    sweep_rules,
)
from moodmill.operators.corpus import held_out, training, union_with_source
from moodmill.operators.evaluation import (
    OUTCOMES,
    calibration,
    confident_errors,
    confusion_counts,
    roc_curve,
)
from moodmill.operators.word_counts import SelectionRule
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import CORPORA, naive_bayes
from moodmill.session import concurrently
from moodmill.sources.tables import read_table, read_texts

SUPPORT_PER_MILLE_GRID = (1, 10, 20)
RATIO_GRID = (1, 2, 3)
PENALTY_GRID = (1, 10, 100, 1000)


def _test_predictions(spark: SparkSession, data_dir: str, corpus: str) -> DataFrame:
    test = held_out(read_texts(spark, data_dir, corpus))
    return naive_bayes(spark, data_dir, corpus).predict(test)


def cross_domain_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Naive Bayes on each corpus and evaluate it on both test sets."""
    models = concurrently(
        spark, *(partial(naive_bayes, spark, data_dir, name) for name in CORPORA)
    )
    test_dfs = {name: held_out(read_texts(spark, data_dir, name)) for name in CORPORA}
    results = {
        trained_on: union_with_source(
            "tested_on",
            {name: confusion_counts(model.predict(test_dfs[name])) for name in CORPORA},
        )
        for trained_on, model in zip(CORPORA, models)
    }
    return union_with_source("trained_on", results).select(
        "trained_on", "tested_on", *OUTCOMES, "accuracy"
    )


CROSS_DOMAIN_DOCS_SQL = f"""
SELECT unnest(if(split = 'train', [dataset], ['reviews', 'labeled_posts'])) AS variant, *
FROM {sql.BOTH_CORPORA}"""
CROSS_DOMAIN_SQL = f"""
WITH {sql.naive_bayes(CROSS_DOMAIN_DOCS_SQL)}
SELECT variant AS trained_on, dataset AS tested_on, {sql.CONFUSION_COUNTS}, {sql.ACCURACY}
FROM (SELECT variant, unnest(['reviews', 'labeled_posts']) AS dataset, 'test' AS split FROM models)
LEFT JOIN predictions USING (variant, dataset, split) GROUP BY ALL"""


def cross_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation of feature selection and Naive Bayes on the training reviews."""
    train = training(read_texts(spark, data_dir, "reviews"))
    folds = cross_validate(train, read_table(spark, data_dir, "stop_words"))
    return folds.select("fold", "vocabulary_size", "n_docs", "n_correct", "accuracy")


FOLD_DOCS_SQL = """
SELECT variant, doc_id, if((doc_id % 5 + 5) % 5 = variant, 'test', 'train') AS split, label, text
FROM (SELECT doc_id, label, text, unnest(range(5)) AS variant FROM reviews WHERE split = 'train')"""
FOLD_ACCURACY_SQL = f"""
WITH {sql.naive_bayes(FOLD_DOCS_SQL)}
SELECT variant::INT AS fold, vocabulary_size, count(*) FILTER (split = 'test') AS n_docs,
    count(*) FILTER (split = 'test' AND label = predicted) AS n_correct,
    n_correct / nullif(n_docs, 0) AS accuracy
FROM predictions GROUP BY variant, vocabulary_size"""


def vocabulary_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vocabulary size and Naive Bayes accuracy on the posts across selection thresholds."""
    grid = list(product(SUPPORT_PER_MILLE_GRID, RATIO_GRID))
    rules = [SelectionRule(per_mille / 1000, ratio) for per_mille, ratio in grid]
    posts = read_texts(spark, data_dir, "labeled_posts")
    supports, ratios = zip(*grid)
    return sweep_rules(posts, read_table(spark, data_dir, "stop_words"), rules).select(
        value_for_variant(supports).alias("support_per_mille"),
        value_for_variant(ratios).alias("ratio"),
        "vocabulary_size",
        "n_correct",
        "accuracy",
    )


RULE_DOCS_SQL = """
SELECT *, unnest([[1, 1], [1, 2], [1, 3], [10, 1], [10, 2], [10, 3], [20, 1], [20, 2], [20, 3]])
    AS variant
FROM labeled_posts"""
RULE_ACCURACY_SQL = f"""
WITH {sql.naive_bayes(RULE_DOCS_SQL, "variant[1]", "variant[2]")}
SELECT variant[1] AS support_per_mille, variant[2] AS ratio, vocabulary_size,
    count(*) FILTER (split = 'test' AND label = predicted) AS n_correct,
    n_correct / nullif(count(*) FILTER (split = 'test'), 0) AS accuracy
FROM predictions GROUP BY variant, vocabulary_size"""


def logistic_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression train and test loss on the posts per regularization strength."""
    posts = read_texts(spark, data_dir, "labeled_posts")
    return sweep_penalties(
        posts, read_table(spark, data_dir, "stop_words"), PENALTY_GRID
    )


def naive_bayes_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review classifier's full ROC curve and AUC, for choosing a threshold."""
    return roc_curve(_test_predictions(spark, data_dir, "reviews"))


ROC_CURVE_SQL = f"""
WITH {sql.naive_bayes(sql.REVIEWS)},
tested AS (
    SELECT label, round(1000 * log_odds)::BIGINT AS score FROM predictions WHERE split = 'test'),
ranked AS (
    SELECT label, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS midrank
    FROM tested),
area AS (
    SELECT count(*) FILTER (label = 'pos') AS p, count(*) FILTER (label = 'neg') AS n,
        sum(midrank) FILTER (label = 'pos') AS rank_sum
    FROM ranked)
SELECT DISTINCT score, count(*) FILTER (label = 'pos') OVER (ORDER BY score DESC) AS tp,
    count(*) FILTER (label = 'neg') OVER (ORDER BY score DESC) AS fp,
    (SELECT (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) FROM area) AS auc
FROM tested"""


def naive_bayes_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the post classifier's predicted probabilities with observed positive rates."""
    return calibration(_test_predictions(spark, data_dir, "labeled_posts"))


CALIBRATION_SQL = f"""
WITH {sql.naive_bayes(sql.POSTS)}
SELECT least(9, floor(10 * p))::INT AS bin, count(*) AS n_docs,
    count(*) FILTER (present IS NULL) AS n_featureless, avg(p) AS mean_p,
    avg((label = 'pos')::INT) AS pos_share
FROM (SELECT *, 1 / (1 + exp(-log_odds)) AS p FROM predictions WHERE split = 'test') GROUP BY ALL"""


def compare_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logistic predictions on the test reviews per Naive Bayes confusion matrix cell."""
    reviews = read_texts(spark, data_dir, "reviews")
    nb_model, lr_model, test = fit_word_models(
        reviews, read_table(spark, data_dir, "stop_words")
    )
    nb_scored = nb_model.score(test).select(
        *test.columns, F.col("predicted").alias("nb_predicted")
    )
    n_docs = F.col("n_docs")
    return (
        lr_model.score(nb_scored)
        .groupBy("label", "nb_predicted")
        .agg(
            F.sum(n_docs).alias("n_docs"),
            (F.sum(n_docs * probability(F.col("log_odds"))) / F.sum(n_docs)).alias(
                "mean_lr_p"
            ),
            F.sum(F.when(F.col("predicted") == "pos", n_docs).otherwise(0)).alias(
                "n_lr_pos"
            ),
        )
    )


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 test reviews per class that Naive Bayes misclassifies most confidently."""
    return confident_errors(_test_predictions(spark, data_dir, "reviews"))


CONFIDENT_ERRORS_SQL = f"""
WITH {sql.naive_bayes(sql.REVIEWS)}
SELECT label,
    (row_number() OVER (PARTITION BY label ORDER BY round(abs(log_odds), 6) DESC, doc_id))::INT
        AS place,
    doc_id, log_odds
FROM predictions WHERE split = 'test' AND label <> predicted QUALIFY place <= 25"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three words contributing most to each test review's Naive Bayes prediction."""
    test = held_out(read_texts(spark, data_dir, "reviews"))
    return naive_bayes(spark, data_dir, "reviews").explain(test)


TOP_WEIGHTED_WORDS_SQL = f"""
WITH {sql.naive_bayes(sql.REVIEWS)},
weighed AS (
    SELECT doc_id, word, p * (1 - q) / (q * (1 - p)) AS odds_ratio
    FROM words JOIN vocabulary USING (word) JOIN docs USING (doc_no) WHERE docs.split = 'test')
SELECT doc_id,
    (row_number() OVER (PARTITION BY doc_id ORDER BY round(abs(ln(odds_ratio)), 6) DESC, word))::INT
        AS place,
    word, odds_ratio
FROM weighed QUALIFY place <= 3"""
