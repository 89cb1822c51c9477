"""Tests that every report expressible in SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from moodmill.errors import EmptyVocabularyError, MissingClassError
from moodmill.plans import (
    classifiers,
    embeddings,
    evaluation,
    features,
    feed,
    live,
    messages,
    statuses,
    unlabeled,
    word_lists,
)
from moodmill.session import MAX_CONCURRENT_JOBS
from tests.comparison import assert_matches_sql
from tests.handmade import write_tables

REFERENCE_SQL_BY_REPORT = {
    feed.ingest_feed_to_topic: feed.PUBLISHED_MESSAGES_SQL,
    feed.feed_to_polarity_series: feed.FEED_SERIES_SQL,
    feed.parse_feed_statuses: feed.FEED_STATUSES_SQL,
    feed.feed_outcome_audit: feed.FEED_OUTCOMES_SQL,
    feed.merge_feed_into_archive: feed.MERGED_ARCHIVE_SQL,
    feed.feed_outage_report: feed.OUTAGES_SQL,
    messages.tokenize_messages: messages.MESSAGE_TOKENS_SQL,
    messages.score_messages: messages.MESSAGE_SCORES_SQL,
    messages.polarity_totals: messages.TOPIC_TOTALS_SQL,
    messages.polarity_chart_series: messages.CHART_SERIES_SQL,
    messages.backfill_polarity_history: messages.CORRECTED_HISTORY_SQL,
    messages.polarity_time_rollup: messages.TIME_ROLLUP_SQL,
    messages.polarity_spikes: messages.SPIKES_SQL,
    messages.top_lexicon_words: messages.TOP_WORDS_SQL,
    statuses.route_statuses_to_boxes: statuses.BOX_STATUSES_SQL,
    statuses.polarity_by_box: statuses.BOX_POLARITY_SQL,
    statuses.polarity_grid_map: statuses.GRID_MAP_SQL,
    statuses.polarity_by_author: statuses.AUTHOR_PROFILES_SQL,
    statuses.polarity_by_tracked_term: statuses.TERM_POLARITY_SQL,
    statuses.trending_hashtag_polarity: statuses.TRENDING_HASHTAGS_SQL,
    statuses.most_polar_statuses: statuses.MOST_POLAR_SQL,
    word_lists.lexicon_baseline_accuracy: word_lists.LEXICON_ACCURACY_SQL,
    word_lists.lexicon_label_audit: word_lists.ENTRY_VERDICTS_SQL,
    word_lists.missed_lexicon_hits: word_lists.MISSED_HITS_SQL,
    word_lists.lexicon_coverage_by_language: word_lists.LANGUAGE_COVERAGE_SQL,
    word_lists.lexicon_candidates: word_lists.CANDIDATE_WORDS_SQL,
    word_lists.propagate_word_polarity: word_lists.PROPAGATED_POLARITY_SQL,
    word_lists.polarity_shifter_words: word_lists.SHIFTER_WORDS_SQL,
    features.corpus_class_profile: features.CLASS_PROFILE_SQL,
    features.tokenize_documents: features.DOCUMENT_TOKENS_SQL,
    features.class_document_frequency: features.CLASS_FREQUENCIES_SQL,
    features.discriminative_words: features.SHARED_WORDS_SQL,
    features.select_vocabulary: features.VOCABULARIES_SQL,
    features.select_vocabulary_with_exclusive_words: features.WIDER_VOCABULARY_SQL,
    features.binary_feature_vectors: features.FEATURE_VECTORS_SQL,
    features.lookup_document_vectors: features.VECTOR_STATES_SQL,
    classifiers.bernoulli_nb_model: classifiers.BERNOULLI_PARAMETERS_SQL,
    classifiers.bernoulli_nb_predictions: classifiers.BERNOULLI_PREDICTIONS_SQL,
    classifiers.gaussian_nb_model: classifiers.GAUSSIAN_PARAMETERS_SQL,
    classifiers.gaussian_nb_confusion_matrix: classifiers.GAUSSIAN_CONFUSION_SQL,
    evaluation.cross_domain_accuracy: evaluation.CROSS_DOMAIN_SQL,
    evaluation.cross_validate_naive_bayes: evaluation.FOLD_ACCURACY_SQL,
    evaluation.vocabulary_rule_sweep: evaluation.RULE_ACCURACY_SQL,
    evaluation.naive_bayes_roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.naive_bayes_calibration: evaluation.CALIBRATION_SQL,
    evaluation.most_confident_errors: evaluation.CONFIDENT_ERRORS_SQL,
    evaluation.explain_predictions: evaluation.TOP_WEIGHTED_WORDS_SQL,
    unlabeled.score_archive_with_model: unlabeled.STATUS_PREDICTIONS_SQL,
    unlabeled.lexicon_model_agreement: unlabeled.AGREEMENT_SQL,
    unlabeled.vocabulary_drift: unlabeled.DRIFT_SQL,
    unlabeled.weak_label_naive_bayes: unlabeled.WEAK_LABEL_ACCURACY_SQL,
    embeddings.embedding_vocabulary: embeddings.WORD_OCCURRENCES_SQL,
    live.stream_keyword_filter: live.KEYWORD_MENTIONS_SQL,
    live.stream_running_totals: live.RUNNING_TOTALS_SQL,
    live.stream_sliding_polarity: live.SLIDING_WINDOWS_SQL,
    live.stream_distinct_status_polarity: live.STATUS_WINDOWS_SQL,
    live.stream_late_messages: live.LATE_MESSAGES_SQL,
    live.stream_model_scoring: live.PREDICTED_WINDOWS_SQL,
    live.stream_author_sessions: live.AUTHOR_SESSIONS_SQL,
    live.stream_author_latest_mood: live.LATEST_MOODS_SQL,
    live.stream_naive_bayes_update: live.POST_MODEL_SQL,
    live.stream_backlog_catch_up: live.CATCH_UP_LEDGER_SQL,
}
# Together, these reports cover every operator that has a fallback for large lookup tables.
REPORTS_WITH_LOOKUPS = [
    messages.polarity_totals,
    messages.top_lexicon_words,
    statuses.polarity_by_box,
    statuses.polarity_by_tracked_term,
    word_lists.propagate_word_polarity,
    features.tokenize_documents,
    features.binary_feature_vectors,
    evaluation.cross_validate_naive_bayes,
    evaluation.explain_predictions,
    unlabeled.vocabulary_drift,
    live.stream_keyword_filter,
    live.stream_sliding_polarity,
    live.stream_model_scoring,
    live.stream_author_sessions,
]
EMPTY_INPUT_ERRORS = {
    classifiers.bernoulli_nb_model: EmptyVocabularyError,
    unlabeled.weak_label_naive_bayes: MissingClassError,
}


def name_of(report):
    return report.__name__


@pytest.fixture(scope="module")
def barren_dir(tmp_path_factory):
    """Write blank training documents for each class, with no posts, word lists or test split."""
    corpus = [
        (i, "train", label, "") for i, label in enumerate(["pos", "neg", "pos", "neg"])
    ]
    vectors = [(i, [float(i)] * 32) for i in range(4)]
    data_dir = tmp_path_factory.mktemp("barren")
    return write_tables(
        data_dir, reviews=corpus, labeled_posts=corpus, review_vectors=vectors
    )


def compare(spark, report, data_dir):
    assert_matches_sql(
        report(spark, data_dir), data_dir, REFERENCE_SQL_BY_REPORT[report]
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Return a completed comparison future for each selected test case.

    The comparisons run concurrently because small Spark jobs spend most of their time waiting.
    """
    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["report"], item.callspec.params["data"])
        for item in selected
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            (report, data): pool.submit(
                compare, spark, report, request.getfixturevalue(data)
            )
            for report, data in cases
        }


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "barren_dir"])
@pytest.mark.parametrize("report", REFERENCE_SQL_BY_REPORT, ids=name_of)
def test_report_matches_reference_sql(comparisons, report, data):
    if data == "barren_dir" and report in EMPTY_INPUT_ERRORS:
        assert isinstance(
            comparisons[report, data].exception(), EMPTY_INPUT_ERRORS[report]
        )
    else:
        comparisons[report, data].result()


@pytest.mark.parametrize("report", REPORTS_WITH_LOOKUPS, ids=name_of)
def test_report_matches_reference_sql_with_oversized_lookups(
    spark, awkward_dir, oversized, report
):
    compare(spark, report, awkward_dir)
