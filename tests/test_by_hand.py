"""Report tests on small synthetic inputs, with expected values hand-computed from definitions."""

from math import log, nan

import pytest
from pytest import approx

from moodmill.plans import (
    embeddings,
    evaluation,
    features,
    live,
    messages,
    statuses,
    unlabeled,
    word_lists,
)
from tests.handmade import SAMPLE_REVIEWS, at, collect_sorted_rows, write_tables

HOUR, DAY = 3_600, 86_400
LEXICON = [(word, "positive") for word in ("good", "good", "great", "mixed")]
LEXICON += [(word, "negative") for word in ("bad", "dull", "odd", "mixed")]
# The feature words are bad, dull, good and mixed. Only "bad" without "good" is predicted neg.
POSTS = [
    *(
        ("train", "pos", text)
        for text in ("good odd", "good mixed", "good dull", "dull mixed bad")
    ),
    *(("train", "neg", text) for text in ("good bad", "dull mixed bad")),
    *(("test", "pos", text) for text in ("good film", "")),
    *(("test", "neg", text) for text in ("bad dull", "good good bad", "great")),
]
# Positive-class odds for a sample review with no feature words, then each word's odds ratio.
NO_WORD = 500 / 243
DULL = 1 / 8
FILM = 3 / 2
GREAT = 3


def with_doc_ids(docs):
    return [(doc_id, *doc) for doc_id, doc in enumerate(docs)]


def make_messages(*posts):
    """Build message rows from (second, text) pairs, plus two rows that reports must exclude."""
    rows = [
        (n, 0, "posts", at(s), None, text.encode()) for n, (s, text) in enumerate(posts)
    ]
    return [
        *rows,
        (-1, 0, "posts", None, None, b"good"),
        (0, 0, "Posts", at(0), None, b"good"),
    ]


def make_statuses(*posts):
    """Build status rows from (second, text[, user_id, lon, lat]), duplicated as redeliveries."""
    rows = []
    for status_id, (second, text, *optional_fields) in enumerate(posts):
        user_id, lon, lat = optional_fields or (1, None, None)
        rows.append((status_id, at(second), user_id, text, "en", lon, lat))
    return [*rows, *rows, (-1, at(0), 1, "good #a", "EN", 0, 0)]


@pytest.fixture
def run(spark, tmp_path):
    def run_report(report, **tables):
        default_tables = {
            "lexicon": LEXICON,
            "stop_words": [("the",), ("but",)],
            "reviews": with_doc_ids(SAMPLE_REVIEWS),
            "labeled_posts": with_doc_ids(POSTS),
        }
        return collect_sorted_rows(
            report(spark, write_tables(tmp_path, **default_tables | tables))
        )

    return run_report


def test_rollup_across_midnight(run):
    posts = make_messages((-0.5, "good"), (0, "mixed"), (59.9, "bad"), (60, ""))
    assert run(messages.polarity_time_rollup, messages=posts) == [
        ("all", at(-DAY), 4, 2, 2),
        *[("day", at(-DAY), 1, 1, 0), ("day", at(0), 3, 1, 2)],
        *[("hour", at(-HOUR), 1, 1, 0), ("hour", at(0), 3, 1, 2)],
        *[
            ("minute", at(-60), 1, 1, 0),
            ("minute", at(0), 2, 1, 2),
            ("minute", at(60), 1, 0, 0),
        ],
    ]


def test_top_words_break_ties_in_byte_order_and_report_share_of_all_hits(run):
    letters = list("abcdefghij")
    posts = make_messages(
        (0, " ".join(letters)), (1, "mixed mixed"), (HOUR - 1, "mixed"), (HOUR, "j")
    )
    lexicon = LEXICON + [(letter, "positive") for letter in letters]
    assert run(messages.top_lexicon_words, messages=posts, lexicon=lexicon) == [
        (at(0), "negative", 1, "mixed", 2, 1),
        (at(0), "positive", 1, "mixed", 2, 2 / 12),
        *(
            (at(0), "positive", rank, word, 1, 1 / 12)
            for rank, word in enumerate(letters[:9], 2)
        ),
        (at(HOUR), "positive", 1, "j", 1, 1),
    ]


def test_grid_cells_floor_coordinates_and_include_boundaries(run):
    geotagged = [
        (0, "good", 1, -0.5, 0.5),
        (1, "bad", 1, -1, 0),
        (HOUR, "mixed", 2, 180, -90),
    ]
    posts = make_statuses(
        *geotagged, (0, "good", 3, 180.5, 0), (0, "", 3, nan, 0), (0, "", 3, 0, None)
    )
    assert run(statuses.polarity_grid_map, statuses=posts) == [
        (at(0), -1, 0, 2, 1, 1, 1),
        (at(HOUR), 180, -90, 1, 1, 1, 1),
    ]


KEYWORD_TABLES = {
    "statuses": make_statuses(
        (0, "tea TEA good"), (1, "tea bad"), (2, "tea! bad"), (HOUR, "tea  x")
    ),
    "track_terms": [("Tea",), ("tea",), ("good",), ("",)],
}


def test_status_is_counted_once_per_tracked_term(run):
    assert run(statuses.polarity_by_tracked_term, **KEYWORD_TABLES) == [
        ("good", at(0), 1, 1, 0),
        ("tea", at(0), 2, 1, 1),
        ("tea", at(HOUR), 1, 0, 0),
    ]


def test_keyword_filter_does_not_deduplicate_redeliveries(run):
    expected = [(0, at(0), "tea TEA good", "good tea"), (1, at(1), "tea bad", "tea")]
    expected.append((3, at(HOUR), "tea  x", "tea"))
    assert run(live.stream_keyword_filter, **KEYWORD_TABLES) == sorted(2 * expected)


def test_hashtag_trend_compares_only_with_previous_clock_hour(run):
    early_posts = [(0, "#b #A good"), (HOUR, "#a #b #c!"), (HOUR, "#b #b mixed")]
    posts = make_statuses(*early_posts, (3 * HOUR, "#b bad #"))
    assert run(statuses.trending_hashtag_polarity, statuses=posts) == [
        (at(0), 1, "#a", 1, 1, 1, 0),
        (at(0), 2, "#b", 1, 1, 1, 0),
        (at(HOUR), 1, "#b", 2, 1, 1, 1),
        (at(3 * HOUR), 1, "#b", 1, 1, 0, 1),
    ]


def test_most_polar_statuses_keep_top_five_and_break_ties_by_id(run):
    posts = make_statuses(
        *[(0, "good")] * 6, (9, "Good great"), (0, "mixed"), (HOUR, "bad mixed")
    )
    assert run(statuses.most_polar_statuses, statuses=posts) == [
        (at(0), "positive", 1, 6, 2, "Good great"),
        *(
            (at(0), "positive", status_id + 2, status_id, 1, "good")
            for status_id in range(4)
        ),
        (at(HOUR), "negative", 1, 8, 1, "bad mixed"),
    ]


def test_lexicon_baseline_predicts_negative_on_tie(run):
    assert run(word_lists.lexicon_baseline_accuracy) == [
        ("labeled_posts", 1, 1, 1, 2, 2, 0.6),
        ("reviews", 1, 2, 1, 1, 1, 0.4),
    ]


def test_lexicon_audit_compares_rates_not_counts(run):
    assert run(word_lists.lexicon_label_audit) == [
        ("bad", "negative", 1, 2, "agrees"),
        ("dull", "negative", 2, 1, "even"),
        ("good", "positive", 3, 1, "agrees"),
        ("great", "positive", 0, 0, "unseen"),
        ("mixed", "negative", 2, 1, "even"),
        ("mixed", "positive", 2, 1, "even"),
        ("odd", "negative", 1, 0, "disagrees"),
    ]


def test_lexicon_candidate_requires_five_polar_statuses(run):
    posts = make_statuses(
        *[(0, "good new the few mixed")] * 4, (0, "bad new the mixed"), (0, "few")
    )
    assert run(word_lists.lexicon_candidates, statuses=posts) == [
        ("new", 4, 1, approx(5 / 4))
    ]


def test_polarity_propagation_halves_residual_in_each_of_ten_iterations(run):
    texts = ["good near the"] * 5 + ["bad mixed"] * 5 + ["lone"] * 5 + ["great few"] * 4
    posts = make_statuses(*((0, text) for text in texts))
    assert run(word_lists.propagate_word_polarity, statuses=posts) == [
        ("lone", 5, 0.5),
        ("mixed", 5, 2**-11),
        ("near", 5, 1 - 2**-11),
    ]


def test_negation_is_detected_as_polarity_shifter(run):
    docs = [("train", "neg", "NOT  good not good")] * 2 + [
        ("train", "neg", "not bad not mixed")
    ]
    docs += [("train", "pos", "so good good good"), ("test", "pos", "not bad")]
    assert run(word_lists.polarity_shifter_words, labeled_posts=with_doc_ids(docs)) == [
        ("not", 5, 4, approx((4 / 5) / (4 / 8)))
    ]


def test_hit_is_missed_only_if_message_has_no_exact_token_match(run):
    posts = make_messages((0, "good! good"), (0, "(good), bad\nday"), (0, "no-good"))[
        :3
    ]
    assert run(word_lists.missed_lexicon_hits, messages=posts) == [
        ("bad", 0, 1),
        ("good", 1, 1),
    ]


def test_coverage_treats_language_tags_as_case_sensitive(run):
    posts = make_statuses((0, "mixed good"), (0, None))
    assert run(word_lists.lexicon_coverage_by_language, statuses=posts) == [
        ("EN", 1, 1, 0, 1),
        ("en", 2, 2, 1, 0.5),
    ]


def test_class_profile(run):
    assert run(features.corpus_class_profile) == [
        ("labeled_posts", "test", "neg", 3, 0, 6, 3, 3 / 5),
        ("labeled_posts", "test", "pos", 2, 1, 2, 2, 2 / 5),
        ("labeled_posts", "train", "neg", 2, 0, 5, 3, 2 / 6),
        ("labeled_posts", "train", "pos", 4, 0, 9, 3, 4 / 6),
        ("reviews", "test", "neg", 2, 0, 4, 2, 2 / 5),
        ("reviews", "test", "pos", 3, 0, 5, 2, 3 / 5),
        ("reviews", "train", "neg", 3, 0, 9, 4, 3 / 7),
        ("reviews", "train", "pos", 4, 0, 13, 4, 4 / 7),
    ]


def test_embedding_vocabulary_is_indexed_by_frequency_then_byte_order(run):
    words = "dull great film but plot superb the awful cast fun not start".split()
    counts = [7, 7, 4, 2, 2, 2, 2, 1, 1, 1, 1, 1]
    expected = [
        (word, n, n / 31, idx) for idx, (word, n) in enumerate(zip(words, counts))
    ]
    assert run(embeddings.embedding_vocabulary) == sorted(expected)


def test_vocabulary_includes_class_exclusive_words(run):
    assert run(features.select_vocabulary_with_exclusive_words) == [
        ("awful", 0, 0, 1, True),
        ("cast", 1, 1, 0, True),
        ("dull", 2, 1, 3, False),
        ("film", 3, 2, 1, False),
        ("fun", 4, 1, 0, True),
        ("great", 5, 3, 1, False),
        ("superb", 6, 1, 0, True),
    ]


def test_each_model_is_evaluated_on_each_corpus(run):
    assert run(evaluation.cross_domain_accuracy) == [
        ("labeled_posts", "labeled_posts", 2, 0, 2, 1, 0.6),
        ("labeled_posts", "reviews", 3, 0, 2, 0, 0.6),
        ("reviews", "labeled_posts", 2, 0, 2, 1, 0.6),
        ("reviews", "reviews", 2, 1, 1, 1, 0.6),
    ]


def test_cross_validation_handles_negative_ids_empty_vocabulary_and_empty_fold(run):
    docs = [(doc_id, "train", "pos", "fab") for doc_id in (0, 1, 2)] + [
        (4, "test", "pos", "")
    ]
    docs += [
        (-5, "train", "neg", ""),
        (6, "train", "neg", ""),
        (-2, "train", "neg", "fab"),
    ]
    assert run(evaluation.cross_validate_naive_bayes, reviews=docs) == [
        (0, 1, 2, 2, 1),
        (1, 1, 2, 2, 1),
        (2, 1, 1, 1, 1),
        (3, 0, 1, 0, 0),
        (4, 1, 0, 0, None),
    ]


def test_vocabulary_sweep_thresholds_are_inclusive(run):
    docs = [("test", "pos", "ten")]
    for label, counts in {"pos": (9, 10, 20, 961), "neg": (3, 5, 11, 981)}.items():
        for text, count in zip(("nine", "ten", "twenty", ""), counts):
            docs += [("train", label, text)] * count
    assert run(evaluation.vocabulary_rule_sweep, labeled_posts=with_doc_ids(docs)) == [
        *[(1, 1, 3, 1, 1), (1, 2, 2, 1, 1), (1, 3, 1, 0, 0)],
        *[(10, 1, 2, 1, 1), (10, 2, 1, 1, 1), (10, 3, 0, 0, 0)],
        *[(20, 1, 1, 0, 0), (20, 2, 0, 0, 0), (20, 3, 0, 0, 0)],
    ]


def test_roc_auc_counts_ties_as_half(run):
    roc_points = [(DULL, 3, 2), (1, 2, 1), (GREAT, 1, 1), (GREAT * FILM, 1, 0)]
    assert run(evaluation.naive_bayes_roc_curve) == [
        (round(1_000 * log(NO_WORD * odds)), tp, fp, approx(3.5 / 6))
        for odds, tp, fp in roc_points
    ]


def test_confident_errors_keep_top_25_and_break_ties_by_id(run):
    docs = with_doc_ids(SAMPLE_REVIEWS + [("test", "neg", "film")] * 25)
    assert run(evaluation.most_confident_errors, reviews=docs) == [
        ("neg", 1, 11, approx(log(NO_WORD * GREAT))),
        *(
            ("neg", rank, rank + 10, approx(log(NO_WORD * FILM)))
            for rank in range(2, 26)
        ),
        ("pos", 1, 9, approx(log(NO_WORD * DULL))),
    ]


def test_explanations_rank_words_by_absolute_weight(run):
    docs = [
        *SAMPLE_REVIEWS[:7],
        ("test", "pos", "film great dull great"),
        ("test", "neg", ""),
    ]
    assert run(evaluation.explain_predictions, reviews=with_doc_ids(docs)) == [
        (7, 1, "dull", approx(DULL)),
        (7, 2, "great", approx(GREAT)),
        (7, 3, "film", approx(FILM)),
    ]


def test_lexicon_and_model_tokenize_tabs_differently(run):
    posts = make_statuses(
        *((0, text) for text in ("good", "great", "bad", "dull", None, "bad\tday"))
    )
    assert run(unlabeled.lexicon_model_agreement, statuses=posts) == [
        ("negative", "neg", 1),
        ("negative", "pos", 1),
        ("neutral", "neg", 1),
        ("neutral", "pos", 1),
        ("positive", "pos", 2),
    ]


def test_vocabulary_drift_includes_words_absent_from_hourly_window(run):
    posts = make_statuses((0, "good"), (HOUR - 1, None), (HOUR, "bad dull"))
    assert run(unlabeled.vocabulary_drift, statuses=posts) == [
        (at(0), 2, 1, approx((1 / 6 + 3 / 2) / 4)),
        (at(HOUR), 1, 0, approx((2 / 3 + 3 / 2) / 4)),
    ]


def test_weak_labeling_skips_neutral_statuses(run):
    texts = ["good film", "good film", "bad film", "bad", "bad", "film", "mixed film"]
    posts = make_statuses(*((0, text) for text in texts))
    assert run(unlabeled.weak_label_naive_bayes, statuses=posts) == [(2, 3, 1, 4, 0.8)]


def test_each_message_belongs_to_six_sliding_windows(run):
    posts = make_messages((0, "good mixed"), (59.9, ""))
    assert run(live.stream_sliding_polarity, messages=posts) == [
        *((at(start), 1, 2, 1, 2 / 3) for start in range(-50, 0, 10)),
        (at(0), 2, 2, 1, 2 / 3),
        *((at(start), 1, 0, 0, None) for start in range(10, 60, 10)),
    ]


def test_running_totals_accumulate_across_days(run):
    posts = make_messages((DAY, "bad"), (9.9, "good"), (10, ""), (-1, "mixed"))
    assert run(live.stream_running_totals, messages=posts) == [
        (at(-10), 1, 1),
        (at(0), 2, 1),
        (at(10), 2, 1),
        (at(DAY), 2, 2),
    ]


def test_latest_sentiment_skips_neutral_statuses_and_breaks_ties_by_id(run):
    posts = make_statuses(
        (5, "good"), (5, "bad"), (9, "mixed"), (1, "good"), (0, "", 2, None, None)
    )
    assert run(live.stream_author_latest_mood, statuses=posts) == [
        (1, 1, at(5), "negative")
    ]
