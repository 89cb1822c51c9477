"""Tests for the language model: exact counts, valid probabilities and gains on held-out text."""

import math
import pickle
import random
import time
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodmill.errors import InputError
from moodmill.llm import lm_blocks, lm_scoring, lm_words, maxent, queries
from moodmill.llm.lm_scoring import ModelSettings, fit_language_model
from moodmill.llm.lm_words import WordRanking, WordWeights, build_events, hash_rows
from moodmill.llm.maxent import MaxEnt, TokenBatch
from moodmill.llm.shipping import BroadcastDataclass
from tests.handmade import read_rows, collect_sorted_rows
from tests.llm.handmade import EDGE_CASE_TEXTS, prose, table

SMALL_MODEL_SETTINGS = ModelSettings(classes=8, blocks_per_feature=64, listed_words=40)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_base_score(text, counts):
    tokens = tokenize(text)
    total = counts.total() + len(counts) + 1
    score = math.fsum(math.log10((counts[token] + 1) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9),
    )


def test_scores_sample_corpus(spark, sample_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    counts = Counter(
        t for doc_id, text in docs if not held_out[doc_id] for t in tokenize(text)
    )
    scores = collect_sorted_rows(queries.language_model_scores(spark, sample_dir))
    for (doc_id, text), row in zip(docs, scores, strict=True):
        n_tokens, n_known, base = reference_base_score(text, counts)
        assert row[:-1] == (
            doc_id,
            held_out[doc_id],
            n_tokens,
            n_known,
            counts.total(),
            base,
        )
    assert (
        np.mean(
            [score > base for _, is_held_out, *_, base, score in scores if is_held_out]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "training", [[], [*EDGE_CASE_TEXTS, "x" * 100, prose(1, 2_000, 300)]]
)
def test_scores_edge_case_texts_and_words_outside_shortlist(spark, training):
    model = fit_language_model(
        table(spark, "documents", enumerate(training)), SMALL_MODEL_SETTINGS
    )
    counts = Counter(token for text in training for token in tokenize(text))
    docs = [
        (None, "x" * 100),
        (0, None),
        *enumerate([*EDGE_CASE_TEXTS, prose(2, 300_000, 600)]),
    ]
    scores = collect_sorted_rows(model.score(table(spark, "documents", docs)))
    assert [row[:-1] for row in scores] == [
        (i, *reference_base_score(text, counts)) for i, text in docs
    ]
    assert all(-math.inf < row[-1] < 0 for row in scores)


def make_repetitive_texts():
    """Generate synthetic texts in which most words repeat the word three positions earlier."""
    rng, texts = random.Random(3), []
    for i in range(320):
        words = prose(i, 3, 20).split()
        while len(words) < 150:
            words.append(words[-3] if rng.random() < 0.8 else f"w{rng.randrange(20)}")
        texts.append(" ".join([*words, f"rare{i % 150}"]))
    return texts


@pytest.fixture(scope="module")
def echoing(spark):
    """Return 20 held-out repetitive texts and a model trained on the other 300."""
    texts = make_repetitive_texts()
    return texts[300:], fit_language_model(
        table(spark, "documents", enumerate(texts[:300])), SMALL_MODEL_SETTINGS
    )


def test_skip_features_capture_patterns_beyond_ngrams(spark, echoing):
    held_out, model = echoing
    shuffled = [
        " ".join(random.Random(4).sample(text.split(), 151)) for text in held_out
    ]
    scores = collect_sorted_rows(
        model.score(table(spark, "documents", enumerate(held_out + shuffled)))
    )
    base, score = np.array([row[-2:] for row in scores]).T.reshape(2, 2, -1)
    assert np.allclose(base[0], base[1]) and (score[0] > score[1]).all()
    assert score[0].sum() > 0.6 * base[0].sum()


def test_scores_are_independent_of_row_order_and_partitioning(spark, echoing):
    held_out, model = echoing
    docs_df = table(
        spark, "documents", reversed(list(enumerate(make_repetitive_texts()[:300])))
    )
    refit_model = fit_language_model(docs_df.repartition(5), SMALL_MODEL_SETTINGS)
    held_out = table(spark, "documents", enumerate(held_out))
    scores = [
        collect_sorted_rows(lm.score(held_out).select("doc_id", "score"))
        for lm in (model, refit_model)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    "tokens_per_shard, schedule", [(12_000, (2, 2)), (3_000, (4, 4))]
)
def test_sharded_training_outperforms_baseline(spark, tokens_per_shard, schedule):
    docs = list(enumerate(make_repetitive_texts()))
    settings = replace(SMALL_MODEL_SETTINGS, tokens_per_shard=tokens_per_shard)
    model = fit_language_model(table(spark, "documents", docs[:300]), settings)
    assert settings.schedule(model.n_tokens) == schedule
    scores = collect_sorted_rows(model.score(table(spark, "documents", docs[300:])))
    base, score = np.sum([row[-2:] for row in scores], axis=0)
    assert score > 0.6 * base


def test_probabilities_sum_to_one(spark, echoing):
    _, model = echoing
    history = model.words.encode(pa.array(["w1 w2 w3"]))[0]
    slots = np.array([[*history.slots[:3], slot] for slot in range(64)]).ravel()
    tokens = TokenBatch(np.tile(history.words, 64), slots, np.full(64, 4))
    assert (10 ** model.maxent.log10_chances(tokens)[3::4]).sum() == pytest.approx(
        1, abs=1e-5
    )

    masses = np.repeat([0, 1], 32)
    for word, count in collect_sorted_rows(model.counts):
        masses[model.words.encode(pa.array([word]))[0].slots[0]] += count + 1
    assert (masses == model.words.slot_masses).all()

    tokens = model.words.encode(pa.array(["w1 rare149 never"]))[0]
    counts = np.array([dict(collect_sorted_rows(model.counts))["w1"], 2, 0, 300])
    log_probs = model.maxent.log10_chances(tokens) + np.log10(
        (counts + 1) / masses[tokens.slots]
    )
    docs_df = table(spark, "documents", [(1, "W1 rare149 never")])
    without_word_weights = replace(model, texts=model.texts.filter("n_tokens < 0"))
    assert without_word_weights.score(docs_df).first().score == pytest.approx(
        log_probs.sum()
    )

    train_events = [
        build_events(model.words.decode(batch))
        for batch in model.texts.toArrow().to_batches()
    ]
    weights = WordWeights(model.maxent, model.ranking, np.hstack(train_events))
    codes = dict(collect_sorted_rows(model.ranked.select("word", "code")))
    assert [codes[word] for word in model.words.words.to_pylist()] == list(
        model.words.codes
    )
    all_codes = [*codes.values(), *range(32, 64)]
    assert len(set(all_codes)) == len(all_codes)
    events = np.array(
        [[code, codes["w3"], codes["w2"], codes["w1"]] for code in all_codes]
    ).T
    assert (10 ** weights.log10_chances(events)).sum() == pytest.approx(1, abs=1e-5)
    encoded = tokens._replace(
        words=np.array([codes["w1"], codes["rare149"], tokens.slots[2], 0])
    )
    expected = weights.log10_chances(build_events(encoded)).sum()
    assert model.score(docs_df).first().score == pytest.approx(expected)


def test_learns_bigrams_of_unlisted_words_in_same_slot(spark):
    # Synthetic words with equal counts and suffixes, distinguishable only by context.
    matched = [f"a{i}ing b{i}ing" for i in range(300)]
    mismatched = [f"a{i}ing b{(i + 1) % 300}ing" for i in range(300)]
    settings = replace(SMALL_MODEL_SETTINGS, listed_words=0, tokens_per_block=2_000)
    model = fit_language_model(
        table(spark, "documents", enumerate(matched * 20)), settings
    )
    assert model.blocks.count == 9
    scores = collect_sorted_rows(
        model.score(table(spark, "documents", enumerate(matched + mismatched)))
    )
    base, score = np.array([row[-2:] for row in scores]).T.reshape(2, 2, -1)
    assert np.allclose(base[0], base[1]) and (score[0] > score[1]).all()


def test_sampled_training_converges_to_true_probabilities():
    random_slots = np.random.default_rng(5).integers(16, size=200_000)
    # Half of the tokens repeat the previous token; the rest are sampled uniformly.
    repeats = np.random.default_rng(6).random(len(random_slots)) < 0.5
    slots = random_slots[
        np.maximum.accumulate(np.where(repeats, 0, np.arange(len(repeats))))
    ]
    train, held_out = (
        TokenBatch(half, half, np.array([len(half)])) for half in np.split(slots, 2)
    )
    model = MaxEnt.untrained(np.ones((4, 4)), 4_096)
    model.learn(train)
    optimal_log_prob = 17 / 32 * math.log10(17 / 32) + 15 / 32 * math.log10(1 / 32)
    assert model.log10_chances(held_out).mean() == pytest.approx(
        optimal_log_prob, abs=0.05
    )


def test_copy_of_unpickled_model_uses_builtin_dtypes():
    model = pickle.loads(pickle.dumps(MaxEnt.untrained(np.ones((2, 2)), 64))).copy()
    assert model.weights.dtype is np.dtype("f4") and model.uses.dtype is np.dtype("f8")


def test_rejects_model_too_large_to_broadcast():
    with pytest.raises(InputError, match="too large"):
        replace(SMALL_MODEL_SETTINGS, blocks_per_feature=1_000_000)


def test_corpus_is_transferred_once_for_training_and_scoring(
    spark, echoing, monkeypatch
):
    docs_df = table(spark, "documents", enumerate(make_repetitive_texts()))
    expected = np.array(collect_sorted_rows(echoing[1].score(docs_df)))
    model = fit_language_model(
        docs_df, SMALL_MODEL_SETTINGS, held_out=F.col("doc_id") >= 300
    )
    scores_df = model.score()
    assert (
        scores_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 1
    )
    assert np.allclose(collect_sorted_rows(scores_df), expected, rtol=1e-7)
    monkeypatch.setattr(lm_scoring, "SCORED_PER_COPY", 20_000)
    assert np.allclose(collect_sorted_rows(model.score()), expected, rtol=1e-7)


def test_rank_digit_probabilities_match_within_slot_distribution():
    sizes = np.array([1, 2, 37, 150, 1, 70])
    masses = np.array([1, 9, 3, 2, 1, 2])
    knots, totals = (
        np.append(0.0, np.cumsum(values)) for values in (sizes, sizes * masses)
    )
    ranking = WordRanking(2, np.array([0, 0, 0, 190, 261]), knots, totals)
    for slot, word_masses in enumerate(np.split(np.repeat(masses, sizes), [190]), 2):
        tokens, _, targets, odds = ranking.choices(
            np.arange(len(word_masses)) * 4 + slot
        )
        log_probs = np.log(odds[np.arange(len(odds)), targets] / odds.sum(axis=1))
        assert np.allclose(
            np.exp(np.bincount(tokens, log_probs)), word_masses / word_masses.sum()
        )


def test_frequent_pairs_are_exact_without_shuffling_all_pairs(spark, monkeypatch):
    # Random sequences of 120 frequent words, plus injected pairs around the count threshold of 500.
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(120)}" for _ in range(250)) for _ in range(320)]
    texts += ["w1 w2"] * 1_100 + ["a b"] * 500 + ["b a"] * 501
    settings = replace(SMALL_MODEL_SETTINGS, tokens_per_block=2_000)
    model = fit_language_model(table(spark, "documents", enumerate(texts)), settings)
    train_events = [
        build_events(model.words.decode(batch))
        for batch in model.texts.toArrow().to_batches()
    ]
    counts = Counter(hash_rows(*np.hstack(train_events)[1:3]).tolist())
    expected = sorted(
        [key, math.ceil(count / 500)] for key, count in counts.items() if count > 500
    )

    emitted_rows = spark.sparkContext.accumulator(0)
    original_count_pairs = lm_blocks._count_pairs

    def count_pairs_spy(*args):
        for batch in original_count_pairs(*args):
            emitted_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(lm_blocks, "_count_pairs", count_pairs_spy)
    texts = model.texts.coalesce(3)
    words = BroadcastDataclass(spark, model.words)
    blocks = lm_blocks.plan_blocks(texts, words, model.ranked, model.n_tokens, 2_000)
    assert (
        blocks.busy_pairs.T.tolist() == model.blocks.busy_pairs.T.tolist() == expected
    )
    assert 0 < emitted_rows.value < len(counts) / 10


def test_fit_cleans_up_shuffle_files_and_temporary_counts(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def list_temp_paths():
        shuffle_files = (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        )
        return {*shuffle_files, *checkpoint_dir.glob("token-counts-*")}

    paths_before = list_temp_paths()
    model = fit_language_model(
        table(spark, "documents", enumerate(make_repetitive_texts())),
        SMALL_MODEL_SETTINGS,
    )
    # Spark removes shuffle files in the background.
    deadline = time.monotonic() + 5
    while list_temp_paths() - paths_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_temp_paths() - paths_before
    assert len(collect_sorted_rows(model.score())) == 320


def reference_word_probabilities(slot_model, ranking, train_events, eval_events):
    """Train and compute log10 probabilities per event, without sharing work between events."""
    size = lm_words.WEIGHTS_PER_TOKEN * train_events.shape[1]
    width = ranking.width

    def build_softmax_inputs(events):
        slots, (codes, prev1, prev2, _) = events % width**2, events
        slot_choices = np.tile(np.arange(len(codes)), 2), *slot_model.odds(
            slots[1:], slots[0]
        )
        tokens, softmaxes, targets, odds = map(
            np.concatenate, zip(slot_choices, ranking.choices(codes))
        )
        keys = [
            hash_rows(history[tokens], softmaxes)
            for history in (prev1, hash_rows(prev1, prev2))
        ]
        return tokens, targets, odds, np.array(keys) % size

    rng = np.random.default_rng(train_events.shape[1])
    batch_size = maxent.TOKENS_PER_STEP
    train_events = train_events[
        :, rng.permutation(np.argsort(hash_rows(*train_events)))
    ]
    weights = np.zeros(size + width)
    update_counts = np.zeros(size)
    for start in range(0, train_events.shape[1], batch_size):
        _, targets, odds, offsets = build_softmax_inputs(
            train_events[:, start : start + batch_size]
        )
        cum_odds = odds.cumsum(axis=1).T
        counter_ids = offsets // lm_words.WEIGHTS_PER_COUNTER
        draws = rng.random((maxent.DRAWS, 1, len(targets)), np.float32) * cum_odds[-1]
        indices = offsets[:, None] + np.vstack(
            [targets, (cum_odds <= draws).sum(axis=1) % width]
        )
        odds = np.exp(weights[indices].sum(axis=0))
        gradients = np.eye(len(odds), 1) - odds / odds.sum(axis=0)
        batch_counts = np.bincount(counter_ids.ravel(), minlength=size)
        rates = maxent.LEARNING_RATE / (
            maxent.DAMPING
            + batch_counts[counter_ids]
            + maxent.DECAY * update_counts[counter_ids]
        )
        np.add.at(weights, indices, rates[:, None] * gradients)
        update_counts += batch_counts
    tokens, targets, odds, offsets = build_softmax_inputs(eval_events)
    odds = odds * np.exp(weights[offsets[..., None] + np.arange(width)].sum(axis=0))
    return np.bincount(
        tokens, np.log10(odds[np.arange(len(odds)), targets] / odds.sum(axis=1))
    )


def test_event_deduplication_matches_per_event_training():
    knots = np.arange(9) * 70
    ranking = WordRanking(
        4, np.append(np.zeros(8, int), knots), 1.0 * knots, 2.0 * knots
    )
    slot_model = MaxEnt.untrained(np.ones((4, 4)), 128)
    codes = np.array([code for code in range(70 * 16) if code < 8 or code % 16 >= 8])
    events = codes[np.random.default_rng(8).zipf(1.5, (4, 30_000)) % len(codes)]
    events[3] %= 16
    weights = WordWeights(slot_model, ranking, events[:, :25_000])
    expected = reference_word_probabilities(
        slot_model, ranking, events[:, :25_000], events
    )
    assert np.allclose(weights.log10_chances(events), expected, atol=1e-5)
    assert np.allclose(weights.log10_learned(), expected[:25_000], atol=1e-5)


def test_compression_round_trips_small_and_large_integers():
    small = np.array([[0, 0, 0], [1, 255, 256]])
    large = np.array([[-5, 7], [2**40, 2**31]])
    payloads = lm_blocks._compress(small, [0, 1]) + lm_blocks._compress(large)
    rows, sizes = lm_blocks._decompress(payloads + lm_blocks._compress(0 * small))
    assert (rows == np.hstack([small, large, 0 * small])).all() and list(sizes) == [
        1,
        2,
        2,
        3,
    ]
