"""Executor-side training and scoring of a language model's word n-gram weights.

A word's *code* is ``rank * n_slots + slot``, using its rank within the slot. Words are predicted by
hierarchical softmax: one softmax over classes, one over slots, then one per digit of the rank. Each
adds hashed weights for the previous word and for the previous two words.

These weights grow with the corpus, so they are partitioned into *blocks* by context. Each token
needs only one block and is shuffled to it as an *event*: its code, the codes of the previous two
words, and the slot of the word before those.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from moodmill.llm.maxent import (
    DAMPING,
    DECAY,
    DRAWS,
    LEARNING_RATE,
    TOKENS_PER_STEP,
    MaxEnt,
    TokenBatch,
)
from moodmill.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    fast_mod,
    run_starts,
)

# Weights allocated per training token in a block. Each token updates about twenty.
WEIGHTS_PER_TOKEN = 64
WEIGHTS_PER_COUNTER = 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Event batch size: large enough to amortise NumPy overhead while keeping memory use low.
EVENTS_PER_GROUP = 8_192
# Frequent words have low codes. Codes below this use a lookup table; the rest use binary search.
DIRECT_CODES = 2**18


def _update_hash(state: np.ndarray, column: np.ndarray) -> np.ndarray:
    hashed = state + column.astype(np.int64, copy=False).view(np.uint64)
    hashed *= HASH_MULTIPLIER
    hashed ^= hashed >> 32
    return hashed


def _state(*columns: np.ndarray) -> np.ndarray:
    """Return the ``hash_rows`` state after ``columns``, reusable by hashes with that prefix."""
    state = HASH_MULTIPLIER
    for column in columns:
        state = _update_hash(state, column)
        state *= HASH_MULTIPLIER
    return state


def _finalize_hash(state: np.ndarray, column: np.ndarray) -> np.ndarray:
    hashed = _update_hash(state, column)
    hashed >>= 1
    return hashed


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each row of the integer ``columns``."""
    return _finalize_hash(_state(*columns[:-1]), columns[-1]).view(np.int64)


def build_events(tokens: TokenBatch) -> np.ndarray:
    """Build an event matrix with one column per token. ``tokens.words`` must hold word codes."""
    context = tokens.before("words", (1, 2)), tokens.before("slots", (3,))
    return np.vstack([tokens.words, *context])


def _row_cumsum(odds: np.ndarray) -> np.ndarray:
    """Compute row-wise cumulative sums with a matrix product, which is faster than ``cumsum``."""
    return odds @ np.tri(odds.shape[1], dtype=np.float32).T


def _sample_inverse_cdf(
    cdf: np.ndarray, rows: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Binary-search the given ``rows`` of an unnormalised ``cdf`` for quantiles ``uniforms``."""
    flat, width = cdf.ravel(), cdf.shape[1]
    starts = rows * width
    totals = flat[width - 1 :].take(starts)
    thresholds = np.multiply(uniforms, totals, order="C")
    samples = np.tile(starts, (DRAWS, 1))
    remaining = width
    while half := remaining // 2:
        in_upper_half = flat[half - 1 :].take(samples, mode="wrap") <= thresholds
        samples += in_upper_half.view(np.uint8) * np.min_scalar_type(half).type(half)
        remaining -= half
    samples -= starts
    # A threshold can round up to the row total; fall back to the first outcome in that case.
    samples[thresholds >= totals] = 0
    return samples


class SoftmaxDecisions(NamedTuple):
    """Softmax decisions on each token's path, with their ``odds`` before word weights apply."""

    tokens: np.ndarray
    softmaxes: np.ndarray
    answers: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class WordRanking:
    """Shared-slot words ordered by slot and rank, with each slot's offset in ``starts``.

    Words with equal counts are adjacent. ``knots`` marks where the count changes and ``masses``
    holds the cumulative mass at each knot, giving the mass of any range without per-word storage.
    """

    width: int
    starts: np.ndarray
    knots: np.ndarray
    masses: np.ndarray

    @cached_property
    def _digits(self) -> np.ndarray:
        max_ranks = np.maximum(np.diff(self.starts) - 1, 0)
        digits = np.zeros_like(max_ranks)
        while max_ranks.any():
            digits = digits + (max_ranks > 0)
            max_ranks = max_ranks // self.width
        return digits

    @cached_property
    def _odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted (digit, first word) keys and odds for the softmaxes at and just after each knot.

        Any other softmax lies within a run of equal counts and reuses the preceding entry's odds.
        """
        keys = [np.zeros(0, np.int64)]
        odds = [np.zeros((0, self.width), np.float32)]
        run_bounds = np.concatenate([self.knots[:-1], self.knots[1:] - 1]).astype(
            np.int64
        )
        slot_starts = self.starts[np.searchsorted(self.starts, run_bounds, "right") - 1]
        for digit in range(self._digits.max()):
            span = self.width**digit
            node_starts = run_bounds - fast_mod(
                run_bounds - slot_starts, span * self.width
            )
            node_starts = np.union1d(node_starts, node_starts + span * self.width)
            node_starts = node_starts[node_starts < self.starts[-1]]
            slot_stops = self.starts[np.searchsorted(self.starts, node_starts, "right")]
            edges = np.minimum(
                node_starts[:, None] + span * np.arange(self.width + 1),
                slot_stops[:, None],
            )
            keys.append(digit * self.starts[-1] + node_starts)
            odds.append(
                np.diff(np.interp(edges, self.knots, self.masses)).astype(np.float32)
            )
        return np.concatenate(keys), np.vstack(odds)

    @cached_property
    def running_odds(self) -> np.ndarray:
        """Row-wise cumulative sums of ``odds``."""
        return _row_cumsum(self._odds[1])

    def n_digits(self, codes: np.ndarray) -> np.ndarray:
        """Return the number of softmax decisions from each word's slot to the word."""
        return self._digits.take(fast_mod(codes, self.width**2))

    def _search(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        ranks = codes // self.width**2
        slots = fast_mod(codes, self.width**2)
        token_idx = parent_indices(self._digits[slots])
        digits = concat_ranges(0, self._digits[slots])
        spans = (self.width ** np.arange(self._digits.max())).take(digits)
        rank_prefixes = (ranks.take(token_idx) / spans).astype(np.int64)
        targets = fast_mod(rank_prefixes, self.width)
        node_starts = (
            self.starts.take(slots).take(token_idx) + (rank_prefixes - targets) * spans
        )
        rows = (
            np.searchsorted(
                self._odds[0], digits * self.starts[-1] + node_starts, "right"
            )
            - 1
        )
        return hash_rows(node_starts, spans), targets, rows

    def paths(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token index, softmax, target and ``odds`` row per digit, lowest digit first.

        Adjacent codes that differ only in the lowest digit share softmaxes and are looked up once.
        """
        low_digits = fast_mod(codes // self.width**2, self.width)
        n_digits = self.n_digits(codes)
        base_codes = codes - low_digits * self.width**2
        runs = run_starts(base_codes)
        token_idx = parent_indices(n_digits)
        offsets = lengths_to_offsets(n_digits)[:-1]
        starts = np.repeat(
            lengths_to_offsets(n_digits[runs])[:-1], np.diff(runs, append=len(codes))
        )
        positions = (starts - offsets).take(token_idx) + np.arange(len(token_idx))
        softmaxes, targets, rows = (
            values.take(positions) for values in self._search(base_codes[runs])
        )
        targets[offsets[n_digits > 0]] = low_digits[n_digits > 0]
        return token_idx, softmaxes, targets, rows

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the unnormalised probabilities of all outcomes for ``rows`` from ``paths``."""
        return self._odds[1].take(rows, axis=0)

    def choices(self, codes: np.ndarray) -> SoftmaxDecisions:
        """Return the softmax decisions on the path from each word's slot to the word."""
        *path, rows = self.paths(codes)
        return SoftmaxDecisions(*path, self.odds(rows))


@dataclass(frozen=True)
class BlockPartitioner:
    """Assigns each context to a block, salting hot keys to limit skew.

    ``busy_words`` and ``busy_pairs`` each hold a row of sorted hot keys and a row of split counts.
    """

    count: int
    busy_words: np.ndarray
    busy_pairs: np.ndarray

    @cached_property
    def _direct_parts(self) -> np.ndarray:
        return get_split_counts(np.arange(DIRECT_CODES), self.busy_words).astype(
            np.int32
        )

    def word_parts(self, codes: np.ndarray) -> np.ndarray:
        """Return the number of splits for the contexts ending in each word."""
        split_counts = self._direct_parts.take(codes, mode="clip")
        uncached_idx = np.flatnonzero(codes >= DIRECT_CODES)
        split_counts[uncached_idx] = get_split_counts(
            codes[uncached_idx], self.busy_words
        )
        return split_counts

    def _of(self, events: np.ndarray, positions: np.ndarray) -> np.ndarray:
        _, prev1, prev2, prev3_slot = events
        word_splits, (word_salt, pair_salt) = self.word_parts(prev1), np.zeros(
            (2, len(prev1)), int
        )
        hot_idx = np.flatnonzero(word_splits > 1)
        word_salt[hot_idx] = hash_rows(prev2[hot_idx]) % word_splits[hot_idx]
        # A pair can only be hot if both of its words are hot.
        hot_idx = hot_idx[self.word_parts(prev2[hot_idx]) > 1]
        pair_splits = get_split_counts(
            hash_rows(prev1[hot_idx], prev2[hot_idx]), self.busy_pairs
        )
        pair_salt[hot_idx] = (
            hash_rows(prev3_slot[hot_idx], positions[hot_idx]) % pair_splits
        )
        return fast_mod(
            hash_rows(prev1, word_salt, pair_salt).view(np.uint64), self.count
        )

    def of(self, events: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each event's block id, keyed on the previous word.

        Hot words are salted with the word before them, and hot pairs with the remaining context
        and the position.
        """
        block_ids = np.empty(len(positions), np.min_scalar_type(self.count))
        for start in range(0, len(block_ids), EVENTS_PER_GROUP):
            batch = slice(start, start + EVENTS_PER_GROUP)
            block_ids[batch] = self._of(events[:, batch], positions[batch])
        return block_ids


def get_split_counts(keys: np.ndarray, hot_keys: np.ndarray) -> np.ndarray:
    """Return each key's split count, defaulting to 1 for keys not in ``hot_keys``."""
    if not hot_keys.size:
        return np.ones(len(keys), np.int64)
    idx = np.searchsorted(hot_keys[0, :-1], keys)
    return np.where(hot_keys[0].take(idx) == keys, hot_keys[1].take(idx), 1)


class _DecisionPaths(NamedTuple):
    """Softmax decisions for a group of events: all classes, all slots, then each event's digits.

    ``firsts`` holds the start offset of each decision's word weights, per feature.
    """

    events: np.ndarray
    tokens: np.ndarray
    answers: np.ndarray
    firsts: np.ndarray
    digit_rows: np.ndarray


class _TrainingSchedule:
    """Maps decisions to their training positions when events are mini-batched in ``order``.

    Each step's decisions lie between consecutive ``bounds``, ordered as in ``_DecisionPaths``.
    """

    def __init__(self, order: np.ndarray, n_digits: np.ndarray):
        self._turns = np.empty_like(order)
        self._digits_before = lengths_to_offsets(n_digits[order])
        self._turns[order] = np.arange(len(order))
        self._edges = np.append(np.arange(0, len(order), TOKENS_PER_STEP), len(order))
        self.bounds = 2 * self._edges + self._digits_before[self._edges]

    def places(self, event_idx: np.ndarray) -> np.ndarray:
        """Return the training position of each decision of the given events."""
        event_pos = self._turns.take(event_idx)
        steps = event_pos // TOKENS_PER_STEP
        digit_offsets = self._digits_before.take(event_pos)
        starts = self._edges.take(steps)
        stops = self._edges[1:].take(steps)
        class_pos = self.bounds.take(steps) + event_pos - starts
        digit_pos = concat_ranges(
            2 * stops + digit_offsets,
            self._digits_before[1:].take(event_pos) - digit_offsets,
        )
        return np.concatenate([class_pos, class_pos + stops - starts, digit_pos])


class _DistinctEvents:
    """Deduplicated events, in ``groups`` sorted by slot and rank so each reads few distinct rows.

    ``counts`` holds the number of occurrences of each distinct event in the input.
    """

    def __init__(self, events: np.ndarray, width: int):
        self.by_hash = np.argsort(hash_rows(*events))
        events = events.take(self.by_hash, axis=1)
        starts = run_starts(*events)
        codes = events[0].take(starts)
        counts = np.diff(starts, append=events.shape[1])
        sort_keys = codes // width**3, fast_mod(codes, width**2)
        order = np.lexsort([key.astype(np.uint16) for key in sort_keys])
        self._starts = starts.take(order)
        self.counts = counts.take(order)
        self.events = events.take(self._starts, axis=1)
        group_starts = range(0, len(order), EVENTS_PER_GROUP)
        self.groups = list(starmap(slice, pairwise([*group_starts, len(order)])))

    def members(self, group: slice) -> np.ndarray:
        """Return the input indices of all occurrences of each event in ``group``, in order."""
        return self.by_hash.take(concat_ranges(self._starts[group], self.counts[group]))


class WordWeights:
    """Word weights for one block, trained on its events independently of their input order."""

    def __init__(self, maxent: MaxEnt, ranking: WordRanking, events: np.ndarray):
        self._maxent, self._ranking = maxent, ranking
        self.size = WEIGHTS_PER_TOKEN * max(events.shape[1], 1)
        self._index_type = np.min_scalar_type(max(self.size, ranking.width))
        self._learned = _DistinctEvents(events, ranking.width)
        self._learned_paths = list(self._paths(self._learned))
        factors = self._learn(self._contests(events))
        np.exp(factors, out=factors)
        # View each sliding window of factors as one element, which NumPy fetches faster than a row.
        window_dtype = np.dtype((np.void, ranking.width * factors.itemsize))
        self._factors = np.ndarray(
            self.size, window_dtype, factors, strides=factors.strides
        )

    def _paths(self, distinct: _DistinctEvents) -> Iterator[_DecisionPaths]:
        width = self._ranking.width
        for group in distinct.groups:
            codes, prev1, prev2, _ = distinct.events[:, group].astype(np.int64)
            slot_path = self._maxent.path(fast_mod(codes, width**2))
            event_idx = np.arange(len(codes))
            token_idx, *digit_path, digit_rows = self._ranking.paths(codes)
            softmaxes, targets = map(np.concatenate, zip(slot_path, digit_path))
            token_idx = np.concatenate([event_idx, event_idx, token_idx])
            context_hashes = _state(np.array([prev1, hash_rows(prev1, prev2)])).take(
                token_idx, axis=1
            )
            yield _DecisionPaths(
                distinct.events[:, group],
                token_idx.astype(np.min_scalar_type(len(codes))),
                targets.astype(np.min_scalar_type(width)),
                fast_mod(_finalize_hash(context_hashes, softmaxes), self.size).astype(
                    self._index_type
                ),
                digit_rows.astype(np.int32),
            )

    def _slot_odds(self, paths: _DecisionPaths) -> np.ndarray:
        slots = fast_mod(paths.events, self._ranking.width**2)
        return self._maxent.odds(slots[1:], slots[0])[-1]

    def _with_rivals(
        self, paths: _DecisionPaths, counts: np.ndarray, uniforms: np.ndarray
    ) -> list:
        """Return rows of weight offsets, targets and negatives, repeating events by ``counts``."""
        digit_start = 2 * len(counts)
        event_idx = parent_indices(counts)
        n_digits = np.bincount(paths.tokens[digit_start:], minlength=len(counts))
        class_slot_idx = np.concatenate([event_idx, event_idx + len(counts)])
        digit_idx = concat_ranges(
            lengths_to_offsets(n_digits).take(event_idx), n_digits.take(event_idx)
        )
        negatives = [
            _sample_inverse_cdf(
                _row_cumsum(self._slot_odds(paths)),
                class_slot_idx,
                uniforms[:, : len(class_slot_idx)],
            ),
            _sample_inverse_cdf(
                self._ranking.running_odds,
                paths.digit_rows[digit_idx],
                uniforms[:, len(class_slot_idx) :],
            ),
        ]
        decision_idx = np.concatenate([class_slot_idx, digit_idx + digit_start])
        offsets_and_targets = (
            row.take(decision_idx, mode="wrap")
            for row in (*paths.firsts, paths.answers)
        )
        return [
            *offsets_and_targets,
            *np.hstack(negatives, dtype=self._index_type, casting="unsafe"),
        ]

    def _contests(self, events: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Return weight offsets, targets and negative samples per mini-batch of shuffled events.

        Negatives do not depend on word weights, so all are sampled up front, group by group.
        Duplicate events share their odds, but each has its own negatives and training position.
        """
        rng = np.random.default_rng(events.shape[1])
        distinct = self._learned
        schedule = _TrainingSchedule(
            rng.permutation(distinct.by_hash), self._ranking.n_digits(events[0])
        )
        steps = list(starmap(slice, pairwise(schedule.bounds)))
        n_decisions = schedule.bounds[-1]
        uniforms = np.empty((n_decisions, DRAWS), np.float32)
        for step in steps:
            draws = rng.random((DRAWS, step.stop - step.start), np.float32)
            np.stack(draws, axis=1, out=uniforms[step])
        examples = np.empty((n_decisions, 3 + DRAWS), self._index_type)
        example_idx = np.empty(n_decisions, self._index_type)
        offset = 0
        for group, paths in zip(distinct.groups, self._learned_paths):
            positions = schedule.places(distinct.members(group))
            rows = self._with_rivals(
                paths, distinct.counts[group], uniforms.take(positions, axis=0).T
            )
            np.stack(rows, axis=1, out=examples[offset : offset + len(positions)])
            example_idx[positions] = np.arange(
                offset, offset + len(positions), dtype=self._index_type
            )
            offset += len(positions)
        batches = (examples.take(example_idx[step], axis=0) for step in steps)
        return (np.split(rows.T.astype(np.int64, order="C"), [2]) for rows in batches)

    def _learn(self, batches: Iterator[list[np.ndarray]]) -> np.ndarray:
        """Train one epoch of sampled softmax. Negatives follow the base odds, which cancel out."""
        weights = np.zeros(self.size + self._ranking.width, np.float32)
        update_counts = np.zeros(self.size // WEIGHTS_PER_COUNTER, np.float32)
        for offsets, candidates in batches:
            counter_idx = offsets // WEIGHTS_PER_COUNTER
            counts_before = update_counts.take(counter_idx, mode="wrap")
            np.add.at(update_counts, counter_idx.ravel(), np.float32(1))
            lr_divisor = (
                DAMPING
                + update_counts.take(counter_idx, mode="wrap")
                - (1 - DECAY) * counts_before
            )
            weight_idx = offsets[:, None] + candidates
            odds = np.exp(np.add(*weights.take(weight_idx, mode="wrap")))
            gradients = odds / -odds.sum(axis=0)
            gradients[0] += 1
            np.add.at(
                weights,
                weight_idx.ravel(),
                ((LEARNING_RATE / lr_divisor)[:, None] * gradients).ravel(),
            )
        return weights

    def _log10_of(self, paths: _DecisionPaths) -> np.ndarray:
        width = self._ranking.width
        digit_start = 2 * paths.events.shape[1]
        windows = (self._factors[offsets.astype(np.int64)] for offsets in paths.firsts)
        odds, factors = (
            window.view(np.float32).reshape(-1, width) for window in windows
        )
        odds[:digit_start] *= self._slot_odds(paths)
        odds[digit_start:] *= self._ranking.odds(paths.digit_rows)
        odds *= factors
        target_odds = odds.take(
            np.arange(0, odds.size, width) + paths.answers.astype(np.int64)
        )
        probs = target_odds.astype(float) / (odds @ np.ones(width, np.float32))
        return np.bincount(paths.tokens, np.log10(probs))

    def _score(
        self, distinct: _DistinctEvents, paths: Iterable[_DecisionPaths]
    ) -> np.ndarray:
        result = np.zeros(len(distinct.by_hash))
        for group, log_probs in zip(distinct.groups, map(self._log10_of, paths)):
            result[distinct.members(group)] = np.repeat(
                log_probs, distinct.counts[group]
            )
        return result

    def log10_chances(self, events: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each event's word, using fully normalised softmaxes."""
        distinct = _DistinctEvents(events, self._ranking.width)
        return self._score(distinct, self._paths(distinct))

    def log10_learned(self) -> np.ndarray:
        """Return ``log10_chances`` for the training events, reusing their cached paths."""
        return self._score(self._learned, self._learned_paths)
